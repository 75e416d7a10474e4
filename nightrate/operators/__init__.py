"""Generic DataFrame operators. None is specific to listings or requires a group to fit in a single task."""
