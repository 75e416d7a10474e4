"""Batch jobs that read tables, apply domain transformations, and write results and reports to a folder."""
