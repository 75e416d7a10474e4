"""I/O for shared storage, Parquet tables, CSV snapshots and the persistent score cache."""
