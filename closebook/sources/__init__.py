"""Data sources and sinks: landing folders, Parquet snapshots and the warehouse."""
