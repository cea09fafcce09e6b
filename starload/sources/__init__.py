"""Data sources and sinks: Parquet extracts, external databases and the warehouse."""
