"""Sources and sinks: CSV feeds, Parquet snapshots and catalog tables."""
