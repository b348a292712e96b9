"""Document sources and sinks: Parquet stores, snapshots, text lines and bulk files."""
