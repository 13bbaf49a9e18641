"""Table sources and sinks: typed Parquet bundles, JDBC reads, published tables."""
