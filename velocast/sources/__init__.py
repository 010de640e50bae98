"""Table sources and sinks: declared schemas, parquet tables and delimited text."""
