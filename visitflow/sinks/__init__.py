"""Output sinks: keyed Parquet tables and HTTP endpoints."""
