"""Data sources and sinks: Parquet tables, landing zone files, stored HTML pages and published outputs."""
