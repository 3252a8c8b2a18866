"""Data sources and sinks: Parquet tables, CSV exports, JSON requests and published results."""
