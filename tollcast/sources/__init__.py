"""Data sources and sinks: Parquet tables, the landing zone, topics, SQL tables and CSV exports."""
