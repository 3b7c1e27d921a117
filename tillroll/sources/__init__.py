"""Readers and writers at the edge: Parquet/CSV/JDBC tables, JSON payloads, CSV increments."""
