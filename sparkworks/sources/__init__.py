"""Readers and writers: Parquet tables, text lines, delimited and nested
text, CSV, JSON documents, warehouse tables and JDBC transfers."""
