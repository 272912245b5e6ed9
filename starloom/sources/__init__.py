"""Readers and writers: Parquet tables, headed CSV and SAS batch files, JSON sinks."""
