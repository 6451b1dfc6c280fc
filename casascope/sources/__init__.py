"""Readers and writers: Parquet tables, seed files, page archives, the staging area,
CSV/JSON exports, dated history folders, opportunity state versions, the table
catalog and JDBC."""
