"""Readers and writers: Parquet folders, CSV, JDBC databases and catalog tables."""
