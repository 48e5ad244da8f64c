"""Readers and writers for Parquet tables, CSV and text files, landing files, and catalog and database tables."""
