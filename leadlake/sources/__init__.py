"""Readers and writers for databases, APIs, bronze files and stored Parquet tables."""
