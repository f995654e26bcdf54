"""Readers and writers: Parquet tables, databases, published outputs, models, search indexes."""
