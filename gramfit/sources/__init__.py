"""Readers: Parquet tables, raw text files, literal rows and seeded random matrices."""
