"""Data sources and sinks: Parquet stores, CSV and text files, and relational databases."""
