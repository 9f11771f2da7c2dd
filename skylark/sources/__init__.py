"""Readers for the raw inputs: files, the Parquet archive, index exports, topic records, stopwords."""
