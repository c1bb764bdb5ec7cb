"""Readers and parsers of raw inputs, and the Parquet lake itself."""
