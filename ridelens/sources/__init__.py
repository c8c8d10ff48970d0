"""Readers and writers for CSV folders, Parquet tables and versioned outputs."""
