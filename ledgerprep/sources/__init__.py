"""Table sources: stored Parquet tables and raw CSV text."""
