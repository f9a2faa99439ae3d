"""Ways to obtain framed records: Parquet record tables or archive files."""
