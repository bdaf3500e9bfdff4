"""Reading raw feeds and reading or writing layer tables."""
