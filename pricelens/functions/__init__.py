"""Column expressions for parsing and cleaning scraped values."""
