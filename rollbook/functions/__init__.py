"""Column expressions for text, ids, dates, keys and CSV records."""
