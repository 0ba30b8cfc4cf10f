"""Column expressions for dates, numbers, names and CSV text."""
