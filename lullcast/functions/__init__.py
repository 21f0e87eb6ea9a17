"""Column expressions for time, text, geography and statistics."""
