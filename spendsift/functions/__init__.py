"""Column expressions for parsing and normalizing statement text, money, dates and paths."""
