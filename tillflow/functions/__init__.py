"""Column expressions for money, time, text and parsing."""
