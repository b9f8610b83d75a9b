"""Column expressions for text, dates and numbers, using only Spark's built-in functions."""
