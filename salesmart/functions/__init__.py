"""Column expressions for cleaning text, numbers and dates, using only built-in Spark functions."""
