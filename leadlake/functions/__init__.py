"""Column expressions for timestamps, text, type casting and paths, using only built-in Spark functions."""
