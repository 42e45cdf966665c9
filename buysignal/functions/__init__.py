"""Column expressions. All of them are built-in Spark functions and none raises on malformed data."""
