"""Column expressions: built-in Spark functions composed into reusable pieces."""
