"""Column expression functions. Like Spark's built-in functions, they accept a ``Column`` or a column name."""
