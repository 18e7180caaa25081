"""Column expressions that use only Spark's built-in functions and require no Python worker."""
