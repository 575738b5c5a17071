"""Column expressions for business rules, implemented with built-in Spark functions."""
