"""Column expressions for the business rules. All use built-in Spark expressions, with no Python UDFs."""
