"""Column functions: every one builds a Spark expression, evaluated on executors."""
