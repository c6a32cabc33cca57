"""DataFrame operators: each takes and returns a DataFrame and is a plain Spark plan."""
