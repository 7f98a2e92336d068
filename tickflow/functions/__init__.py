"""Column expressions for time, numbers and JSON. All run in the JVM without a shuffle."""
