"""Column expressions: every parser and derived attribute is a native Spark expression."""
