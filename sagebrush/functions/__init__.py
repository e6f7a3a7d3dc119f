"""Column-level rules, all built from Spark's own expressions."""
