"""Column expressions and distributed helpers used across operators."""
