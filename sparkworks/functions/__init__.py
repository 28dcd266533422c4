"""Column expressions built only from Spark's own functions, so they stay
inside whole-stage code generation."""
