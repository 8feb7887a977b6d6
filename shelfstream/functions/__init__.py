"""Column expressions: strict JSON checks and record encoding."""
