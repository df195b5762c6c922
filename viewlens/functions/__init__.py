"""Column expressions and clock helpers used by every operator."""
