"""Column expressions for string parsing, time arithmetic, measures and PII masking."""
