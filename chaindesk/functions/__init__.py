"""Column expressions for timestamp arithmetic, JSON parsing, contract attributes and trading rules."""
