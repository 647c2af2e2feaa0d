"""Column expressions and small per-document helpers."""
