"""Column expressions for text analysis, value conversion and strict JSON parsing."""
