"""Column expressions: JSON access, dates, text analysis, type coercion and encoding."""
