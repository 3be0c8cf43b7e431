"""Column expressions: strict parsers for strings, JSON values, dates and timestamps."""
