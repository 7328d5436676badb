"""Column expressions for CSV, value parsing, text normalization, file paths and timestamps."""
