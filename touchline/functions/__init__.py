"""Column expressions for parsing and comparing timestamps, numbers, text and coordinates."""
