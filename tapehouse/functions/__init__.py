"""Column expressions for timestamps and numeric measures."""
