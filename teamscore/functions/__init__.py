"""Column expressions for the scoring rules and supporting arithmetic."""
