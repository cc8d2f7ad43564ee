"""Column expressions for vector validation, distances and Z-order keys."""
