"""Column expressions: parsing, area keys and regression metrics."""
