"""Column expressions: feature parsing, CSV fields, split assignment."""
