"""Column expressions: parsing fields, scoring pairs, handling titles and vectors."""
