"""Table readers with declared schemas and writers for derived tables, exports and models."""
