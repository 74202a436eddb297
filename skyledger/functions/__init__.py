"""Column expressions: orbit geometry, UTC time, vectors, strict casts and SGP4."""
