"""Column expressions: time parsing, clamps, hashing and header cleaning."""
