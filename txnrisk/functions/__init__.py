"""Column expressions: time, geography, identifiers, reproducible draws, scores."""
