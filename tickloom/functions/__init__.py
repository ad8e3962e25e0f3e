"""Column expressions: time, JSON, labels, market formulas and mergeable statistics."""
