"""Column expressions used by the operators (parsing, keys, IP numbers, percentages)."""
