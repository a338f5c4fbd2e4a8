"""Column expressions: hashes, date keys, exact rounding and random draws."""
