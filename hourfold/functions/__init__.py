"""Column expressions: rounding, number text, time arithmetic, log grammar."""
