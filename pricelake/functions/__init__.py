"""Column expressions: JSON decoding, price parsing, exact decimal maths, dates."""
