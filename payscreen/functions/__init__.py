"""Column expressions used by the operators: decoding, time parsing, text."""
