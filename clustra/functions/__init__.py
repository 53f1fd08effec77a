"""Column expressions: number parsing, tokenizing, vector and density math."""
