"""Column expressions: field parsing, URL hosts and outlet domains."""
