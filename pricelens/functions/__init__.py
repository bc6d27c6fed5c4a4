"""Column expressions: price parsing, title rules, token sets and similarity."""
