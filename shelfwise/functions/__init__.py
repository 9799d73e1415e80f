"""Column expressions and scalable helpers shared by the operators."""
