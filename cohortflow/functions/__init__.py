"""Column expressions and run parameters shared by the operators."""
