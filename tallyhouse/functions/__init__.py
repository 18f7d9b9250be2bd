"""Column expressions. All are made of built-in functions, so no row passes through Python."""
