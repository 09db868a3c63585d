"""Column functions. All are built-in expressions, and give null for input that they can't read."""
