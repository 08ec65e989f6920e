"""Column expressions shared by the operators: JSON handling, keys, typing and text tests."""
