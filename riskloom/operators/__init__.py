"""Generic DataFrame operators, parameterized by keys and columns, with no credit-specific logic."""
