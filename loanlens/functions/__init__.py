"""Column builders: the borrower key, value parsing and the point rules of a scoring policy."""
