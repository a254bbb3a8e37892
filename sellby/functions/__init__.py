"""Scalar business rules. Each maps `Column`s to a `Column` using only built-in expressions."""
