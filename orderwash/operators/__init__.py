"""Reusable relational operators: keep-first, joins, ranking and skew profiles."""
