"""Skew-resistant ranking, running totals, joins and graph algorithms."""
