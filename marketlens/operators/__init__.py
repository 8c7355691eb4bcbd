"""Reusable DataFrame operators: filters, joins, aggregates and rankings."""
