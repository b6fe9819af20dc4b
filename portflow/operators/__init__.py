"""Reusable DataFrame operators: cleaning, joins, aggregation, reshaping and windows."""
