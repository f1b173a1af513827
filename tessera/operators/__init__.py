"""DataFrame → DataFrame operators: deduplication, joins, ranking, windows, validation, graphs."""
