"""DataFrame operators: splits, numbering, joins, aggregates and models."""
