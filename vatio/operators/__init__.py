"""DataFrame operators: portfolio filters, daily totals, joins, price lookups, ordering, sketches."""
