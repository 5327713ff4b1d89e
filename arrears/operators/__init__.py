"""DataFrame operators: selection, joins, top-1 and ranking, slots, batches, sets."""
