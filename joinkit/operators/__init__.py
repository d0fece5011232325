"""DataFrame-to-DataFrame operators: keying, joins, counts, partitioning and key statistics."""
