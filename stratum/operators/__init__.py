"""DataFrame operators: version history, dense keys, lookups, quality checks and sketches."""
