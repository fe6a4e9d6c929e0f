"""Plans: the layer builders (bronze, silver, gold), checks and reports composed from operators."""
