"""Column functions: cleansing rules and calendar helpers, all built-in Spark expressions."""
