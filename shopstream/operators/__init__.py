"""DataFrame operators: parse, validate, dedup, aggregate, check."""
