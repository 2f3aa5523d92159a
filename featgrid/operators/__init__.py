"""Feature-declaration operators: filters, aggregates, specs, the extractor and joins."""
