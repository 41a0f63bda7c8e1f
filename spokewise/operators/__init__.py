"""Table-level operators: cleaning, distributed ranking, data quality, hierarchies, merges."""
