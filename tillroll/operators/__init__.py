"""DataFrame operators: quality checks, cleansing, keys, dimensions, facts, marts and reports."""
