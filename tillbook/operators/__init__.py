"""Domain-agnostic DataFrame operators for history tracking, merges, data quality checks, ranking and graphs."""
