"""Generic relational operators: de-duplication, ranking, surrogate keys, SCD merges."""
