"""One function per query, taking (spark, folder of landed tables), with DuckDB statements of the same results."""
