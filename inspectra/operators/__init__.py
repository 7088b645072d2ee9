"""DataFrame operators: cleansing, quality rules, profiling, star schema, marts and reports."""
