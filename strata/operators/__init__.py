"""Generic DataFrame operators: reshaping, null filling, profiling, grouping, ranking, graphs."""
