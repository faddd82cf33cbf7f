"""DataFrame operators: statistics, ordering, profiling, cleaning, metrics and trees."""
