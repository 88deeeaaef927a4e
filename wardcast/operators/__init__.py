"""DataFrame operators for profiling, cleaning, sampling and evaluating cohorts."""
