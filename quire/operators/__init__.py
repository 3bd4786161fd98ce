"""DataFrame-in, DataFrame-out operators for the three workloads."""
