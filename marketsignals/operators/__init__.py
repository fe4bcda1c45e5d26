"""DataFrame operators: windows, statistics, events, scaling and evaluation."""
