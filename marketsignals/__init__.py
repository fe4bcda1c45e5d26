"""Spark-native analytics for crypto-market time series.

The package turns raw feed downloads and metric snapshots into aligned
daily and hourly panels, derives rolling, lagged and market-structure
features, flags panic and stress events, tests whether one precedes the
other, and fits and evaluates stress classifiers and multi-horizon volume
forecasters with MLlib.  Every operator is a ``DataFrame -> DataFrame``
function that works within each series key, so one series or many run the
same way on a cluster.
"""

__all__ = ["session"]
