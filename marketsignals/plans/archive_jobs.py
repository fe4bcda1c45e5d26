"""Jobs over the snapshot archive of a tables folder (``market_metrics``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketsignals.plans import archive as A
from marketsignals.plans.forecast_jobs import snapshots
from marketsignals.session import read_table, work_dir


def time_ordered(spark: SparkSession, tables_dir: str, limit: int | None = None) -> DataFrame:
    """Writes all deliveries in time order; returns them, or the first ``limit``."""
    path = work_dir(spark, "time-ordered")
    A.write_time_ordered(read_table(spark, tables_dir, "market_metrics"), path)
    return A.read_time_ordered(spark, path, limit=limit)


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def metric_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every version of every snapshot with its validity, so that a backtest sees only what was known then."""
    return _stored(A.metric_history(read_table(spark, tables_dir, "market_metrics")), "metric-history")


def hourly_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the current snapshots brought to full hours."""
    return _stored(A.hourly_metrics(snapshots(spark, tables_dir)), "hourly-metrics")
