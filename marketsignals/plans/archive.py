"""The snapshot archive: a time-ordered layout, the history of revisions and full-hour snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketsignals.operators import windows as W
from marketsignals.sources.snapshots import MEASURE_COLUMNS

HOUR = 3600
#: Rows of a slice of the time-ordered table, about; each slice is one file.
SLICE_ROWS = 1_000_000


# ------------------------------------------------------------- time order --
def write_time_ordered(metrics: DataFrame, path: str, slice_rows: int = SLICE_ROWS) -> None:
    """Write all deliveries sorted by (ts, snapshot_id), with their ``position`` from 1.

    The table is cut into slices of consecutive rows, one file each, and
    ``<path>/slices`` lists the times and positions that each slice spans.

    A small table of rows per hour gives each hour its slice and the slice its
    first position, so the rows are shuffled once and no task holds more than
    a slice; only an hour with more rows than ``slice_rows`` makes a longer one."""
    # A missing time sorts first.
    hour = F.coalesce(F.floor(F.unix_seconds("ts") / HOUR), F.lit(-(1 << 40)))
    rows = metrics.withColumn("_hour", hour)
    before = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (rows.groupBy("_hour").agg(F.count(F.lit(1)).alias("_rows"))
             .withColumn("_start", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
             .withColumn("_slice", F.floor(F.col("_start") / slice_rows))
             .withColumn("_start", F.min("_start").over(Window.partitionBy("_slice"))))
    within = Window.partitionBy("slice").orderBy("ts", "snapshot_id")
    (rows.join(hours.select("_hour", "_start", F.lpad(F.col("_slice").cast("string"), 12, "0").alias("slice")), "_hour")
     .withColumn("position", F.col("_start") + F.row_number().over(within))
     .select("slice", "position", *metrics.columns)
     .write.mode("overwrite").partitionBy("slice").parquet(f"{path}/rows"))
    written = metrics.sparkSession.read.parquet(f"{path}/rows")
    (written.groupBy("slice").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                                  F.min("position").alias("first_position"), F.max("position").alias("last_position"))
     .coalesce(1).write.mode("overwrite").parquet(f"{path}/slices"))


def read_time_ordered(spark: SparkSession, path: str, since: datetime | None = None, until: datetime | None = None,
                      limit: int | None = None) -> DataFrame:
    """Rows of a time-ordered table with ``since`` <= ts < ``until``, or the first ``limit`` rows.

    Only the files of slices that overlap the range are opened."""
    slices, wanted = spark.read.parquet(f"{path}/slices"), F.lit(True)
    rows = spark.read.parquet(f"{path}/rows")
    if since is not None:
        slices, wanted = slices.filter(F.col("last_ts") >= F.lit(since)), wanted & (F.col("ts") >= F.lit(since))
    if until is not None:
        slices, wanted = slices.filter(F.col("first_ts") < F.lit(until)), wanted & (F.col("ts") < F.lit(until))
    if limit is not None:
        slices, wanted = slices.filter(F.col("first_position") <= limit), wanted & (F.col("position") <= limit)
    if since is not None or until is not None or limit is not None:
        span = slices.agg(F.min("slice"), F.max("slice")).first()  # the chosen slices follow one another
        wanted &= F.col("slice").between(*span) if span[0] is not None else F.lit(False)
    return rows.filter(wanted).drop("slice")


# ---------------------------------------------------------------- history --
def metric_history(metrics: DataFrame, keys: Sequence[str] = ("series_id", "ts")) -> DataFrame:
    """Every version of a snapshot, with the time from and until which it was the current one.

    A delivery that changes no measure starts no version.  Of deliveries
    received at one instant only the highest snapshot_id counts."""
    keys = list(keys)
    order = Window.partitionBy(*keys).orderBy("received_at", "snapshot_id")
    measures = F.struct(*MEASURE_COLUMNS)
    last = metrics.withColumn("_next", F.lead("received_at").over(order)).filter(
        "_next is null or _next > received_at")
    changed = (last.withColumns({"_first": F.row_number().over(order) == 1, "_same": F.lag(measures).over(order).eqNullSafe(measures)})
               .filter("_first or not _same"))
    return changed.select(*keys, F.row_number().over(order).alias("version"), "snapshot_id",
                          F.col("received_at").alias("valid_from"), F.lead("received_at").over(order).alias("valid_to"),
                          *MEASURE_COLUMNS)


# ------------------------------------------------------------- full hours --
def hourly_metrics(snapshots: DataFrame, keys: Sequence[str] = ("series_id",), ts: str = "ts",
                   block_rows: int = 100_000) -> DataFrame:
    """One row per series and full UTC hour, with the measures of the newest snapshot up to that hour.

    ``source_ts`` is that snapshot's time and ``age_seconds`` how old it is.
    Hours run from the first to the last that the series' snapshots enclose.
    Each snapshot yields the hours until the next one, which it finds in blocks
    of consecutive rows, so a series of any length spreads over many tasks."""
    keys = list(keys)
    rows = W.halo_blocks(W.positions(snapshots, keys, ts), back=0, ahead=1, block_rows=block_rows)
    rows = W.own_rows(rows.withColumn("_next", F.lead(ts).over(W.block_window(keys))))
    micros, second = F.unix_micros(F.col(ts)), 1_000_000
    first = F.ceil(micros / (HOUR * second))
    # The last snapshot of a series covers its own hour only, if it falls on one.
    end = F.coalesce(F.ceil(F.unix_micros("_next") / (HOUR * second)), F.floor(micros / (HOUR * second)) + 1)
    hours = rows.filter(first < end).withColumn("_hour", F.explode(F.sequence(first, end - 1)))
    at = F.col("_hour") * HOUR
    return hours.select(*keys, F.timestamp_seconds(at).alias(ts), F.col(ts).alias("source_ts"),
                        F.floor((at * second - micros) / second).alias("age_seconds"), *MEASURE_COLUMNS)
