"""Positions and neighbours in a global order, without one task per group or for all rows."""

from __future__ import annotations

import bisect

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = 512
ROWS_PER_SLICE = 1000
MAX_SLICES = 1 << 16


def running_total(df: DataFrame, group: str, order: list[str], value: str | Column, name: str,
                  parts: int = PARTS) -> DataFrame:
    """Add the sum of ``value`` over the rows before each row of its group.

    The rows of a group are dealt by a hash of ``order`` into ``parts`` parts,
    which follow one another; a part's rows are sorted by ``order``.  Only part
    sums pass through one window per group, so a group of any share of the
    rows is spread over many tasks.  ``group`` must not be null."""
    amount = F.col(value) if isinstance(value, str) else value
    dealt = df.withColumns({"_part": F.pmod(F.xxhash64(*order), F.lit(parts)), "_value": amount})
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("_sum").over(before.partitionBy(group)), F.lit(0))
    sums = (dealt.groupBy(group, "_part").agg(F.sum("_value").alias("_sum"))
            .select(group, "_part", start.alias("_start")))
    inside = Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (dealt.withColumn(name, F.coalesce(F.sum("_value").over(inside), F.lit(0)))
            .join(sums, [group, "_part"])
            .withColumn(name, F.col(name) + F.col("_start")).drop("_part", "_value", "_start"))


def in_slices(df: DataFrame, key: str, ties: str, circular: bool = False) -> DataFrame:
    """Deal rows into slices of consecutive ``key`` values.

    Partitions are sorted by slice, ``place``, ``key`` and ``ties``.

    Each slice also gets the rows next to its two ends, so that a pass over a
    partition sees every row's neighbours.  Such a guest has the ``place`` -1
    (before the slice) or 1 (after it); other rows have 0.  With ``circular``,
    the first row also follows the last one.
    Only the first and last key of each slice reach the driver: at most
    ``MAX_SLICES`` pairs.  Rows with a null key are dropped."""
    keys = df.select(key).where(F.col(key).isNotNull())
    n = min(MAX_SLICES, keys.count() // ROWS_PER_SLICE + 1)
    ends = (keys.repartitionByRange(n, key).groupBy(F.spark_partition_id())
            .agg(F.min(key).alias("first"), F.max(key).alias("last")).orderBy("first").collect())
    firsts, lasts = [r["first"] for r in ends], [r["last"] for r in ends]

    @F.pandas_udf("array<long>")
    def seats(values: pd.Series) -> pd.Series:
        out = []
        for v in values:
            own = bisect.bisect_right(firsts, v) - 1
            found = [(own, 0)]
            if v == firsts[own] and (own or circular):
                found.append(((own or len(firsts)) - 1, 1))
            if v == lasts[own] and own + 1 < len(firsts):
                found.append((own + 1, -1))
            out.append([3 * s + p + 1 for s, p in found])
        return pd.Series(out)

    return (df.where(F.col(key).isNotNull()).withColumn("_seat", F.explode(seats(key)))
            .withColumn("slice", F.floor(F.col("_seat") / 3)).withColumn("place", F.col("_seat") % 3 - 1).drop("_seat")
            .repartition("slice").sortWithinPartitions("slice", "place", key, ties))
