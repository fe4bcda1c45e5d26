"""Streaming upsert of metric snapshots into a current-state table.

Deliveries arrive as files; Structured Streaming reads them in micro-batches
and ``foreachBatch`` merges each batch into the table:

* each micro-batch is reduced to its latest delivery per (series, ts) and
  written to ``deltas/batch_id=<id>``, overwriting that folder, so a batch
  replayed after a restart writes the same rows again;
* every ``compact_every`` batches the deltas since the last time are folded
  into ``base``, which is partitioned by day; only the days that they touch are
  read and rewritten;
* the current table is the base plus the deltas not folded in yet, reduced
  once more by (series, ts).

"Latest" is the max by (received_at, snapshot_id), which is associative,
commutative and idempotent, so batch order, replays and late deliveries
(days late, never dropped: there is no watermark) all give the same table.
The stream's own checkpoint records which files each batch read, so a
restart resumes with the next batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketsignals.session import path_exists
from marketsignals.sources.snapshots import SNAPSHOT_COLUMNS, current_snapshots


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if path_exists(spark, path) else None


def _folded(spark: SparkSession, root: str) -> int:
    """The last batch that is folded into the base; -1 if none is."""
    done = _read(spark, f"{root}/folded")
    row = done.agg(F.max("upto").alias("upto")).first() if done else None
    return -1 if row is None or row["upto"] is None else row["upto"]


def _open_deltas(spark: SparkSession, root: str) -> DataFrame | None:
    deltas = _read(spark, f"{root}/deltas")
    return deltas.filter(F.col("batch_id") > _folded(spark, root)).select(*SNAPSHOT_COLUMNS) if deltas else None


def read_current(spark: SparkSession, table_dir: str, schema: T.StructType | None = None) -> DataFrame:
    """The current table: the base and the later deltas, reduced."""
    root = table_dir.rstrip("/")
    parts = [p.select(*SNAPSHOT_COLUMNS) for p in (_read(spark, f"{root}/base"), _open_deltas(spark, root)) if p]
    if not parts:
        if schema is None:
            raise FileNotFoundError(f"no table under {root}")
        return spark.createDataFrame([], schema)
    return current_snapshots(reduce(DataFrame.unionByName, parts)).select(*SNAPSHOT_COLUMNS)


def fold_deltas(spark: SparkSession, table_dir: str, upto: int) -> None:
    """Fold the deltas up to a batch into the base, day by day touched.

    The result is written aside first, since it depends on what it replaces.
    A stop in between leaves deltas that are folded again to the same effect."""
    root, day = table_dir.rstrip("/"), F.to_date("ts")
    deltas = _open_deltas(spark, root).withColumn("day", day)
    base = _read(spark, f"{root}/base")
    if base:
        deltas = deltas.unionByName(base.join(deltas.select("day").distinct(), "day", "left_semi"), allowMissingColumns=True)
    aside = f"{root}/merged/upto={upto}"
    current_snapshots(deltas).select(*SNAPSHOT_COLUMNS).write.mode("overwrite").parquet(aside)
    (spark.read.parquet(aside).select(*SNAPSHOT_COLUMNS).withColumn("day", day)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{root}/base"))
    spark.createDataFrame([(upto,)], "upto long").write.mode("append").parquet(f"{root}/folded")


def merge_batch(table_dir: str, compact_every: int = 10):
    """The ``foreachBatch`` function that merges one micro-batch."""
    root = table_dir.rstrip("/")

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        current_snapshots(batch).select(*SNAPSHOT_COLUMNS).write.mode("overwrite").parquet(
            f"{root}/deltas/batch_id={batch_id}")
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            fold_deltas(spark, root, batch_id)

    return merge


def upsert_snapshot_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                           schema: T.StructType, files_per_batch: int = 1, compact_every: int = 10,
                           available_now: bool = True):
    """Stream Parquet delivery files from ``source_dir`` into the current table.

    With ``available_now`` the query processes every file present and stops
    (a scheduled incremental run); otherwise it keeps running and the query
    handle is returned.
    """
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))
    writer = (stream.writeStream.foreachBatch(merge_batch(table_dir, compact_every))
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.start()
