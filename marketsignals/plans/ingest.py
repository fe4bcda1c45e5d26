"""Ingest job: feed downloads -> current points -> daily market panel.

``ingest`` is the batch job: one scan and one parse of every download, one
aggregation to current points, quarantine rows carried through the same
aggregation, so both tables come from a single pass and are written with
overwrite (a rerun writes the same tables).  ``upsert_market_panel`` is the
incremental job: it keeps the current-point table as its state and merges
later downloads into it batch by batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketsignals.session import path_exists
from marketsignals.sources import feeds

BAD_RECORD = "_bad_record"
PANEL_COLUMNS = ["series_id", "ts", *feeds.MEASURES]
PANEL_SCHEMA = ", ".join(["series_id string", "ts date", *(f"{m} {'int' if m == 'fng_value' else 'double'}"
                                                            for m in feeds.MEASURES)])


def market_panel(points: DataFrame) -> DataFrame:
    """Days on which all ten measures have a current point; never filled."""
    return feeds.wide(points, list(feeds.MEASURES)).select(*PANEL_COLUMNS)


def build_market_panel(payloads: DataFrame) -> DataFrame:
    """Seven feeds -> one row per series and day holding all ten measures."""
    return market_panel(feeds.daily_points(payloads))


def staged(payloads: DataFrame) -> DataFrame:
    """Current points and quarantine rows from one parse of each body.

    A quarantined payload becomes one marker row (``measure`` NULL) that
    passes through the point aggregation keyed by its payload id, so both
    outputs come out of a single scan, parse and shuffle.
    """
    return feeds.current_points(feeds.feed_points(feeds.parse_payloads(payloads), markers=True))


def ingest(spark: SparkSession, payloads: DataFrame, out_dir: str) -> dict[str, str]:
    """Write ``points``, ``quarantine``, ``panel`` and ``panel_csv`` under ``out_dir``.

    The staged aggregate is written once; the three tables are split from it.
    Every write overwrites, so a rerun after a stop leaves the same tables.
    Returns the table paths.
    """
    paths = {name: os.path.join(out_dir, name)
             for name in ("staged", "points", "quarantine", "panel", "panel_csv")}
    staged(payloads).write.mode("overwrite").parquet(paths["staged"])
    st = spark.read.parquet(paths["staged"])
    st.filter(F.col("measure").isNotNull()).select(*feeds.POINTS_SCHEMA.fieldNames()) \
        .write.mode("overwrite").parquet(paths["points"])
    st.filter(F.col("measure").isNull()).select(
        F.col("source_payload_id").alias("payload_id"), "series_id", "feed", "fetched_at", "reason") \
        .write.mode("overwrite").parquet(paths["quarantine"])
    panel = market_panel(spark.read.parquet(paths["points"]))
    panel.write.mode("overwrite").parquet(paths["panel"])
    export_csv(spark.read.parquet(paths["panel"]), paths["panel_csv"])
    return paths


#: Text of any content survives: values are quoted, and quotes doubled.  A null is a character that no text holds,
#: which keeps it apart from an empty text.
CSV_FORMAT = {"header": True, "escape": '"', "nullValue": "\0", "ignoreLeadingWhiteSpace": False,
              "ignoreTrailingWhiteSpace": False, "lineSep": "\n"}
#: Rows of a CSV file; a file whose texts may hold line breaks is read by one task.
CSV_FILE_ROWS = 1_000_000


def export_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a CSV folder with a header row in each file."""
    (df.write.mode(mode).options(**CSV_FORMAT).option("quoteAll", True)
     .option("maxRecordsPerFile", CSV_FILE_ROWS).csv(path))


def read_csv_table(spark: SparkSession, path: str, schema: StructType, out_dir: str) -> DataFrame:
    """Read a CSV folder with a header and an explicit schema; bad records go to ``<out_dir>/quarantine``.

    A record is bad if it has too few or too many fields, or one that isn't of
    its column's type.  The quarantine holds it as it was written, in the column
    ``record``; the other records are written to ``<out_dir>/rows`` and returned."""
    whole = StructType([*schema, StructField(BAD_RECORD, StringType())])
    parsed = (spark.read.schema(whole).options(**CSV_FORMAT).option("multiLine", True).option("mode", "PERMISSIVE")
              .option("columnNameOfCorruptRecord", BAD_RECORD).csv(path))
    # Spark parses only the columns that a query asks for, so all are stored before the records are told apart.
    parsed.write.mode("overwrite").parquet(f"{out_dir}/parsed")
    parsed, bad = spark.read.parquet(f"{out_dir}/parsed"), F.col(BAD_RECORD)
    parsed.filter(bad.isNotNull()).select(bad.alias("record")).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    parsed.filter(bad.isNull()).drop(BAD_RECORD).write.mode("overwrite").parquet(f"{out_dir}/rows")
    return spark.read.parquet(f"{out_dir}/rows")


# ------------------------------------------------------------- incremental --
STATE_COLUMNS = [*feeds.POINTS_SCHEMA.fieldNames(), "fetched_at", "epoch"]


def merge_points(state: DataFrame | None, batch_points: DataFrame) -> DataFrame:
    """Latest-fetch merge of staged batch points into the point state.

    The max by (fetched_at, payload id, epoch, value) is associative,
    commutative and idempotent, so merging a batch twice, or in pieces, or
    after a restart gives the same table.
    """
    pts = batch_points.select("series_id", "measure", "ts", "value",
                              F.col("source_payload_id").alias("payload_id"), "fetched_at", "epoch",
                              F.lit(None).cast("string").alias("feed"), F.lit(None).cast("string").alias("reason"))
    if state is not None:
        pts = pts.unionByName(state.select("series_id", "measure", "ts", "value",
                                           F.col("source_payload_id").alias("payload_id"), "fetched_at", "epoch",
                                           F.lit(None).cast("string").alias("feed"),
                                           F.lit(None).cast("string").alias("reason")))
    return feeds.current_points(pts).select(*STATE_COLUMNS)


def _after(us: int | None, upto: int | None = None):
    """``fetched_at`` within (us, upto] microseconds, as plain comparisons that reach the Parquet scan."""
    cond = F.lit(True)
    if us is not None:
        cond = cond & (F.col("fetched_at") > F.timestamp_micros(F.lit(us)))
    if upto is not None:
        cond = cond & (F.col("fetched_at") <= F.timestamp_micros(F.lit(upto)))
    return cond


def last_fetched(spark: SparkSession, store: str) -> tuple[int, int | None]:
    """(number of the next batch, latest fetch time merged so far) of a stored panel."""
    path = f"{store.rstrip('/')}/progress"
    if not path_exists(spark, path):
        return 0, None
    row = spark.read.parquet(path).agg(F.max("batch").alias("batch"), F.max("upto").alias("upto")).first()
    return (0, None) if row["batch"] is None else (row["batch"] + 1, row["upto"])


def merge_batch(spark: SparkSession, payloads: DataFrame, store: str, batch: int, upto: int) -> None:
    """Merge one batch of downloads into the stored points, quarantine and panel.

    Only the months that the batch has points of are read and rewritten.  Each
    step can be repeated with the same result, and the progress row comes
    last, so a stopped batch is simply merged again."""
    root = store.rstrip("/")
    work = f"{root}/batches/{batch}"
    staged(payloads).withColumn("month", F.year("ts") * 100 + F.month("ts")).write.mode("overwrite").parquet(f"{work}/staged")
    st = spark.read.parquet(f"{work}/staged")
    new = st.filter(F.col("measure").isNotNull())
    months = [r["month"] for r in new.select("month").distinct().collect()]  # bounded by the calendar
    held = spark.read.parquet(f"{root}/points").filter(F.col("month").isin(months)) if path_exists(spark, f"{root}/points") else None
    (merge_points(held, new).withColumn("month", F.year("ts") * 100 + F.month("ts"))
     .write.mode("overwrite").partitionBy("month").parquet(f"{work}/points"))
    if months:
        merged = spark.read.parquet(f"{work}/points")
        replace = {"partitionOverwriteMode": "dynamic"}
        merged.write.mode("overwrite").options(**replace).partitionBy("month").parquet(f"{root}/points")
        (market_panel(merged).withColumn("month", F.year("ts") * 100 + F.month("ts"))
         .write.mode("overwrite").options(**replace).partitionBy("month").parquet(f"{root}/panel"))
    (st.filter(F.col("measure").isNull())
     .select(F.col("source_payload_id").alias("payload_id"), "series_id", "feed", "fetched_at", "reason")
     .write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch}"))
    spark.createDataFrame([(upto,)], "upto long").write.mode("overwrite").parquet(f"{root}/progress/batch={batch}")


def upsert_market_panel(spark: SparkSession, payloads: DataFrame, store: str, cut=None,
                        batches: int = 4, stop_after: int | None = None) -> DataFrame:
    """Merge the downloads fetched since the last run into the stored panel.

    Every merged batch records its latest fetch time, and a run takes the
    downloads after the latest one recorded, in up to ``batches`` batches of
    fetch order.  A new store is first built from the downloads fetched at or
    before the timestamp ``cut``, if given.  ``stop_after`` ends the run after
    so many batches.  Returns the panel.
    """
    number, since = last_fetched(spark, store)
    fetched = F.unix_micros("fetched_at")
    edges = []
    if since is None and cut is not None:
        first = payloads.filter(F.col("fetched_at") <= F.lit(cut)).select(F.max(fetched)).first()[0]
        edges = [first] if first is not None else []
    open_since = edges[-1] if edges else since
    later = payloads.filter(_after(open_since)).select(
        F.percentile_approx(fetched, [i / batches for i in range(1, batches)] or [1.0], 10_000).alias("e"), F.max(fetched).alias("last")).first()
    edges += sorted({*(later["e"] or []), later["last"]} - {None})
    for upto in edges[:stop_after]:
        merge_batch(spark, payloads.filter(_after(since, upto)), store, number, upto)
        number, since = number + 1, upto
    panel = f"{store.rstrip('/')}/panel"
    # Until a day is complete the stored panel has no file to take a schema from.
    return (spark.read.schema(PANEL_SCHEMA).parquet(panel).select(*PANEL_COLUMNS) if path_exists(spark, panel)
            else spark.createDataFrame([], PANEL_SCHEMA))


# ------------------------------------------------------------- gap report --
GAP_COLUMNS = ["series_id", "feed", "measure", "gap_start", "gap_end", "missing_days"]


def panel_gaps(points: DataFrame) -> DataFrame:
    """Runs of consecutive days on which a measure has no current point.

    A series' span runs from its first to its last day with any point.  The
    panel keeps a day only when all ten measures are present, so every span
    day missing from the panel lies in at least one run, and the run names
    the feed to fetch again.  A measure the series never has is one run over
    the whole span.  Returns ``GAP_COLUMNS``, one row per run.

    Runs between present days come from ``lag`` within (series, measure),
    a window bounded by the calendar; the ends come from a table of one row
    per series and measure.  No day-by-measure grid is built.  ``points`` is
    read twice, so it should be a stored table.
    """
    # One shuffle by (series, measure), a key of at most one row per calendar
    # day, serves both the window and the per-measure ends.
    pts = (points.filter(F.col("measure").isNotNull()).select("series_id", "measure", "ts")
           .repartition("series_id", "measure"))
    ends = pts.groupBy("series_id", "measure").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    span = ends.groupBy("series_id").agg(F.min("first").alias("lo"), F.max("last").alias("hi"))
    w = Window.partitionBy("series_id", "measure").orderBy("ts")
    prev = F.lag("ts").over(w)
    inner = (pts.select("series_id", "measure", F.date_add(prev, 1).alias("gap_start"),
                        F.date_sub("ts", 1).alias("gap_end"))
             .filter(F.col("gap_start") <= F.col("gap_end")))
    bounds = (span.select("series_id", "lo", "hi", F.explode(F.array(*[F.lit(m) for m in feeds.MEASURES]))
                          .alias("measure"))
              .join(ends, ["series_id", "measure"], "left"))
    edge = bounds.select("series_id", "measure", F.explode(F.array(
        F.struct(F.col("lo").alias("gap_start"),
                 F.coalesce(F.date_sub("first", 1), F.col("hi")).alias("gap_end")),
        F.struct(F.date_add("last", 1).alias("gap_start"), F.col("hi").alias("gap_end")))).alias("g"))
    edge = (edge.select("series_id", "measure", "g.gap_start", "g.gap_end")
            .filter(F.col("gap_start") <= F.col("gap_end")))
    feed_of = F.create_map(*[F.lit(x) for kv in feeds.MEASURES.items() for x in kv])
    return (inner.unionByName(edge)
            .select("series_id", feed_of[F.col("measure")].alias("feed"), "measure", "gap_start", "gap_end",
                    (F.datediff("gap_end", "gap_start") + 1).alias("missing_days")))
