"""Row-offset window operators.

Offsets and frames count rows within a series ordered by time, not calendar
distance: the panel drops incomplete days, and a lag then spans the gap.

Two execution paths share these definitions:

* ``series_window`` partitions by the series key.  Daily panels are bounded
  by the calendar (one row per day), so a series always fits one task.
* ``positions`` + ``halo_blocks`` split a long series (hourly or finer
  snapshots, where one series may hold a large share of the table) into
  blocks of consecutive rows.  Each block also receives copies of the few rows
  before and after it that its frames reach, so ordinary window functions
  over ``(series, block)`` give the same answer as over the whole series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketsignals.functions.columns import div
from marketsignals.session import materialize

KEYS = ("series_id",)


def series_window(keys: Sequence[str] = KEYS, ts: str = "ts") -> Window:
    return Window.partitionBy(*keys).orderBy(ts)


# ------------------------------------------------------------ row offsets --
def pct_change_col(x: str | Column, k: int, w: Window) -> Column:
    """x[i] / x[i-k] - 1; NULL when x[i-k] is missing or 0."""
    x = F.col(x) if isinstance(x, str) else x
    return div(x, F.lag(x, k).over(w)) - 1


def pct_change(df: DataFrame, cols: dict[str, tuple[str, int]], keys: Sequence[str] = KEYS,
               ts: str = "ts") -> DataFrame:
    """Add ``name = pct_change(source, k)`` for each ``name: (source, k)``."""
    w = series_window(keys, ts)
    return df.select("*", *[pct_change_col(src, k, w).alias(name) for name, (src, k) in cols.items()])


def row_diff(df: DataFrame, col: str, k: int = 7, name: str | None = None,
             keys: Sequence[str] = KEYS, ts: str = "ts") -> DataFrame:
    """x[i] - x[i-k] as a double."""
    w = series_window(keys, ts)
    x = F.col(col).cast("double")
    return df.withColumn(name or f"{col}_diff_{k}", x - F.lag(x, k).over(w))


def lag_columns(col: str, lags: Sequence[int], w: Window) -> list[Column]:
    return [F.lag(col, k).over(w).alias(f"{col}_lag_{k}") for k in lags]


def lag_features(df: DataFrame, col: str, lags: Sequence[int] = (1, 3, 6, 12, 24, 48),
                 keys: Sequence[str] = KEYS, ts: str = "ts") -> DataFrame:
    """``<col>_lag_k`` = value k rows earlier."""
    return df.select("*", *lag_columns(col, lags, series_window(keys, ts)))


def lagged_returns(df: DataFrame, asset: str, lags: Sequence[int] = (1, 4, 8),
                   names: Sequence[str] = ("1d", "3d", "7d"), keys: Sequence[str] = KEYS,
                   ts: str = "ts") -> DataFrame:
    """One-row returns of ``<asset>_price`` lagged by 1, 4 and 8 rows.

    The names say days, but the lags are rows: the 3- and 7-day returns are
    the one-row return 4 and 8 rows back.
    """
    w = series_window(keys, ts)
    r = pct_change_col(f"{asset}_price", 1, w)
    tmp = f"_{asset}_r1"
    out = df.withColumn(tmp, r)
    out = out.select("*", *[F.lag(tmp, k).over(w).alias(f"{asset}_return_{n}") for k, n in zip(lags, names)])
    return out.drop(tmp)


def next_row_label(df: DataFrame, col: str = "is_pure_stress_day", name: str = "target",
                   keys: Sequence[str] = KEYS, ts: str = "ts") -> DataFrame:
    """The next row's value; NULL on each series' last row."""
    return df.withColumn(name, F.lead(col, 1).over(series_window(keys, ts)))


def target_columns(col: str, horizon: int, w: Window) -> list[Column]:
    return [F.lead(col, h).over(w).alias(f"target_{h}") for h in range(1, horizon + 1)]


def horizon_targets(df: DataFrame, col: str, horizon: int = 48, keys: Sequence[str] = KEYS,
                    ts: str = "ts") -> DataFrame:
    """``target_h`` = value h rows ahead, h = 1..H."""
    return df.select("*", *target_columns(col, horizon, series_window(keys, ts)))


# ----------------------------------------------------------- rolling frames --
def full_mean(x: str | Column, size: int, w: Window) -> Column:
    """Trailing mean over ``size`` rows, NULL unless all are present."""
    f = w.rowsBetween(1 - size, 0)
    return F.when(F.count(x).over(f) == size, F.avg(x).over(f))


def full_std(x: str | Column, size: int, w: Window) -> Column:
    """Trailing sample deviation over ``size`` rows, NULL unless all are present."""
    f = w.rowsBetween(1 - size, 0)
    return F.when(F.count(x).over(f) == size, F.stddev_samp(x).over(f))


def rolling_mean(df: DataFrame, cols: dict[str, Sequence[int]], keys: Sequence[str] = KEYS,
                 ts: str = "ts") -> DataFrame:
    """``<col>_ma_<k>`` for each column and size; full windows only."""
    w = series_window(keys, ts)
    return df.select("*", *[full_mean(c, k, w).alias(f"{c}_ma_{k}") for c, ks in cols.items() for k in ks])


def rolling_volatility(df: DataFrame, cols: dict[str, str], sizes: Sequence[int] = (7, 30),
                       keys: Sequence[str] = KEYS, ts: str = "ts") -> DataFrame:
    """``prefix_volatility_<k>d`` = full-window sample std of a return column."""
    w = series_window(keys, ts)
    return df.select("*", *[full_std(src, k, w).alias(f"{prefix}_volatility_{k}d")
                            for k in sizes for prefix, src in cols.items()])


def rolling_stat_columns(col: str, sizes: Sequence[int], w: Window) -> list[Column]:
    out = []
    for k in sizes:
        f = w.rowsBetween(1 - k, 0)
        out += [F.avg(col).over(f).alias(f"{col}_ma_{k}"), F.stddev_samp(col).over(f).alias(f"{col}_std_{k}")]
    return out


def rolling_stats(df: DataFrame, col: str, sizes: Sequence[int] = (6, 12, 24, 48),
                  keys: Sequence[str] = KEYS, ts: str = "ts") -> DataFrame:
    """Trailing mean and sample std over partial windows (std of one value is NULL)."""
    return df.select("*", *rolling_stat_columns(col, sizes, series_window(keys, ts)))


def momentum_signal(df: DataFrame, specs: dict[str, tuple[str, int, int]], keys: Sequence[str] = KEYS,
                    ts: str = "ts") -> DataFrame:
    """``name = mean_short(col) / mean_long(col)`` for each ``name: (col, short, long)``."""
    w = series_window(keys, ts)
    return df.select("*", *[div(full_mean(c, s, w), full_mean(c, lg, w)).alias(name)
                            for name, (c, s, lg) in specs.items()])


def spike_signal(df: DataFrame, specs: dict[str, tuple[str, int]], keys: Sequence[str] = KEYS,
                 ts: str = "ts") -> DataFrame:
    """``name = col / mean_k(col)`` for each ``name: (col, k)``."""
    w = series_window(keys, ts)
    return df.select("*", *[div(F.col(c), full_mean(c, k, w)).alias(name) for name, (c, k) in specs.items()])


def forward_event_flag(df: DataFrame, col: str = "is_panic_day", k: int = 5,
                       name: str = "panic_in_next_days", keys: Sequence[str] = KEYS,
                       ts: str = "ts") -> DataFrame:
    """Max of ``col`` over rows max(i+1, k) .. i+k that exist.

    The flag is shifted k rows ahead and then maxed over k trailing rows, so
    rows 0..k-2 miss events in rows 1..k-1.  NULL on each series' last row.
    """
    w = series_window(keys, ts)
    shifted = f"_{name}_ahead"
    return (df.withColumn(shifted, F.lead(col, k).over(w))
            .withColumn(name, F.max(shifted).over(w.rowsBetween(1 - k, 0)).cast("int"))
            .drop(shifted))


# --------------------------------------------------------- long series path --
def positions(df: DataFrame, keys: Sequence[str] = KEYS, ts: str = "ts",
              bucket_seconds: int = 86_400, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Add ``_pos`` (0-based row position in its series) and ``_n`` (series rows).

    Rows are numbered inside time buckets, and each bucket's offset comes from
    a small table of bucket counts, so no task ever holds a whole series.
    """
    keys = list(keys)
    bucket = F.floor(F.unix_micros(F.col(ts).cast("timestamp")) / (bucket_seconds * 1_000_000))
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    wk = Window.partitionBy(*keys).orderBy("_bucket")
    counts = counts.select(*keys, "_bucket",
                           (F.sum("_c").over(wk.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_c"))
                           .alias("_offset"),
                           F.sum("_c").over(Window.partitionBy(*keys)).alias("_n"))
    wb = Window.partitionBy(*keys, "_bucket").orderBy(ts, *tiebreak)
    return (b.join(counts, [*keys, "_bucket"])
            .withColumn("_pos", F.col("_offset") + F.row_number().over(wb) - 1)
            .drop("_bucket", "_offset"))


def halo_blocks(df: DataFrame, back: int, ahead: int, block_rows: int = 100_000) -> DataFrame:
    """Cut positioned rows into blocks and copy the frame margins across.

    Every row lands in ``_blk = _pos // block_rows`` with ``_own = true``; the
    last ``back`` rows of a block are also copied into the next block and the
    first ``ahead`` rows into the previous one with ``_own = false``.  Frames
    of at most ``back`` rows behind and ``ahead`` rows ahead then see the same
    rows within a block as within the whole series.
    """
    block_rows = max(block_rows, back, ahead, 1)
    blk = F.floor(F.col("_pos") / block_rows)
    off = F.col("_pos") - blk * block_rows
    copies = F.array(
        F.struct(blk.alias("b"), F.lit(True).alias("own")),
        F.when(off >= block_rows - back, F.struct((blk + 1).alias("b"), F.lit(False).alias("own"))),
        F.when((off < ahead) & (blk > 0), F.struct((blk - 1).alias("b"), F.lit(False).alias("own"))))
    return (df.withColumn("_copy", F.explode(F.filter(copies, lambda c: c.isNotNull())))
            .withColumn("_blk", F.col("_copy.b")).withColumn("_own", F.col("_copy.own")).drop("_copy"))


def time_blocks(df: DataFrame, back: int, keys: Sequence[str] = KEYS, ts: str = "ts", block_rows: int = 100_000,
                bucket_seconds: int = 86_400) -> DataFrame:
    """Cut rows into blocks of whole time buckets, with copies of at least the ``back`` rows before each block.

    As in ``halo_blocks``, the rows of a block have ``_own = true`` and the copies
    do not.  Counts per bucket tell where blocks begin, so rows need no positions
    and are shuffled only once, into their blocks."""
    keys = list(keys)
    rows = df.withColumn("_bucket", F.floor(F.unix_micros(F.col(ts).cast("timestamp")) / (bucket_seconds * 1_000_000)))
    by_time, near = Window.partitionBy(*keys).orderBy("_bucket"), Window.partitionBy(*keys).orderBy("_upto").rangeBetween(1 - back, 0)
    blocks = (rows.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
              .withColumn("_upto", F.sum("_c").over(by_time))
              .withColumn("_near", F.min("_bucket").over(near))  # where the last ``back`` rows up to here begin
              .withColumn("_from", F.coalesce(F.lag("_near").over(by_time), "_bucket"))
              .groupBy(*keys, F.floor((F.col("_upto") - F.col("_c")) / block_rows).alias("_blk"))
              .agg(F.min("_from").alias("from"), F.min("_bucket").alias("own"), F.max("_bucket").alias("to"))
              .groupBy(*keys).agg(F.collect_list(F.struct("_blk", "from", "own", "to")).alias("_blocks")))
    reached = F.filter("_blocks", lambda b: F.col("_bucket").between(b["from"], b["to"]))
    return (rows.join(materialize(blocks), keys).withColumn("_block", F.explode(reached))
            .withColumns({"_blk": F.col("_block._blk"), "_own": F.col("_bucket") >= F.col("_block.own")})
            .drop("_blocks", "_block", "_bucket"))


def block_window(keys: Sequence[str] = KEYS) -> Window:
    return Window.partitionBy(*keys, "_blk").orderBy("_pos")


def own_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col("_own")).drop("_own", "_blk")


# ------------------------------------------------------------ splits, folds --
def split_tag(pos: Column, n: Column, test: float = 0.2, validation: float = 0.15) -> Column:
    """train / validation / test by position: the last ``test`` share is test,
    and the last ``validation`` share of the rest is validation."""
    m = F.floor(n * (1 - test))
    return (F.when(pos >= m, F.lit("test"))
            .when(pos >= F.floor(m * (1 - validation)), F.lit("validation"))
            .otherwise(F.lit("train")))


def chronological_split(df: DataFrame, keys: Sequence[str] = KEYS, ts: str = "ts", test: float = 0.2,
                        validation: float | None = 0.15, bucket_seconds: int = 86_400) -> DataFrame:
    """Tag rows train / validation / test by time position within each series.

    With ``validation=None`` only train and test are used.
    """
    p = positions(df, keys, ts, bucket_seconds)
    tag = split_tag(F.col("_pos"), F.col("_n"), test, validation if validation is not None else 0.0)
    return p.withColumn("split", tag).drop("_pos", "_n")


def split_by_time(df: DataFrame, keys: Sequence[str] = KEYS, ts: str = "ts") -> DataFrame:
    """Add ``split`` as ``chronological_split`` does, for a stored table whose times are unique within a series.

    Only keys and times are numbered.  The rows are tagged by the times at which
    the validation and test parts of their series begin."""
    keys = list(keys)
    p = positions(df.select(*keys, ts), keys, ts).withColumn("split", split_tag(F.col("_pos"), F.col("_n")))
    starts = materialize(p.groupBy(*keys).agg(*[F.min(F.when(F.col("split") == s, F.col(ts))).alias(f"_{s}") for s in ("validation", "test")]))
    tag = (F.when(F.col(ts) >= F.col("_test"), F.lit("test")).when(F.col(ts) >= F.col("_validation"), F.lit("validation"))
           .otherwise(F.lit("train")))
    return df.join(starts, keys).withColumn("split", tag).drop("_validation", "_test")


def expanding_folds(df: DataFrame, folds: int = 5, keys: Sequence[str] = KEYS, ts: str = "ts",
                    bucket_seconds: int = 86_400) -> DataFrame:
    """Expanding-window time folds: with s = n // (folds + 1), fold j tests rows
    n - (folds - j) s .. n - (folds - 1 - j) s - 1 and trains on all earlier rows.

    One output row per (fold, input row used), with ``role`` train or test.
    """
    p = positions(df, keys, ts, bucket_seconds)
    s = F.floor(F.col("_n") / (folds + 1))
    p = p.withColumn("_s", s).filter(F.col("_s") > 0)
    f = p.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(folds - 1))))
    start = F.col("_n") - (folds - F.col("fold")) * F.col("_s")
    end = start + F.col("_s")
    return (f.filter(F.col("_pos") < end)
            .withColumn("role", F.when(F.col("_pos") >= start, F.lit("test")).otherwise(F.lit("train")))
            .withColumn("fold", F.col("fold").cast("int"))
            .drop("_pos", "_n", "_s"))


def sequence_windows(df: DataFrame, features: Sequence[str], targets: Sequence[str], length: int,
                     keys: Sequence[str] = KEYS, ts: str = "ts", split: str = "split",
                     block_rows: int = 10_000, last: dict[str, str] | None = None) -> DataFrame:
    """Pair the previous ``length`` feature rows with the current row's targets.

    Windows never cross a split: a row is kept only when ``length`` earlier
    rows of its own split exist.  Output: keys, ts, split, ``features``
    (``length`` x F, oldest first) and ``targets``.  ``last`` adds columns of the
    window's last row, as ``name: column``.

    A window is ``length`` times the size of its row, and models take long over
    it.  So the blocks are dealt to a few tasks per core, however small the rows.
    """
    keys = list(keys)
    part = [*keys, split]
    spark = df.sparkSession
    tasks = max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    h = time_blocks(df, length, part, ts, block_rows).repartition(tasks, *part, "_blk")
    w = Window.partitionBy(*part, "_blk").orderBy(ts)
    vec = F.array(*[F.col(c).cast("double") for c in features])
    out = h.withColumn("features", F.collect_list(vec).over(w.rowsBetween(-length, -1)))
    out = out.select("*", *[F.lag(c).over(w).alias(name) for name, c in (last or {}).items()])
    out = own_rows(out).filter(F.size("features") == length)
    return out.select(*keys, ts, split, "features",
                      F.array(*[F.col(c).cast("double") for c in targets]).alias("targets"), *(last or {}))
