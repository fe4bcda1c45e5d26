"""Mix text sources to target weights by drawing fixed-length blocks of words."""

from __future__ import annotations

from collections.abc import Iterator
from math import gcd

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketsignals.llm.ordering import running_total
from marketsignals.session import materialize

BLOCK_WORDS = 256
SHARD_BLOCKS = 1 << 16
#: Groups of output shards whose draws the driver makes; tasks make those of the shards in a group.
DRAW_GROUPS = 1 << 10
MAX_REPEATS = 3
SEED = 17


def word_count(text: str = "text"):
    """Number of words (runs of other than ASCII white space) of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: dict, max_repeats: int = MAX_REPEATS) -> dict:
    """Words to take from each source.

    Sources in code point order (null last) weigh 1, 2, 3 and again, and share
    the sum of all sizes by weight.  A target stops at ``max_repeats`` times
    its source's size; the excess is shared by weight among the others until
    none is above."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    targets, open_sources, left = {}, set(order), float(sum(sizes.values()))
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if unit * weight[s] > max_repeats * sizes[s]}
        for s in full or open_sources:
            targets[s] = float(max_repeats * sizes[s]) if full else unit * weight[s]
        left -= sum(targets[s] for s in full)
        open_sources -= full or open_sources
    return targets


def _draw(quota: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Deal the blocks of ``quota`` (one number per source) to shards of ``size`` blocks: a row per shard.

    The draws are multinomial with what is left of the sources' quotas as
    probabilities.  No source exceeds its quota, and all shards together use
    up every quota."""
    rng, left, rows = np.random.default_rng(seed), quota.copy(), []
    while left.any():
        drawn, wanted = np.zeros_like(quota), min(size, int(left.sum()))
        while short := wanted - int(drawn.sum()):
            free = left - drawn
            drawn += np.minimum(rng.multinomial(short, free / free.sum()), free)
        rows.append(drawn)
        left = left - drawn
    return np.array(rows, np.int64).reshape(len(rows), len(quota))


def _shard_draws(spark: SparkSession, quota: np.ndarray, shard_blocks: int, seed: int) -> DataFrame:
    """Blocks that each output shard draws from each source: out_shard, source_no, first_draw, draws.

    ``DRAW_GROUPS`` groups of shards at most are drawn first; tasks then deal
    each group's blocks to its shards in the same way."""
    shards = -(-int(quota.sum()) // shard_blocks)
    in_group = max(1, -(-shards // DRAW_GROUPS))
    groups = _draw(quota, in_group * shard_blocks, seed)
    before = np.cumsum(groups, axis=0) - groups

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group, first, blocks in zip(batch["group"], batch["first"], batch["blocks"]):
                draws = _draw(np.array(blocks, np.int64), shard_blocks, seed + 1 + group)
                shard, source = np.nonzero(draws)
                starts = np.cumsum(draws, axis=0) - draws + np.array(first, np.int64)
                yield pd.DataFrame({"out_shard": group * in_group + shard, "source_no": source,
                                    "first_draw": starts[shard, source], "draws": draws[shard, source]})

    rows = [(g, f.tolist(), n.tolist()) for g, (f, n) in enumerate(zip(before, groups))]
    return (spark.createDataFrame(rows, "group long, first array<long>, blocks array<long>")
            .mapInPandas(deal, "out_shard int, source_no int, first_draw long, draws long"))


def _needed_draws(words: int, size: int, block_words: int, step: int, shift: int) -> tuple[int, int]:
    """Draws that take ``words`` words from a source of ``size`` words, and the words used of the last drawn block."""
    if not words:
        return 0, 0
    blocks = -(-size // block_words)
    missing = blocks * block_words - size  # words that the source's last block falls short of a whole one
    rounds, rest = divmod(words - 1, size)
    rest += 1
    short_slot = (blocks - 1 - shift) * pow(step, -1, blocks) % blocks  # the draw of a round that takes this block
    draws = -(-rest // block_words)
    if draws > short_slot:
        draws = -(-(rest + missing) // block_words)
    before = (draws - 1) * block_words - (missing if draws - 1 > short_slot else 0)
    return rounds * blocks + draws, rest - before


def _step(blocks: int, seed: int) -> int:
    """A pseudorandom multiplier without a common divisor with ``blocks``."""
    step = int(np.random.default_rng(seed).integers(blocks // 3, blocks + 1)) | 1
    while gcd(step, blocks) > 1:
        step += 1
    return step % blocks or 1


def mix_sources(docs: DataFrame, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS,
                max_repeats: int = MAX_REPEATS, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Choose which words of ``docs`` (doc_id, text, source) a mix with target weights takes, and how often.

    The words of each source, document after document, form a sequence that is
    cut into blocks of ``block_words``.  Each output shard draws its number of
    blocks per source; the draws of a source are numbered through all shards,
    and a pseudorandom permutation of the source's block indexes maps each
    number to a block.  The permutation starts again when all blocks are used,
    so use counts of a source's blocks differ by one at most.  Of a source's last
    drawn block only the first words are used, as many as its target leaves, so
    that small sources meet their targets too.

    Returns two tables.  Documents: doc_id, source_no, position (the words
    before the document in its source's sequence), source, size, source_size,
    target.  Pieces: doc_id, source_no, position, start and length in words,
    out_shard, slot (place of the block among the source's draws), round (how
    often all blocks were used before), block: one row per document and drawn
    block.  Documents without words have no pieces.
    Null sources form one source.  An empty input gives empty tables.  Only
    per-source totals reach the driver.
    """
    sized = docs.select("doc_id", "source", word_count().alias("size"), F.xxhash64("text").alias("_text"))
    totals = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(totals, max_repeats)
    order = sorted(totals, key=lambda s: (s is None, (s or "").encode()))
    rows, quota = [], np.zeros(len(order), np.int64)
    for i, s in enumerate(order):
        blocks = -(-totals[s] // block_words)
        step, shift = _step(blocks, seed + i) if blocks else 1, (seed * 7919 + i) % max(blocks, 1)
        quota[i], last_words = _needed_draws(round(targets[s]), totals[s], block_words, step, shift)
        rows.append((i, s, totals[s], targets[s], blocks, step, shift, int(quota[i]) - 1, last_words))
    spark = docs.sparkSession
    sources = spark.createDataFrame(rows, "source_no int, source string, source_size long, target double, blocks long, "
                                          "step long, shift long, last_slot long, last_words long")

    numbered = sized.join(sources, sized["source"].eqNullSafe(sources["source"])).drop(sized["source"])
    placed = materialize(
        running_total(numbered, "source_no", ["doc_id", "_text"], "size", "position")
        .select("doc_id", "source_no", "position", "source", "size", "source_size", "target"))

    drawn = (_shard_draws(spark, quota, shard_blocks, seed)
             .repartition(F.col("out_shard"), F.col("source_no"))
             .withColumn("slot", F.explode(F.sequence(F.col("first_draw"), F.expr("first_draw + draws - 1"))))
             .join(F.broadcast(sources.drop("source", "source_size", "target")), "source_no")  # a row per source
             .select("out_shard", "source_no", "slot",
                     F.floor(F.col("slot") / F.col("blocks")).alias("round"),
                     F.expr("cast((cast(slot % blocks as decimal(19)) * step + shift) % blocks as long) as block"),
                     F.when(F.col("slot") == F.col("last_slot"), F.col("last_words")).otherwise(block_words).alias("used")))
    end = "position + size"
    parts = (placed.where("size > 0")
             .selectExpr("*", f"explode(sequence(position div {block_words}, ({end} - 1) div {block_words})) as block")
             .withColumn("start", F.expr(f"greatest(0, block * {block_words} - position)"))
             .withColumn("length", F.expr(f"least({end}, (block + 1) * {block_words}) - position - start")))
    # The draws come from a short plan, so Spark takes them for a small table; they are as many as the blocks.
    pieces = (parts.join(drawn.hint("merge"), ["source_no", "block"])
              .withColumn("length", F.expr(f"least(length, block * {block_words} + used - position - start)"))
              .where("length > 0")
              .select("doc_id", "source_no", "position", "start", "length", "out_shard", "slot", "round", "block"))
    return placed, pieces
