"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketsignals.llm.leaders import Leaders, first_ranked
from marketsignals.session import materialize

#: Components are scaled by this and rounded down, so that scores are whole numbers.
SCALE = 256
POSITIVES = 5
NEGATIVES = 5
#: A negative's score lies between these hundredths of the positive's score.
WINDOW = (80, 100)
#: Directions to which every row's angle is stored, and the rows they are chosen from.
DIRECTIONS = 16
SAMPLE = 1024
#: Rows that are bounded and scored together; they are neighbours by angle.
TILE = 256
#: Anchors that are sent to all tasks at once, about.
ANCHORS = 4096
#: Hundredfold scores of longer vectors might not fit 64 bits.
MAX_SQUARE = 2.0 ** 55


@dataclass
class _Rows:
    """Rows as arrays: ids, labels, scaled vectors, lengths and angles to the reference directions."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    angles: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch | pa.Table) -> _Rows:
        columns = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in rows.columns]
        return cls(*(c.flatten().to_numpy().reshape(len(rows), -1) if pa.types.is_list(c.type)
                     else c.to_numpy(zero_copy_only=False) for c in columns))

    def part(self, chosen: slice | np.ndarray) -> _Rows:
        return _Rows(self.ids[chosen], self.labels[chosen], self.vectors[chosen], self.norms[chosen],
                     self.angles[chosen])


def _angles(vectors: np.ndarray, norms: np.ndarray, directions: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(vectors @ directions.T / np.maximum(norms, 1.0)[:, None], -1, 1))


def _directions(sample: np.ndarray) -> np.ndarray:
    """Unit vectors far apart: each is the sampled one with the widest angle to all chosen before."""
    units = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    chosen, nearest = [0], units @ units[0]
    while len(chosen) < min(DIRECTIONS, len(units)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, units @ units[chosen[-1]])
    return units[chosen]


def score_bounds(anchors: _Rows, tile: _Rows) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that any row of the tile can have with each anchor.

    The angle between two vectors is at least the difference of their angles to
    a direction, and at most the sum.  The bounds are widened by more than what
    the angles are rounded by."""
    low, high = tile.angles.min(axis=0), tile.angles.max(axis=0)
    nearest = np.maximum(np.maximum(low - anchors.angles, anchors.angles - high), 0).max(axis=1)
    farthest = np.minimum(anchors.angles + high, 2 * np.pi - anchors.angles - low).min(axis=1)
    least, greatest = np.cos(np.minimum(farthest, np.pi)), np.cos(nearest)
    short, long = tile.norms.min(), tile.norms.max()
    margin = 1e-6 * anchors.norms * long + 1
    return (anchors.norms * least * np.where(least > 0, short, long) - margin,
            anchors.norms * greatest * np.where(greatest > 0, long, short) + margin)


def _scores(tile: _Rows, anchors: _Rows) -> np.ndarray:
    """Exact inner products; doubles hold them as long as no partial sum passes 2**53."""
    exact = np.float64 if tile.norms.max() * anchors.norms.max() < 2.0 ** 52 else np.int64
    return tile.vectors.astype(exact) @ anchors.vectors.astype(exact).T


def _search(batches: Iterator[pa.RecordBatch], anchors: _Rows, windows: np.ndarray, same_label: bool,
            k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best rows of this task in each score window of an anchor.

    ``windows`` has three rows: the anchor's place, the least and the greatest
    score.  A tile is scored only with anchors for which its bounds overlap
    what a window still needs."""
    of, least, greatest = windows
    leaders = Leaders(k, least)
    for batch in batches:
        rows = _Rows.of(batch)
        for start in range(0, len(rows.ids), TILE):
            tile = rows.part(slice(start, start + TILE))
            low, high = score_bounds(anchors, tile)
            open_ = np.flatnonzero((high[of] >= leaders.least) & (low[of] <= greatest))
            if not len(open_):
                continue
            needed, column = np.unique(of[open_], return_inverse=True)
            near = anchors.part(needed)
            scores = _scores(tile, near)
            fits = (tile.labels[:, None] == near.labels) == same_label
            fits &= tile.ids[:, None] != near.ids
            for first in range(0, len(open_), TILE):  # a few windows at a time, so that the masks stay small
                some, at = open_[first:first + TILE], column[first:first + TILE]
                row, window = np.nonzero(fits[:, at] & (scores[:, at] >= leaders.least[some])
                                         & (scores[:, at] <= greatest[some]))
                leaders.offer(some[window], scores[row, at[window]], tile.ids[row])
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in leaders.best()], ["window", "score", "id"])


def _describe(vectors: DataFrame) -> DataFrame | None:
    """Rows that take part, with scaled vectors, lengths and angles, sorted by direction and angle in each partition."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                          F.expr("cast(embedding as array<double>)").alias("v")).where("vec_id is not null")
    whole = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("v", lambda x: F.floor(x * SCALE))
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + F.pow(F.floor(x * SCALE).cast("double"), F.lit(2)))
    rows = (rows.where(F.col("label").isNotNull() & F.coalesce(whole, F.lit(False)) & (F.size("v") > 0))
            .where(square < MAX_SQUARE).select("vec_id", "label", scaled.alias("vector"), F.sqrt(square).alias("norm"))
            .groupBy("vec_id").agg(F.min(F.struct("label", "vector", "norm")).alias("row")).select("vec_id", "row.*"))
    rows = materialize(rows)
    width = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if width is None:
        return None
    rows = rows.where(F.size("vector") == width["width"])
    sample = rows.where("norm > 0").orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("vector").collect()
    directions = _directions(np.array([r["vector"] for r in sample], float)) if sample else np.eye(1, width["width"])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = batch.column(2).flatten().to_numpy().reshape(len(batch), -1)
            angles = _angles(vectors.astype(float), batch.column(3).to_numpy(), directions)
            nearest = angles.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(angles)), pa.array(nearest), pa.array(angles.min(axis=1))],
                ["vec_id", "label", "vector", "norm", "angles", "nearest", "angle"])

    return materialize(rows.mapInArrow(describe, "vec_id long, label long, vector array<long>, norm double, "
                                                 "angles array<double>, nearest long, angle double")
                       .sortWithinPartitions("nearest", "angle").drop("nearest", "angle"))


def mine(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
         window: tuple[int, int] = WINDOW) -> DataFrame:
    """Hard negatives for each anchor of ``vectors`` (vec_id, label, embedding) and each of its positives.

    Components are multiplied by ``SCALE`` and rounded down, and a row's score
    with an anchor is the inner product.  An anchor's positives are its
    ``positives`` highest-scoring other rows of the same label.  For each, the
    negatives are the highest-scoring rows of other labels whose score lies
    within ``window`` hundredths of the positive's.  Equal scores go by vec_id.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score.  ``is_anchor`` is a condition on ``vec_id``.

    Every row is stored with its angles to a few reference directions.  The
    triangle inequality turns them into the scores that a tile of neighbouring
    rows can have with an anchor, and only tiles that overlap a wanted window
    are scored.  Anchors are sent to the tasks in blocks, so neither the driver
    nor a task holds more than one block, and each task returns at most a few
    rows per window.

    Rows take no part if vec_id, label, the vector or a component is null, if a
    component is not finite, if the length differs from that of most, or if the
    scores wouldn't fit 64 bits.  Of rows that share a vec_id, the one with the
    smallest label and vector counts.  Without rows the result is empty.
    """
    spark = vectors.sparkSession
    schema = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
              "negative_score long")
    rows = _describe(vectors)
    if rows is None:
        return spark.createDataFrame([], schema)
    anchors = rows.where(is_anchor)
    blocks = anchors.count() // ANCHORS + 1
    found = []
    for block in range(blocks):
        some = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        if len(some):
            found.append(materialize(_mine_block(rows, _Rows.of(some), positives, negatives, window)))
    if not found:
        return spark.createDataFrame([], schema)
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def _mine_block(rows: DataFrame, anchors: _Rows, positives: int, negatives: int, window: tuple[int, int]) -> DataFrame:
    """Hard negatives of one block of anchors."""
    everything = np.stack([np.arange(len(anchors.ids)), np.full(len(anchors.ids), -2 ** 62),
                           np.full(len(anchors.ids), 2 ** 62)])

    def search(windows: np.ndarray, same_label: bool, k: int) -> DataFrame:
        found = rows.mapInArrow(lambda batches: _search(batches, anchors, windows, same_label, k),
                                "window long, score long, id long")
        return first_ranked(found, ["window"], "score", "id", k)

    liked = search(everything, True, positives).toArrow()
    of, score, positive = (liked[c].to_numpy() for c in ("window", "score", "id"))
    # Whole numbers from low to high hundredths of the score; none if the score is negative.
    low, high = -(-window[0] * score // 100), window[1] * score // 100
    ids = anchors.ids

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, scores, negative, rank = (c.to_numpy() for c in batch.columns)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (ids[of[at]], positive[at], rank.astype(np.int32), negative, score[at], scores)],
                ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])

    return search(np.stack([of, low, high]), False, negatives).select("window", "score", "id", "rank").mapInArrow(
        name, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
