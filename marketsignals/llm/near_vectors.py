"""Near-duplicate vectors by the order of their nearest reference points."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketsignals.llm.graph import connected_components
from marketsignals.session import materialize

SIMILARITY = 0.95
#: Vectors that serve as reference points: twice the root of the table's vectors, within these bounds.
REFERENCES = (512, 1 << 13)
#: No two reference points are closer than this cosine, or those in a dense group would describe its members by noise.
APART = 0.8
#: Reference points that describe a vector, and how many two vectors must share to be compared.
NEAREST = 6
SHARED = 2
#: Vectors of an inverted list that one task compares with as many others.
BLOCK = 1024
#: What tells the parts of the inverted lists apart: the list and the two blocks that are compared.
PART = ["key", "low", "high"]


def _spread_out(vectors: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` vectors that are apart from all chosen before."""
    chosen = np.zeros((n, vectors.shape[1]))
    k = 0
    for v in vectors:
        if k < n and (chosen[:k] @ v < APART).all():
            chosen[k], k = v, k + 1
    return chosen[:k]


def _combination_keys(nearest: np.ndarray, references: int) -> np.ndarray:
    """A key for every choice of ``SHARED`` of each vector's nearest reference points."""
    ordered = np.sort(nearest, axis=1).astype(np.int64)
    keys = [sum(ordered[:, c] * references ** k for k, c in enumerate(chosen))
            for chosen in combinations(range(nearest.shape[1]), SHARED)]
    return np.stack(keys, axis=1) if keys else np.zeros((len(nearest), 0), np.int64)


def _links(block: dict[str, np.ndarray], similarity: float, references: int) -> tuple[np.ndarray, ...] | None:
    """Links found in one part of an inverted list: vectors, their number of links (with copies) and a connected vector.

    Two vectors may meet in several lists; the list of their smallest common key counts the link."""
    i, j = np.nonzero(np.triu(block["unit"] @ block["unit"].T >= similarity, 1))
    if block["low"][0] != block["high"][0]:  # two halves that are compared with each other only
        i, j = (side[block["half"][i] != block["half"][j]] for side in (i, j))
    if not len(i):
        return None
    keys = _combination_keys(block["nearest"], references)
    if keys.shape[1]:
        shared = (keys[i][:, :, None] == keys[j][:, None, :]).any(axis=2)
        first = np.where(shared, keys[i], np.iinfo(np.int64).max).min(axis=1) == block["key"][0]
        i, j = i[first], j[first]
    node, copies = block["node"], block["copies"]
    links = np.bincount(i, copies[j], len(node)) + np.bincount(j, copies[i], len(node))
    root = np.arange(len(node))
    while True:
        low = root.copy()
        np.minimum.at(low, i, root[j])
        np.minimum.at(low, j, root[i])
        low = low[low]
        if (low == root).all():
            break
        root = low
    found = links > 0
    return node[found], links[found].astype(np.int64), node[root[found]]


def _numpy(rows: pa.Table) -> dict[str, np.ndarray]:
    """Columns as arrays; a column of lists of one length becomes a matrix."""
    return {name: column.combine_chunks().flatten().to_numpy().reshape(len(rows), -1) if pa.types.is_list(column.type)
            else column.to_numpy() for name, column in zip(rows.column_names, rows.columns)}


def _compare(batches: Iterator[pa.RecordBatch], similarity: float, references: int) -> Iterator[pa.RecordBatch]:
    """Find the links in lists that follow one another, sorted by key, low and high."""
    held = None  # the last part of a list so far, which may go on in the next batch
    for batch in chain(batches, [None]):
        parts = [b for b in (held, batch) if b is not None and len(b)]
        if not parts:
            continue
        rows = pa.Table.from_batches(parts)
        columns = _numpy(rows)
        place = np.stack([columns[c] for c in PART])
        starts = np.flatnonzero(np.append(True, (place[:, 1:] != place[:, :-1]).any(axis=0)))
        ends = np.append(starts[1:], len(rows))
        if batch is not None:
            held = rows.slice(starts[-1]).combine_chunks().to_batches()[0]
            starts, ends = starts[:-1], ends[:-1]
        found = [_links({n: c[a:b] for n, c in columns.items()}, similarity, references) for a, b in zip(starts, ends)]
        if found := [f for f in found if f]:
            yield pa.record_batch({n: np.concatenate(c) for n, c in zip(("node", "links", "peer"), zip(*found))})


def near_vectors(vectors: DataFrame, similarity: float = SIMILARITY, references: int | None = None) -> DataFrame:
    """Link vectors of ``vectors`` (vec_id, embedding) with a cosine of at least ``similarity``.

    Returns one row per input row: vec_id, n_links (other vectors linked
    directly), component_id (the smallest vec_id reachable by links) and kept.

    Equal vectors count as one with a number of copies.  Each vector is
    described by its ``NEAREST`` nearest of ``references`` points (see
    ``REFERENCES``), which are vectors of the table chosen by a hash, apart from each other.  Inverted
    lists bring together the vectors that share at least ``SHARED`` of them, and
    every such pair is verified by its cosine in double precision.  Links
    between vectors that share fewer are missed.  For random vectors of 64
    dimensions with a cosine of exactly 0.95, these are about 1 in 170 with 512
    reference points, 1 in 60 with 2,048 and 1 in 23 with 8,192; more alike
    vectors are missed less often.  A long list is compared block by block, in
    many tasks, and each task returns a row per vector, never pairs.

    Vectors that are null, empty or zero, or hold null or non-finite
    components, have no links, nor have those with another length than most.
    Rows with a null vec_id are dropped.  Rows that share a vec_id are separate
    vectors, and their links join one component.
    """
    rows = (vectors.selectExpr("cast(vec_id as long) as vec_id", "cast(embedding as array<double>) as v")
            .where("vec_id is not null"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite, F.lit(False)) & (norm > 0) & (norm < float("inf"))
    unit = F.transform("v", lambda x: x / F.col("norm"))
    rows = materialize(rows.withColumns({"usable": usable, "norm": norm})
                       .select("vec_id", F.when(F.col("usable"), unit).alias("unit")))
    width = (rows.where("unit is not null").groupBy(F.size("unit").alias("width")).count()
             .orderBy(F.desc("count"), "width").first())
    if width is None:
        return rows.selectExpr("vec_id", "0L as n_links", "vec_id as component_id", "true as kept")
    nodes = (rows.where(F.size("unit") == width["width"]).groupBy("unit")
             .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    if references is None:
        references = min(REFERENCES[1], max(REFERENCES[0], int(2 * rows.count() ** 0.5)))
    drawn = nodes.select("unit").orderBy(F.xxhash64("unit")).limit(2 * references).collect()
    points = _spread_out(np.array([r["unit"] for r in drawn]), references)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = batch.column(0).flatten().to_numpy().reshape(len(batch), -1)
            nearest = np.argsort(-(x @ points.T), axis=1, kind="stable")[:, :NEAREST].astype(np.int32)
            keys = _combination_keys(nearest, references)
            if not keys.shape[1]:  # fewer reference points than must be shared: all vectors meet
                keys = np.zeros((len(x), 1), np.int64)
            lists = {name: pa.FixedSizeListArray.from_arrays(pa.array(a.ravel()), a.shape[1]).cast(pa.list_(kind))
                     for name, a, kind in (("nearest", nearest, pa.int32()), ("keys", keys, pa.int64()))}
            yield pa.record_batch({**dict(zip(("unit", "node", "copies"), batch.columns)), **lists})

    described = materialize(nodes.select("unit", "node", "copies").mapInArrow(
        describe, "unit array<double>, node long, copies long, nearest array<int>, keys array<long>"))
    entries = described.select("node", F.explode("keys").alias("key"))
    lengths = entries.groupBy("key").agg(F.count("*").alias("length")).where("length > 1")
    # Keys that no other vector has are gone before the vectors themselves are shuffled.
    meeting = entries.join(lengths, "key").groupBy("node").agg(F.collect_list(F.struct("key", "length")).alias("lists"))
    blocks = F.ceil(F.col("length") / BLOCK).cast("int")
    listed = (described.drop("keys").join(meeting, "node").select("*", F.inline("lists")).drop("lists")
              .withColumn("half", F.pmod(F.xxhash64("node"), blocks).cast("int"))
              .withColumn("partner", F.explode(F.sequence(F.lit(0), blocks - 1)))
              .withColumn("low", F.least("half", "partner")).withColumn("high", F.greatest("half", "partner")))

    found = materialize(listed.select("unit", "node", "copies", "nearest", "half", *PART)
                        .repartition(*PART).sortWithinPartitions(*PART)
                        .mapInArrow(lambda batches: _compare(batches, similarity, references),
                                    "node long, links long, peer long"))
    groups = connected_components(found.select("node", "peer"))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = nodes.join(counts, "node", "left").join(groups, "node", "left")
    return (rows.join(classes, "unit", "left")
            .select("vec_id", (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                    F.coalesce("component_id", "node", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
