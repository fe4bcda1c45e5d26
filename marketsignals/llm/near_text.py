"""Near-duplicate documents by bottom-k sketches of their word shingles."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketsignals.llm.graph import connected_components
from marketsignals.llm.text import shingle_sets
from marketsignals.session import materialize

WIDTH = 5
SIMILARITY = 0.8
SKETCH_SIZE = 16
#: Texts that share a value are compared pair by pair up to this number; beyond it, with hubs.
LONG_LIST = 32
#: Long lists in which a text meets a hub: those of its smallest values.
HUB_LISTS = 4
#: 64-bit words of the parities that bound how far two sets differ.
WORDS = 8
#: Texts of a list of rare shingles that meet the others in one group.
LIST_PART = 1000
#: Texts of a list of rare shingles that are drawn to meet each other before all that are still apart do.
DRAWN_PART = 16
#: The share of common values in a sketch may fall short of the similarity by this much.  Of links at a similarity of
#: 0.8, fewer than one in ten thousand fall further, and the full sets decide about all other pairs.
ESTIMATE_SLACK = 0.45
#: Texts whose sets a task holds at once.
PORTION = 200


def _sets(texts: pa.Array, width: int) -> Iterator[tuple[str | None, np.ndarray]]:
    """Each text's distinct shingle hashes (63 bits, ascending) and an id of the whole set; no id without words."""
    for found in shingle_sets(texts, width):
        values = (found >> np.uint64(1)).astype(np.int64)
        yield hashlib.blake2b(values.tobytes(), digest_size=12).hexdigest() if len(values) else None, values


def _lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(values) if values else np.zeros(0, np.int64))


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of a few hundred texts, as the sets of many texts take several times their size."""
    for batch in batches:
        for at in range(0, len(batch), PORTION):
            yield batch.slice(at, PORTION)


def sketch_documents(docs: DataFrame, width: int = WIDTH, size: int = SKETCH_SIZE) -> DataFrame:
    """Per document of ``docs`` (doc_id, text): n_shingles, set_id and sketch, its ``size`` smallest shingle hashes."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _portions(batches):
            found = [(set_id, len(values), values[:size].copy()) for set_id, values in _sets(batch.column(1), width)]
            ids, counts, sketches = zip(*found) if found else ((), (), ())
            yield pa.record_batch({"doc_id": batch.column(0), "n_shingles": pa.array(counts, pa.int64()),
                                   "set_id": pa.array(ids, pa.string()), "sketch": _lists(list(sketches))})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_id string, sketch array<long>")


def estimate(a: str, b: str, size: int = SKETCH_SIZE) -> Column:
    """Jaccard similarity of two sets, estimated on the sketch of their union."""
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, size)
    return F.size(F.array_intersect(union, F.array_intersect(a, b))) / F.size(union)


def _pairs(met: DataFrame, similarity: float) -> DataFrame:
    """Distinct pairs (a, b) from rows of two nodes that met, with sizes that allow the similarity."""
    sizes_fit = F.least("n", "other_n") >= similarity * F.greatest("n", "other_n")
    return (met.where((F.col("node") != F.col("other")) & sizes_fit)
            .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct())


def _meet(entries: DataFrame, similarity: float) -> DataFrame:
    """Pairs of texts that share a value in a short list."""
    short = entries.where(F.col("length") <= LONG_LIST)
    met = short.join(short.select("value", F.col("node").alias("other"), F.col("n").alias("other_n")), "value")
    return _pairs(met.where("node < other"), similarity)


def _meet_hubs(entries: DataFrame, similarity: float, rank: Column) -> DataFrame:
    """Pairs of each text in a long list with the list's hubs: the highest by ``rank`` of its size class and the next ones."""
    chosen = F.slice(F.array_sort(F.collect_set("value")), 1, HUB_LISTS)
    long = (entries.where(F.col("length") > LONG_LIST)
            .withColumn("class", F.floor(F.log("n") / -float(np.log(similarity)))))
    members = (long.groupBy("node", "n", "class").agg(F.explode(chosen).alias("value"))
               .withColumn("class", F.explode(F.expr("array(class - 1, class, class + 1)"))))
    hubs = long.groupBy("value", "class").agg(F.max_by(F.struct(F.col("node").alias("other"), F.col("n").alias("other_n")),
                                                       rank).alias("hub")).select("value", "class", "hub.*")
    return _pairs(members.join(hubs, ["value", "class"]), similarity)


def _estimated(pairs: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose sketches allow the similarity, with the estimate."""
    for side in "ab":
        pairs = pairs.join(classes.select(F.col("node").alias(side), F.col("sketch").alias(f"sketch_{side}")), side)
    return (pairs.select("a", "b", estimate("sketch_a", "sketch_b").alias("alike"))
            .where(F.col("alike") >= similarity - ESTIMATE_SLACK).groupBy("a", "b").agg(F.max("alike").alias("alike")))


def _parities(values: np.ndarray) -> np.ndarray:
    """For each of 64 * ``WORDS`` classes of hashes, whether the set holds an odd number of them, as ``WORDS`` integers.

    Two sets differ in at least as many hashes as their parities in bits."""
    return np.packbits(np.bincount(values % (64 * WORDS), minlength=64 * WORDS) % 2 == 1).view(np.int64)


def _whole_sets(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """Node, all shingles, their parities and an id of the set for the documents whose doc_id is in ``nodes``."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _portions(batches):
            found = list(_sets(batch.column(1), width))
            yield pa.record_batch({"node": batch.column(0), "set_id": pa.array([set_id for set_id, _ in found], pa.string()),
                                   "shingles": _lists([v for _, v in found]), "parities": _lists([_parities(v) for _, v in found])})

    # Stored, the ids have a size that Spark knows: if it is small, the texts are not shuffled.
    return (docs.join(materialize(nodes.toDF("doc_id")), "doc_id", "left_semi").select("doc_id", "text")
            .mapInArrow(expand, "node long, set_id string, shingles array<long>, parities array<long>"))


def _links(pairs: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """The pairs that are alike on their full sets, which ``sets_of`` gives for a table of nodes."""
    sets = sets_of(pairs.select("a").union(pairs.select("b")).distinct()).select("node", "shingles")
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    joint = F.size("shingles_a") + F.size("shingles_b") - both
    return materialize(pairs.join(sets.toDF("a", "shingles_a"), "a").join(sets.toDF("b", "shingles_b"), "b")
                       .where(both * 100 >= joint * percent).select("a", "b"))


def _with_components(rows: DataFrame, groups: DataFrame, node: str = "node", name: str = "component_id") -> DataFrame:
    return (rows.join(groups.toDF(node, name), node, "left").withColumn(name, F.coalesce(name, node)))


def _between(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs whose texts are not connected yet."""
    both = _with_components(_with_components(pairs, groups, "a", "in_a"), groups, "b", "in_b")
    return both.where("in_a != in_b").select("a", "b")


def _closest_first(found: DataFrame, links: DataFrame | None, sets_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """``links`` and those among the pairs ``found`` (a, b, alike) that connect more texts.

    Each text is compared with the one that seems most alike, then with those that are not connected to it yet."""
    # A draw among equals keeps one text from being everyone's partner.
    closest = F.max_by("other", F.struct("alike", F.xxhash64("node", "other")))
    best = materialize(found.selectExpr("a as node", "b as other", "alike").union(found.selectExpr("b", "a", "alike"))
                       .groupBy("node").agg(closest.alias("other"))
                       .select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct())
    first = _links(best, sets_of, percent)
    links = links.union(first) if links else first
    rest = materialize(_between(found.join(best, ["a", "b"], "left_anti"), connected_components(links)))
    return links.union(_links(rest, sets_of, percent))


def _crowded_sets(entries: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Full sets of the texts that may be alike only by values in long lists.

    ``entries`` holds the long lists with each text's component.  A list whose
    texts are all connected has nothing more to find."""
    open_ = (entries.groupBy("value").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high"))
             .where("low < high").select("value"))
    crowded = (entries.join(open_, "value").groupBy("node", "n").agg(F.count("*").alias("long"))
               .where(F.col("long") >= (percent / 100 - ESTIMATE_SLACK) * F.least("n", F.lit(SKETCH_SIZE))))
    return materialize(_whole_sets(docs, crowded.select("node").distinct(), width).where("set_id is not null"))


def _rare_entries(sets: DataFrame, percent: int) -> DataFrame:
    """Lists by rare shingles.

    The shingles of the texts are ordered from rare to common.  Of n shingles at
    most (1 - similarity) * n are missing in a text that is alike, so both have
    the rarest one they share among their first (1 - similarity) * n + 1.
    ``place`` is the number of rarer shingles in the text."""
    values = sets.select("node", "set_id", F.size("shingles").alias("n"), F.explode("shingles").alias("value"))
    lengths = values.groupBy("value").agg(F.count("*").alias("length")).where("length > 1")
    # Shingles of one text only are the rarest; they come first and bring nothing together.
    shared = (values.join(lengths, "value").groupBy("node", "set_id", "n")
              .agg(F.array_sort(F.collect_set(F.struct("length", "value"))).alias("shared")))
    first = (shared.select("node", "set_id", "n", F.size("shared").alias("m"), F.posexplode("shared").alias("at", "e"))
             .select("node", "set_id", "n", (F.col("n") - F.col("m") + F.col("at")).alias("place"), "e.value"))
    return materialize(first.where((F.col("n") - F.col("place")) * 100 >= F.col("n") * percent))


def _apart(rare: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """The lists of ``_rare_entries`` whose texts are not all connected, with components, the largest one and parities."""
    keyed = _with_components(rare, groups)
    lists = (keyed.groupBy("value", "component_id").agg(F.count("*").alias("size"))
             .groupBy("value").agg(F.sum("size").alias("length"), F.count("*").alias("components"),
                                   F.max_by("component_id", F.struct("size", "component_id")).alias("main")).where("components > 1"))
    parities = sets.select("node", "set_id", *[F.col("parities")[i].alias(f"p{i}") for i in range(WORDS)]).distinct()
    return materialize(keyed.join(lists.drop("components"), "value").join(parities, ["node", "set_id"]).drop("set_id"))


def _meet_apart(apart: DataFrame, percent: int, drawn: bool = False) -> DataFrame:
    """All pairs of different components in the lists of ``_apart`` that may be alike, with ``alike``.

    Two bounds leave out only pairs that cannot be alike: by the shingles after
    the rarest common one, and by the parities.  In each list, the texts outside
    its largest component meet all others, a part of the list at a time.  If
    ``drawn``, they meet only those of their own small part, so that the pairs
    grow with the texts and not with the square of a list."""
    parts = F.ceil(F.col("length") / (DRAWN_PART if drawn else LIST_PART))
    own = F.pmod(F.xxhash64("value", "node"), parts)
    names = ["node", "n", "place", "component_id", *[f"p{i}" for i in range(WORDS)]]
    outside = apart.where("component_id != main").select(
        "value", "main", *names, (own if drawn else F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).alias("part"))
    others = apart.select("value", own.alias("part"), *[F.col(c).alias(f"other_{c}") for c in names])
    sizes = F.col("n") + F.col("other_n")
    left = F.least(F.col("n") - F.col("place"), F.col("other_n") - F.col("other_place"))
    differ = reduce(add, [F.bit_count(F.col(f"p{i}").bitwiseXOR(F.col(f"other_p{i}"))) for i in range(WORDS)])
    return materialize(outside.join(others, ["value", "part"])
                       .where((F.col("component_id") != F.col("other_component_id"))
                              & ((F.col("other_component_id") == F.col("main")) | (F.col("node") < F.col("other_node")))
                              & (left * (100 + percent) >= sizes * percent) & (differ * (100 + percent) <= sizes * (100 - percent)))
                       .groupBy(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b"))
                       .agg(F.max(1 - differ / sizes).alias("alike")))


def near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = round(100 * SIMILARITY)) -> DataFrame:
    """Group documents whose sets of word shingles overlap.

    Two documents of ``docs`` (doc_id, text) are linked if their sets share at
    least ``percent`` hundredths of their union.  Returns doc_id, n_shingles,
    component_id (the smallest doc_id reachable by links) and kept (whether
    that is the document itself), one row per input row.

    Texts with equal sets count as one from the start.  One hash function gives
    each set a sketch, its smallest hashes, and inverted lists of the sketch
    values bring together texts that may be alike.  The similarity estimated on
    the union's sketch decides which of them are compared on their full sets.
    Each text is first compared with the one that seems most alike.  That
    connects most groups, and only pairs between different groups follow.

    A list of more than ``LONG_LIST`` texts is not paired up: its texts are
    compared with hubs, first with drawn ones, then with those that are most
    like others.  Texts that remain apart in such a list may still be alike by
    what they share besides: they get lists for their rarest shingles, taken from
    their full sets.  There each text first meets a few drawn ones, which
    connects most groups.  Then every pair of texts that are not connected yet is
    considered, however long the list.  Bounds on the common shingles leave few of
    these pairs to compare on the full sets.

    A null text, or one without words, has no shingles and no links.  Rows with
    a null doc_id are dropped.  An empty table gives an empty table.  Repeated
    rows are copies like any other.  Texts that share a doc_id are one document
    with the links of all of them.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    similarity = percent / 100
    profiles = materialize(sketch_documents(docs, width))
    classes = materialize(profiles.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch")))
    values = classes.select("node", "n", F.explode("sketch").alias("value"))
    lengths = values.groupBy("value").agg(F.count("*").alias("length")).where("length > 1")
    entries = materialize(values.join(lengths, "value"))

    drawn = _meet_hubs(entries, similarity, F.xxhash64("value", "node"))
    found = materialize(_estimated(_meet(entries, similarity).union(drawn).distinct(), classes, similarity))
    central = (found.select(F.col("a").alias("node"), "alike").union(found.select("b", "alike"))
               .groupBy("node").agg(F.avg("alike").alias("central")))
    long = entries.where(F.col("length") > LONG_LIST)
    more = _meet_hubs(long.join(central, "node", "left"), similarity, F.struct(F.coalesce("central", F.lit(0.0)), "node"))
    found = found.union(materialize(_estimated(more.join(found, ["a", "b"], "left_anti"), classes, similarity)))

    links = _closest_first(found, None, lambda nodes: _whole_sets(docs, nodes, width), percent)
    groups = connected_components(links)
    sets = _crowded_sets(_with_components(long, groups), docs, width, percent)
    rare = _rare_entries(sets, percent)
    for drawn in (True, False):
        apart = _apart(rare, sets, groups)
        if apart.isEmpty():
            break
        links = _closest_first(_meet_apart(apart, percent, drawn), links, lambda _: sets, percent)
        groups = connected_components(links)
    return (profiles.join(classes.select("set_id", "node"), "set_id", "left").join(groups, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "node", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
