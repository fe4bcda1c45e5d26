"""Ranked lexical search over bit-sliced Bloom signatures of the documents.

The index holds, for blocks of documents, a matrix of bits: a column per
document, and rows that the document's terms set.  A few rows tell for a whole
block which documents may hold a term, and about how often.  That bounds every
document's score from above, and only documents whose bound reaches the scores
already found are read again and scored exactly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketsignals.llm.leaders import Leaders, first_ranked
from marketsignals.llm.text import TERM_GAPS, mix, slices, word_hashes
from marketsignals.session import materialize

RANKS = 20
#: A term has a key for each of these numbers of occurrences that it reaches in a document.
LEVELS = (1, 2, 3, 4, 6, 10, 20)
#: Bits that each key sets in its document's column, and rows of the matrix for each key of a document.
KEY_BITS = 4
ROWS_PER_KEY = 16
#: Documents in a block, and bits in its matrix, at most.
BLOCK_DOCS = 1024
BLOCK_BITS = 1 << 24
#: A document with more keys gets no signature: nothing excludes it, so it is always scored exactly.
MAX_KEYS = 1 << 16
#: Terms of the items that are searched for together, about.
SEARCH_TERMS = 1 << 14


def term_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of each text's distinct terms, ascending, and how often each occurs.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    for _, data, offsets in slices(texts):
        hashes, firsts = word_hashes(data, offsets, TERM_GAPS)
        for a, b in zip(firsts[:-1], firsts[1:]):
            yield np.unique(hashes[a:b], return_counts=True)


def _keys(terms: np.ndarray, level: int) -> np.ndarray:
    return mix(terms + np.uint64(level))


def _rows(keys: np.ndarray, rows: int) -> np.ndarray:
    """The rows that each key sets (keys x ``KEY_BITS``); ``rows`` is a power of two."""
    step = (keys >> np.uint64(32)) | np.uint64(1)
    return ((keys[:, None] + step[:, None] * np.arange(KEY_BITS, dtype=np.uint64)) & np.uint64(rows - 1)).astype(int)


def index_documents(docs: DataFrame) -> DataFrame:
    """Signatures of ``docs`` (doc_id, text): rows of doc_ids, lengths (in terms), rows and bits.

    Documents with about as many terms share a block.  Documents without terms
    or without a doc_id are left out."""

    def block(held: list[tuple[int, int, np.ndarray]], rows: int) -> tuple:
        bits = np.zeros((rows, len(held)), bool)
        for column, (_, _, keys) in enumerate(held):
            bits[_rows(keys, rows), column] = True
        ids, lengths, _ = zip(*held)
        return ids, lengths, rows, np.packbits(bits, axis=1).tobytes()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                            ("rows", pa.int64()), ("bits", pa.binary())])

        def packed(blocks: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*blocks), schema)],
                                              schema=schema)

        open_ = defaultdict(list)
        for batch in batches:
            for doc_id, (terms, counts) in zip(batch.column(0).to_pylist(), term_counts(batch.column(1))):
                if not len(terms):
                    continue
                keys = np.concatenate([_keys(terms[counts >= n], k) for k, n in enumerate(LEVELS)])
                if len(keys) > MAX_KEYS:
                    yield packed([((doc_id,), (int(counts.sum()),), 0, b"")])
                    continue
                rows = 1 << int(len(keys) * ROWS_PER_KEY - 1).bit_length()
                open_[rows].append((doc_id, int(counts.sum()), keys))
                if len(open_[rows]) == min(BLOCK_DOCS, BLOCK_BITS // rows):
                    yield packed([block(open_.pop(rows), rows)])
        for rows, held in open_.items():
            yield packed([block(held, rows)])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null").mapInArrow(
        build, "doc_ids array<long>, lengths array<long>, rows long, bits binary")


@dataclass
class _Items:
    """Items to search for: their terms with weights, and the places in ``terms`` that each item uses.

    ``uses`` and ``weights`` hold one entry per item and term, item by item from ``firsts``."""

    ids: np.ndarray
    terms: np.ndarray
    uses: np.ndarray
    weights: np.ndarray
    firsts: np.ndarray


@dataclass
class _Corpus:
    """Documents with terms, and all their terms with repeats."""

    documents: int
    terms: int

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        """How much a document's length lowers its scores: 100 for one of average length."""
        return 75 + 25 * lengths * self.documents // self.terms


def _share(count: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """What ``count`` occurrences of a term add to a score, per unit of its weight: up to a million."""
    return 1_000_000_000 * count // (1000 * count + 12 * damping)


def _score_bounds(rows: int, bits: bytes, damping: np.ndarray, items: _Items) -> np.ndarray:
    """Upper bounds of the scores of a block's documents (items x documents)."""
    matrix = np.frombuffer(bits, np.uint8).reshape(rows, -1)
    present, before = None, 0
    shares = np.zeros((len(items.terms), len(damping)), np.float32)
    for k in range(len(LEVELS)):
        found = np.bitwise_and.reduce(matrix[_rows(_keys(items.terms, k), rows)], axis=1)
        present = found if present is None else present & found
        # Up to the next level a term may occur once less than that; beyond the last, any number of times.
        top = _share(np.int64(LEVELS[k + 1] - 1), damping) if k + 1 < len(LEVELS) else np.full(len(damping), 1_000_000)
        shares += np.unpackbits(present, axis=1, count=len(damping)) * (top - before).astype(np.float32)
        before = top
    bounds = np.add.reduceat(shares[items.uses] * items.weights[:, None].astype(np.float32), items.firsts, axis=0)
    # More than single precision can have rounded off.
    return bounds * (1 + 1e-7 * (len(LEVELS) + np.diff(items.firsts, append=len(items.uses))))[:, None] + 1


def _exact_scores(terms: np.ndarray, counts: np.ndarray, damping: np.ndarray,
                  items: _Items) -> tuple[np.ndarray, np.ndarray]:
    """Places of the items that share a term with a document, and its scores."""
    at = np.minimum(np.searchsorted(terms, items.terms), len(terms) - 1)
    shares = np.where(terms[at] == items.terms, _share(counts[at], damping), 0)
    scores = np.add.reduceat(shares[items.uses] * items.weights, items.firsts)
    found = np.flatnonzero(scores)
    return found, scores[found]


def search(docs: DataFrame, items: DataFrame, ranks: int = RANKS) -> DataFrame:
    """The ``ranks`` best documents of ``docs`` (doc_id, text) for each item of ``items`` (item_id, text).

    Returns item_id, rank, doc_id and score, for scores above 0.  Equal scores
    go by doc_id.  A score sums over the item's terms, repeats included, the
    term's weight times its damped share in the document, in whole numbers.

    The bounds from the signatures choose a first few documents per item, whose
    exact scores then exclude most others.  All that are left are scored
    exactly, so the result is that of a search through every document.

    Rows without a doc_id or item_id are left out.  Different texts under one
    item_id are one item; repeated rows of it count once.  Documents that share
    a doc_id are ranked separately.  Empty and null texts match nothing.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    index = materialize(index_documents(docs))
    size = index.agg(F.sum(F.size("doc_ids")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x))
                     ).first()
    result = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    if not size[0]:
        return result

    def terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item_id, (terms, counts) in zip(batch.column(0).to_pylist(), term_counts(batch.column(1))):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(terms), item_id, np.int64)),
                                                  pa.array(terms.view(np.int64)), pa.array(counts)],
                                                 ["item_id", "term", "count"])

    wanted = materialize(items.select(F.col("item_id").cast("long").alias("item_id"), "text")
                         .where("item_id is not null").distinct()
                         .mapInArrow(terms_of, "item_id long, term long, count long")
                         .groupBy("item_id", "term").agg(F.sum("count").alias("count")))
    blocks = wanted.count() // SEARCH_TERMS + 1
    for block in range(blocks):
        some = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        if len(some):
            result = result.union(_search_block(docs, index, _Corpus(*size), some, ranks))
    return result


def _document_frequencies(docs: DataFrame, terms: np.ndarray) -> np.ndarray:
    """Number of documents that hold each of ``terms`` (ascending)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for own, _ in term_counts(batch.column(0)):
                if len(own):
                    total += own[np.minimum(np.searchsorted(own, terms), len(own) - 1)] == terms
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["place", "n"])

    found = docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n")).toArrow()
    frequencies = np.zeros(len(terms), np.int64)
    frequencies[found.column(0).to_numpy()] = found.column(1).to_numpy()
    return frequencies


def _weighted_items(wanted: pa.Table, docs: DataFrame, documents: int) -> _Items | None:
    """The items with the weights of their terms; terms that no document holds are gone."""
    ids, terms, counts = (c.to_numpy() for c in wanted.columns)
    vocabulary, uses = np.unique(terms.view(np.uint64), return_inverse=True)
    frequencies = _document_frequencies(docs, vocabulary)
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * frequencies + 1))).astype(np.int64)[uses] * counts
    order = np.lexsort((uses, ids))
    order = order[(frequencies[uses] > 0)[order]]
    if not len(order):
        return None
    ids, firsts = np.unique(ids[order], return_index=True)
    return _Items(ids, vocabulary, uses[order], weights[order], firsts)


def _search_block(docs: DataFrame, index: DataFrame, corpus: _Corpus, wanted: pa.Table, ranks: int) -> DataFrame:
    """Search for one block of items."""
    items = _weighted_items(wanted, docs, corpus.documents)
    if items is None:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")

    def bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for doc_ids, lengths, rows, bits in zip(*batch.columns):
                ids, damping = doc_ids.values.to_numpy(), corpus.damping(lengths.values.to_numpy())
                if rows.as_py():
                    yield ids, _score_bounds(rows.as_py(), bits.as_buffer(), damping, items)
                else:
                    yield ids, np.full((len(items.ids), len(ids)), 2.0 ** 62)

    def promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The documents with the highest bounds."""
        leaders = Leaders(ranks, np.ones(len(items.ids)))
        for ids, bound in bounds(batches):
            item, column = np.nonzero(bound >= leaders.least[:, None])
            leaders.offer(item, bound[item, column], ids[column])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in leaders.best()], ["item", "score", "doc_id"])

    def scored(chosen: DataFrame, least: np.ndarray) -> DataFrame:
        """Exact scores of the best among the chosen documents."""

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            leaders = Leaders(ranks, least)
            for batch in batches:
                for doc_id, (terms, counts) in zip(batch.column(0).to_pylist(), term_counts(batch.column(1))):
                    if len(terms):
                        item, scores = _exact_scores(terms, counts, corpus.damping(counts.sum()), items)
                        good = scores >= leaders.least[item]
                        leaders.offer(item[good], scores[good], np.full(good.sum(), doc_id))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in leaders.best()], ["item", "score", "doc_id"])

        found = docs.join(chosen, "doc_id", "left_semi").mapInArrow(score, "item long, score long, doc_id long")
        return first_ranked(found, ["item"], "score", "doc_id", ranks)

    first = first_ranked(index.mapInArrow(promising, "item long, score long, doc_id long"), ["item"], "score",
                         "doc_id", ranks)
    known = scored(materialize(first.select("doc_id").distinct()), np.ones(len(items.ids))).where(
        F.col("rank") == ranks).select("item", "score").toArrow()
    least = np.ones(len(items.ids), np.int64)
    least[known.column(0).to_numpy()] = known.column(1).to_numpy()

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The documents that the scores found so far don't exclude."""
        for ids, bound in bounds(batches):
            yield pa.RecordBatch.from_arrays([pa.array(ids[(bound >= least[:, None]).any(axis=0)])], ["doc_id"])

    chosen = materialize(index.mapInArrow(possible, "doc_id long").distinct())
    ids = items.ids

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(ids[batch.column(0).to_numpy()]), *batch.columns[1:]],
                                             ["item_id", "rank", "doc_id", "score"])

    return materialize(scored(chosen, least).select("item", "rank", "doc_id", "score")
                       .mapInArrow(name, "item_id long, rank int, doc_id long, score long"))
