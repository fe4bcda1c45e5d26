"""Mergeable document fingerprints: all shingle hashes below a fixed fraction of the hash range."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketsignals.llm.ordering import in_slices
from marketsignals.llm.text import shingle_sets

WIDTH = 5
#: One of so many hashes is kept.
SCALE = 8
_LIMIT = np.uint64((1 << 64) // SCALE)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The hashes below the limit, of ascending ones; the smallest hash if none is."""
    return shingles[:max(1, int(np.searchsorted(shingles, _LIMIT)))]


def merge(*sketches: np.ndarray) -> np.ndarray:
    """The sketch of the joined texts' shingles, from their sketches alone."""
    return sketch(np.unique(np.concatenate(sketches)))


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of a's shingles that b has too, whatever their sizes; 1 if both are empty."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    return len(np.intersect1d(a, b, assume_unique=True)) / len(a)


def encode(values: np.ndarray) -> str:
    return base64.b64encode(values.astype("<u8").tobytes()).decode()


def decode(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u8")


def fingerprint(text: str | Column) -> Column:
    """The encoded sketch of each text; empty for a null text or one without words."""

    @F.arrow_udf("string")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([encode(sketch(s)) for s in shingle_sets(texts, WIDTH)], pa.string())

    return of(text)


def splice(text: str, following: str) -> str:
    """``text`` with its last half replaced by the first as many characters of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each document of ``docs`` (doc_id, text) and its text spliced with the next document's.

    The next document is the one with the next larger doc_id; the first follows
    the last.  Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next (how much of the document's
    fingerprint is in the edited text's and in the next document's).

    Texts are shuffled once, into runs of consecutive ids.  A null text is
    empty.  Rows with a null doc_id are dropped.  Rows with the same doc_id
    follow one another in the order of their texts.  A single document follows
    itself.
    """
    schema = pa.schema([
        ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []  # the last row of the batch before, which lacks its next document
        for batch in batches:
            rows = held + list(zip(*(batch.column(i).to_pylist() for i in range(4))))
            held = rows[-1:]
            texts = [r[1] for r in rows]
            edited = [splice(a, b) for a, b in zip(texts, texts[1:])]
            own = [sketch(s) for s in shingle_sets(pa.array(texts, pa.large_string()), WIDTH)]
            changed = [sketch(s) for s in shingle_sets(pa.array(edited, pa.large_string()), WIDTH)]
            out = [(row[0], len(row[1]), hashlib.sha256(e.encode()).hexdigest(), encode(f), encode(c),
                    containment(f, c), containment(f, g))
                   for row, after, e, f, c, g in zip(rows, rows[1:], edited, own, changed, own[1:])
                   if row[3] == 0 and row[2] == after[2]]
            columns = zip(*out) if out else [()] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return (in_slices(texts, "doc_id", ties="text", circular=True).select("doc_id", "text", "slice", "place")
            .mapInArrow(compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                 "edited_fingerprint string, near_edited double, near_next double"))
