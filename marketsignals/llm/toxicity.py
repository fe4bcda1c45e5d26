"""Toxic passages: maximum-scoring segments of token log-odds, with extreme-value calibration."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketsignals.llm.samples import MAX_FIT_ROWS, labelled_texts
from marketsignals.llm.text import lower_parts, slices, span_hashes, word_spans
from marketsignals.session import materialize

#: Bytes of the word beginnings that are counted besides whole words, to catch inflected forms.
STEMS = (4, 5, 6)
PRIOR = 10.0
#: A unit is telling if its log-odds exceed this many standard errors, and this value.
MIN_Z = 2.5
MIN_SCORE = 1.5
#: Share of toxic tokens in a toxic passage; other tokens lower the score of a segment that spans them.
DENSITY = 0.01
_SLICE = 1 << 20
_TRIM = np.zeros(256, bool)
_TRIM[[ord(c) for c in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"]] = True


@dataclass
class ToxicityModel:
    """Hashes of telling units (ascending) with their scores, what any other word costs a segment, and the
    calibration of a text's evidence."""

    units: np.ndarray
    scores: np.ndarray
    cost: float
    slope: float
    offset: float


def _units(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each slice: hashes of every word and its beginnings (words x units), and each text's first word.

    Punctuation around a word is not part of it."""
    for _, data, offsets in chain.from_iterable(slices(part, _SLICE) for part in lower_parts(texts)):
        starts, ends, firsts = word_spans(data, offsets)
        for _ in range(3):
            if len(starts):
                starts = starts + (_TRIM[data[starts]] & (starts + 1 < ends))
                ends = ends - (_TRIM[data[ends - 1]] & (starts + 1 < ends))
        stems = [np.minimum(starts + n, ends) for n in STEMS]
        salts = np.arange(len(STEMS) + 1, dtype=np.uint64)
        hashes = np.stack([span_hashes(data, starts, e) for e in (ends, *stems)], axis=1) + salts
        # A word as short as a stem says nothing that the word itself doesn't.
        for k, e in enumerate(stems, 1):
            hashes[:, k] = np.where(e < ends, hashes[:, k], hashes[:, 0])
        yield hashes, firsts


def _first_uses(words: np.ndarray) -> np.ndarray:
    """Places at which a word appears for the first time, ascending."""
    return np.sort(np.unique(words, return_index=True)[1])


def segments(scores: np.ndarray, places: np.ndarray, gap_cost: float) -> list[tuple[int, int, float]]:
    """All maximal segments with a positive score, in one scan: (first place, last place, score).

    ``places`` are the tokens with a score of their own; every token between
    two of them costs ``gap_cost``.  Each segment knows the nearest one before it
    that starts at a smaller sum, so no segment is passed over twice."""
    found: list[tuple[int, int, float, float, int]] = []  # first, last, sum before, sum after, nearest smaller start
    total, last = 0.0, None
    for place, score in zip(places.tolist(), scores.tolist()):
        total -= gap_cost * (place - last - 1) if last is not None else 0.0
        last, before, total = place, total, total + score
        first = place
        if score <= 0:
            continue
        k = len(found) - 1
        while True:
            while k >= 0 and found[k][2] >= before:
                k = found[k][4]
            if k < 0 or found[k][3] >= total:
                found.append((first, place, before, total, k))
                break
            first, _, before, _, smaller = found[k]
            del found[k:]
            k = smaller
    return [(a, b, after - before) for a, b, before, after, _ in found]


def evidence(found: list[tuple[int, int, float]], tokens: int) -> float:
    """How far a text's segments exceed what chance gives a text of its length.

    The best segment of n background tokens exceeds s with a probability of
    about n * exp(-s), as scores are log-odds; a segment counts with
    s - ln(n), and only above 0."""
    return float(sum(max(0.0, s - np.log(tokens)) for _, _, s in found))


def _passages(texts: pa.Array, units: np.ndarray, scores: np.ndarray, cost: float) -> Iterator[tuple[int, list]]:
    """Number of words and the segments of each text."""
    maybe = np.zeros(1 << 16, bool)
    maybe[units & np.uint64(0xFFFF)] = True
    for hashes, firsts in _units(texts):
        near = np.flatnonzero(maybe[hashes & np.uint64(0xFFFF)].any(axis=1))
        at = np.minimum(np.searchsorted(units, hashes[near]), max(len(units) - 1, 0))
        own = np.where(units[at] == hashes[near], scores[at], 0.0).max(axis=1) if len(units) else np.zeros(len(near))
        near, own = near[own > 0], own[own > 0]
        cuts = np.searchsorted(near, firsts)
        for a, b, first, end in zip(cuts[:-1], cuts[1:], firsts[:-1], firsts[1:]):
            yield int(end - first), segments(own[a:b], near[a:b] - first, cost)


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_FIT_ROWS) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic).

    Rows without a label teach nothing; copies of a text count once.  At most
    about ``max_rows`` rows are used, chosen by a hash of doc_id.

    The score of a word, or word beginning, is the log-odds of its share among
    the words of toxic texts against that in other texts, under a Dirichlet
    prior that follows its overall share.  Repeats of a word within a text count
    once here, but each adds to the text's passages.  Only units with significant log-odds are kept.  A logistic curve over
    the labelled texts' evidence turns it into a probability."""
    rows = labelled_texts(docs, labels, "toxic", max_rows, once=True).select("text", "toxic")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            seen = []
            for hashes, firsts in _units(batch.column(0)):
                for a, b in zip(firsts[:-1], firsts[1:]):
                    own = hashes[a:b][_first_uses(hashes[a:b, 0])]
                    # A unit counts once for each different word that has it.
                    own[:, 1:] = np.where(own[:, 1:] == own[:, :-1], 0, own[:, 1:])
                    seen.append(own[own > 0])
            flat = np.concatenate(seen)
            units, at = np.unique(flat, return_inverse=True)
            in_toxic = np.bincount(at, np.repeat(toxic, [len(s) for s in seen]), len(units)).astype(np.int64)
            yield pa.record_batch({"unit": pa.array(units.view(np.int64)), "toxic": pa.array(in_toxic),
                                   "n": pa.array(np.bincount(at, minlength=len(units)))})

    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("toxic", "n")]
    counts = materialize(rows.mapInArrow(count, "unit long, toxic long, n long").groupBy("unit").agg(*sums))
    total = counts.agg(*sums).first()
    in_toxic, elsewhere = total["toxic"] + PRIOR, total["n"] - total["toxic"] + PRIOR
    prior = 0.5 + PRIOR * F.col("n") / max(1, total["n"])
    one, other = F.col("toxic") + prior, F.col("n") - F.col("toxic") + prior
    log_odds = F.log(one / (in_toxic - one)) - F.log(other / (elsewhere - other))
    telling = (log_odds > MIN_SCORE) & (log_odds > MIN_Z * F.sqrt(1 / one + 1 / other))
    counted = (counts.where("toxic > 1").where(telling)
               .select("unit", log_odds.alias("score"), (log_odds * other / elsewhere).alias("chance")).toPandas())
    units = counted["unit"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(units)
    units, scores = units[order], counted["score"].to_numpy(float)[order]
    # Words cost more than telling ones add by chance, or long harmless texts would gather evidence.
    cost = -np.log1p(-DENSITY) + 2 * (len(STEMS) + 1) * float(counted["chance"].sum())

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [round(evidence(s, n), 1) for n, s in _passages(batch.column(0), units, scores, cost)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.float64()), batch.column(1)], ["evidence", "toxic"])

    bins = (rows.selectExpr("text", "cast(toxic as int) as toxic").mapInArrow(weigh, "evidence double, toxic int")
            .groupBy("evidence", "toxic").count().toPandas())
    return ToxicityModel(units, scores, cost, *_logistic(bins))


def _logistic(bins: pd.DataFrame) -> tuple[float, float]:
    """Slope and offset of the logistic curve through counted (evidence, toxic) pairs.

    Newton's method, with a weak prior towards 0."""
    x = np.stack([bins["evidence"].to_numpy(float), np.ones(len(bins))], axis=1)
    y, n = bins["toxic"].to_numpy(float), bins["count"].to_numpy(float)
    w = np.array([0.0, -1.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (n * (y - p)) - 0.1 * w
        w = w + np.clip(np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), gradient), -2, 2)
    return float(max(w[0], 0.0)), float(w[1])


def score(text: str | Column, model: ToxicityModel) -> Column:
    """A struct for each text: score (probability of being toxic) and passages (first word, last word, score).

    Passages are the segments that score more than chance gives a text of that length.

    A null or empty text, or any without a telling word, gets the score of a
    text without evidence and no passages.  Equal texts have equal results."""

    @F.arrow_udf("score double, passages array<struct<first:int,last:int,score:double>>")
    def of(texts: pa.Array) -> pa.Array:
        found = list(_passages(texts, model.units, model.scores, model.cost))
        x = np.array([evidence(s, n) for n, s in found])
        passages = [[{"first": a, "last": b, "score": s} for a, b, s in segs if s > np.log(n)] for n, segs in found]
        kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("score", pa.float64())]))
        chance = 1 / (1 + np.exp(-(model.slope * x + model.offset)))
        return pa.StructArray.from_arrays([pa.array(chance), pa.array(passages, kind)], ["score", "passages"])

    return of.asNondeterministic()(text)
