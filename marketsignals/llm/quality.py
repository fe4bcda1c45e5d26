"""Text quality from random-indexing word vectors and a small neural network."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketsignals.llm.samples import labelled_texts
from marketsignals.llm.text import slices, span_hashes

WORD_BITS = 13
DIMENSIONS = 32
HIDDEN = 32
FIT_ROWS = 40_000
_SLICE = 1 << 18
_KIND = np.full(256, 3, np.uint8)  # punctuation
_KIND[[9, 10, 11, 12, 13, 32]] = 0
_KIND[65:91] = _KIND[97:123] = _KIND[128:] = 1
_KIND[48:58] = 2
_REPEAT = np.uint64(0x5DEECE66D5DEECE6)


@dataclass
class QualityModel:
    """Word vectors (by word hash), the scaling of pooled vectors, both layers and the temperature."""

    words: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    temperature: float


def _tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each slice the hashes of all tokens, runs of letters, digits or punctuation, and each text's first one.

    A token that repeats the one before it is the same token whatever it says."""
    for _, data, offsets in slices(texts, _SLICE):
        kind = _KIND[data]
        edge = np.ones(len(data), bool)
        edge[1:] = kind[1:] != kind[:-1]
        edge[offsets[:-1][offsets[:-1] < len(data)]] = True
        starts = np.flatnonzero(edge)
        ends = np.append(starts[1:], len(data))[:len(starts)]
        solid = kind[starts] > 0
        hashes, firsts = span_hashes(data, starts[solid], ends[solid]), np.searchsorted(starts[solid], offsets)
        again = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
        hashes[again] = _REPEAT
        yield hashes, firsts


def _word(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """A vector for each of 2**WORD_BITS word hashes, from the neighbours of all words of ``docs`` (text).

    Every word has a fixed random index vector with two entries of 1 or -1.  A
    word's vector is the sum of the index vectors of the words next to it, over
    the whole corpus, scaled to length 1.  Tasks add up their own words, so a
    table of fixed size is all that is shuffled from each."""
    columns = [f"v{k}" for k in range(DIMENSIONS)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(DIMENSIONS << WORD_BITS)
        for batch in batches:
            for hashes, firsts in _tokens(batch.column(0)):
                word = _word(hashes) * DIMENSIONS
                pair = np.ones(max(len(word) - 1, 0), bool)
                inner = firsts[(firsts > 0) & (firsts < len(word))]
                pair[inner - 1] = False
                for low in (0, 8):
                    part = hashes >> np.uint64(low)
                    cell = (part & np.uint64(DIMENSIONS - 1)).astype(np.int64)
                    sign = 1.0 - 2.0 * (part >> np.uint64(6) & np.uint64(1)).astype(float)
                    for here, there in ((slice(None, -1), slice(1, None)), (slice(1, None), slice(None, -1))):
                        total += np.bincount((word[here] + cell[there])[pair], sign[there][pair], len(total))
        table = total.reshape(-1, DIMENSIONS)
        seen = np.flatnonzero(table.any(axis=1))
        yield pa.record_batch({"word": pa.array(seen), **{c: pa.array(table[seen, k]) for k, c in enumerate(columns)}})

    sums = (docs.select("text").where("text is not null")
            .mapInArrow(add, ", ".join(["word long", *(f"{c} double" for c in columns)]))
            .groupBy("word").agg(*(F.sum(c).alias(c) for c in columns)).toPandas())
    vectors = np.zeros((1 << WORD_BITS, DIMENSIONS), np.float32)
    vectors[sums["word"].to_numpy(int)] = sums[columns].to_numpy()
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _pool(texts: pa.Array, words: np.ndarray) -> np.ndarray:
    """The mean vector of each text's words; zero without words."""
    pooled = [np.zeros((0, DIMENSIONS), np.float32)]
    for hashes, firsts in _tokens(texts):
        sums = np.zeros((len(hashes) + 1, DIMENSIONS))
        np.cumsum(words[_word(hashes)], axis=0, out=sums[1:])
        pooled.append((sums[firsts[1:]] - sums[firsts[:-1]]) / np.maximum(1, np.diff(firsts))[:, None])
    return np.concatenate(pooled)


def _forward(x: np.ndarray, layers: tuple) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(x @ layers[0] + layers[1])
    return hidden, hidden @ layers[2] + layers[3]


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def train(x: np.ndarray, y: np.ndarray, epochs: int = 40, batch: int = 256, rate: float = 3e-3, seed: int = 3) -> tuple:
    """Weights of a two-layer network for 0/1 labels, by Adam on the log loss."""
    rng = np.random.default_rng(seed)
    layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
              rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(())]
    first, second, step = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(x), batch):
            xs, ys = x[order[at:at + batch]], y[order[at:at + batch]]
            hidden, out = _forward(xs, layers)
            error = (_sigmoid(out) - ys) / len(ys)
            back = error[:, None] * layers[2] * (1 - hidden ** 2)
            step += 1
            for k, gradient in enumerate((xs.T @ back, back.sum(axis=0), hidden.T @ error, error.sum())):
                first[k] = 0.9 * first[k] + 0.1 * gradient
                second[k] = 0.999 * second[k] + 0.001 * gradient ** 2
                move = (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
                layers[k] = layers[k] - rate * move
    return tuple(layers)


def calibrate(out: np.ndarray, y: np.ndarray) -> float:
    """The temperature that gives the network's outputs the smallest log loss on rows it was not trained on."""
    loss = {t: np.logaddexp(0, np.where(y > 0, -out, out) / t).mean() for t in np.geomspace(0.25, 8, 61)}
    return float(min(loss, key=loss.get)) if len(y) else 1.0


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = FIT_ROWS) -> QualityModel:
    """Learn word vectors from all of ``docs`` (doc_id, text) and the network from ``labels`` (doc_id, quality).

    Rows without a label teach nothing.  At most about ``max_rows`` labelled rows
    are used, chosen by a hash of doc_id; every fifth calibrates the
    temperature and the others train the network.  Without labelled rows every
    score is 0.5."""
    words = word_vectors(docs)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _pool(batch.column(0), words).astype("<f4")
            yield pa.record_batch({"x": pa.array([v.tobytes() for v in x], pa.binary()), "quality": batch.column(1),
                                   "doc_id": batch.column(2)})

    rows = (labelled_texts(docs, labels, "quality", max_rows)
            .selectExpr("text", "cast(quality as double) as quality", "cast(doc_id as long) as doc_id")
            .mapInArrow(pool, "x binary, quality double, doc_id long").orderBy("doc_id", "x").toPandas())
    if rows.empty:
        undecided = np.zeros((DIMENSIONS, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), 0.0
        return QualityModel(words, np.zeros(DIMENSIONS), np.ones(DIMENSIONS), undecided, 1.0)
    x, y = np.frombuffer(b"".join(rows["x"]), "<f4").reshape(-1, DIMENSIONS).astype(float), rows["quality"].to_numpy()
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-6
    x, held = (x - mean) / spread, np.arange(len(x)) % 5 == 4
    layers = train(x[~held], y[~held])
    return QualityModel(words, mean, spread, layers, calibrate(_forward(x[held], layers)[1], y[held]))


def score(text: str | Column, model: QualityModel) -> Column:
    """Probability (0 to 1) that each text is of good quality.

    A null text, or one without words, is scored from a zero vector.  Equal
    texts have equal scores."""

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        x = (_pool(texts, model.words) - model.mean) / model.spread
        return pa.array(_sigmoid(_forward(x, model.layers)[1] / model.temperature))

    return of.asNondeterministic()(text)
