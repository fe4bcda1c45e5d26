"""Language identification with error-correcting output codes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketsignals.llm.samples import MAX_FIT_ROWS, bounded_sample
from marketsignals.llm.text import lower_parts, slices

UNDETERMINED = "und"
GRAM_BITS = 15
GRAMS_AT_ONCE = 1 << 17
AMBIGUOUS_BELOW = 0.05
_SLICE = 1 << 18
# Lower-case letters and all bytes of non-ASCII characters keep their value; the rest is a word border.
_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123], _LETTERS[128:] = np.arange(97, 123), np.arange(128, 256)


@dataclass
class LanguageModel:
    """Languages, their codewords (-1 or 1 per bit), each bit's weight in decoding, and
    each bit's log-odds per hashed n-gram."""

    languages: list[str]
    codes: np.ndarray
    bit_weights: np.ndarray
    log_odds: np.ndarray


def codewords(n: int, seed: int = 5) -> np.ndarray:
    """One codeword per language, far from each other.

    Up to 7 languages get every way to split them in two as one bit.  More get
    random splits, the best of many draws by smallest distance."""
    if n <= 7:
        splits = [s for s in product((-1, 1), repeat=n) if s[0] == 1 and min(s) < 0]
        return np.array(splits or [[1] * n], np.int8).T
    rng, bits = np.random.default_rng(seed), 10 * int(np.ceil(np.log2(n)))
    draws = (rng.choice(np.array([-1, 1], np.int8), (n, bits)) for _ in range(200))
    return max(draws, key=lambda c: -((c.astype(int) @ c.T) - 2 * bits * np.eye(n)).max())


def _grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the 3 bytes around every letter, by slices of texts, and the first one of each text."""
    edge, after, glue = (pa.scalar(s, pa.large_string()) for s in (" ", "  ", ""))
    padded = (pc.binary_join_element_wise(edge, part, after, glue) for part in lower_parts(texts))
    for _, data, offsets in chain.from_iterable(slices(part, _SLICE) for part in padded):
        b = _LETTERS[data].astype(np.uint32)
        triple = b[:-2] << 16 | b[1:-1] << 8 | b[2:]
        # Grams that start at a text's last two bytes reach into the next text; both are borders.
        keep = b[1:-1] != 32
        keep[offsets[1:-1] - 2] = keep[offsets[1:-1] - 1] = False
        at = np.flatnonzero(keep)
        yield triple[at] * np.uint32(2654435761) >> np.uint32(32 - GRAM_BITS), np.searchsorted(at, offsets)


def fit(labelled: DataFrame, max_rows: int = MAX_FIT_ROWS) -> LanguageModel:
    """Learn the values of ``lang`` from the texts of ``labelled`` (doc_id, text, lang).

    Rows without text or language teach nothing.  At most about ``max_rows``
    rows are used, chosen by a hash of doc_id.  One pass counts n-grams per
    language; each bit's classifier compares the mean n-gram shares of the
    languages on either side, so a frequent language has no more weight than a
    rare one."""
    rows = bounded_sample(labelled.where("text is not null and lang is not null"), "doc_id", max_rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(1).dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                texts = batch.column(0).filter(pc.equal(langs.indices, code))
                for grams, _ in _grams(texts):
                    totals[lang] = totals.get(lang, 0) + np.bincount(grams, minlength=1 << GRAM_BITS)
        for lang, n in totals.items():
            seen = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int32()),
                                              pa.array(n[seen], pa.int64())], ["lang", "gram", "n"])

    counts = (rows.select("text", "lang").mapInArrow(count, "lang string, gram int, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    shares = np.full((len(languages), 1 << GRAM_BITS), 0.5)
    row = counts["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(int)
    shares[row, counts["gram"].to_numpy(int)] += counts["n"].to_numpy(float)
    shares /= shares.sum(axis=1, keepdims=True)
    codes = codewords(len(languages)) if languages else np.zeros((0, 1), np.int8)
    odds, weights = [np.zeros(1 << GRAM_BITS)] * codes.shape[1], [0.0] * codes.shape[1]
    for k, bit in enumerate(codes.T):
        if (bit == 1).any() and (bit == -1).any():
            one, other = shares[bit == 1].mean(axis=0), shares[bit == -1].mean(axis=0)
            odds[k] = np.log(one / other)
            weights[k] = float(((one - other) * odds[k]).sum())
    weights = np.array(weights) / (sum(weights) or 1)
    return LanguageModel(languages, codes, weights, np.array(odds, np.float32).T.copy())


def decode(margins: np.ndarray, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest codeword by weighted logistic loss: language index, score and whether the runner-up is about as near."""
    loss = np.logaddexp(0, -margins[:, None, :] * model.codes[None]) @ model.bit_weights * len(model.bit_weights)
    near = np.exp(loss.min(axis=1, keepdims=True) - loss)
    near /= near.sum(axis=1, keepdims=True)
    top = np.sort(np.append(near, np.zeros((len(near), 1)), axis=1), axis=1)[:, ::-1]
    return near.argmax(axis=1), top[:, 0], top[:, 0] - top[:, 1] < AMBIGUOUS_BELOW


def _sums(grams: np.ndarray, firsts: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """Sum of the log-odds of each text's n-grams, some at a time, so that memory does not grow with a text."""
    out = np.zeros((len(firsts) - 1, odds.shape[1]))
    for at in range(0, len(grams), GRAMS_AT_ONCE):
        part = grams[at:at + GRAMS_AT_ONCE]
        sums = np.zeros((len(part) + 1, odds.shape[1]))
        np.cumsum(odds[part], axis=0, out=sums[1:])
        ends = np.clip(firsts - at, 0, len(part))
        out += sums[ends[1:]] - sums[ends[:-1]]
    return out


def _findings(langs, scores: np.ndarray, ambiguous: np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores), pa.array(ambiguous)],
                                      ["lang", "score", "ambiguous"])


def identify(text: str | Column, model: LanguageModel) -> Column:
    """A struct of lang (a learned language), score (0 to 1) and ambiguous for each text.

    ``lang`` is ``und`` with score 0 if the text is null or has no letter, or
    if no language was learned.  Equal texts have equal results."""

    @F.arrow_udf("lang string, score double, ambiguous boolean")
    def of(texts: pa.Array) -> pa.Array:
        if not model.languages or not len(texts):
            return _findings([UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool))
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        langs, scores, unsure = [], [], []
        for grams, firsts in _grams(texts):
            margins = _sums(grams, firsts, model.log_odds) / np.sqrt(np.maximum(1, np.diff(firsts)))[:, None]
            best, score, close = decode(margins, model)
            langs.append(best), scores.append(score), unsure.append(close)
        names = np.array([*model.languages, UNDETERMINED], object)
        chosen = np.where(lettered, np.concatenate(langs), len(model.languages))
        return _findings(names[chosen], np.where(lettered, np.concatenate(scores), 0.0),
                         np.concatenate(unsure) & lettered)

    return of.asNondeterministic()(text)
