"""Word and shingle hashes of whole texts, computed on Arrow's UTF-8 buffers.

A word is a run of bytes other than ASCII white space; bytes of multi-byte
characters are never white space, so this equals the split of the decoded
text.  All functions take a batch of texts and work through it in slices of a
few megabytes, so memory does not grow with the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15 | 1
#: Bytes that separate words, and those that separate terms: ASCII other than letters and digits.
WORD_GAPS = np.zeros(256, bool)
WORD_GAPS[[9, 10, 11, 12, 13, 32]] = True
TERM_GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_TABLES: dict[str, np.ndarray] = {}


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least n of each."""
    if len(_TABLES.get("up", ())) < n:
        size = max(n, SLICE_BYTES + 1)
        _TABLES["up"], _TABLES["down"] = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
    return _TABLES["up"], _TABLES["down"]


def lower_parts(texts: pa.Array, rows: int = 500) -> Iterator[pa.Array]:
    """The texts in lower case, a few hundred at a time, so that copies of them stay small; a null text is empty."""
    for at in range(0, len(texts), rows):
        yield pc.utf8_lower(pc.fill_null(texts.slice(at, rows).cast(pa.large_string()), ""))


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; a null text is empty."""
    column = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a batch into runs of whole texts of about ``limit`` bytes (one text may exceed it).

    Yields the index of the run's first text, the run's bytes and the offsets of its texts."""
    data, offsets = buffers(texts)
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges, each in constant time from one running sum."""
    up, down = _tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_spans(data: np.ndarray, offsets: np.ndarray,
               gaps: np.ndarray = WORD_GAPS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the index of its first word (one more at the end)."""
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~gaps[data]
    starts, ends = solid[1:-1] & ~solid[:-2], solid[1:-1] & ~solid[2:]
    edges = offsets[:-1][np.diff(offsets) > 0]
    starts[edges] = solid[edges + 1]
    ends[edges[1:] - 1] = solid[edges[1:]]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def _parts(data: np.ndarray, gaps: np.ndarray) -> Iterator[np.ndarray]:
    """Cut a long text between words into parts of about ``SLICE_BYTES`` (one word may exceed it)."""
    start = 0
    while start < len(data):
        end = min(start + SLICE_BYTES, len(data))
        while end < len(data) and not (gap := gaps[data[end:end + SLICE_BYTES]]).any():
            end += len(gap)
        if end < len(data):
            end += int(gap.argmax())
        yield data[start:end]
        start = end


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                gaps: np.ndarray = WORD_GAPS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with A-Z in lower case, and each text's first word.

    A text longer than a slice is hashed part by part."""
    if len(offsets) == 2 and len(data) > SLICE_BYTES:
        found = []
        for part in _parts(data, gaps):
            starts, ends, _ = word_spans(part, np.array([0, len(part)]), gaps)
            found.append(span_hashes(_LOWER[part], starts, ends))
        return np.concatenate(found), np.array([0, sum(map(len, found))])
    starts, ends, firsts = word_spans(data, offsets, gaps)
    return span_hashes(_LOWER[data], starts, ends), firsts


def shingle_hashes(words: np.ndarray, firsts: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each text the hashes of its runs of ``width`` words.

    A shorter text is one run, and one without words has none."""
    runs = words.copy()
    for k in range(1, width):
        runs[:-k or None] = mix(runs[:-k or None] * np.uint64(_BASE) + words[k:])
    for first, last in zip(firsts[:-1], firsts[1:]):
        if last - first >= width:
            yield runs[first:last - width + 1]
        else:
            run = words[first:min(first + 1, last)].copy()
            for word in words[first + 1:last]:
                run = mix(run * np.uint64(_BASE) + word)
            yield run


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, data, offsets in slices(texts):
        for run in shingle_hashes(*word_hashes(data, offsets), width):
            yield np.unique(run)
