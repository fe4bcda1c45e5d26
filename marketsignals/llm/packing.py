"""Tokenize documents and pack them into training sequences of several lengths."""

from __future__ import annotations

import heapq
import os
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from marketsignals.llm.text import slices, span_hashes, word_spans

#: Sequence lengths, shortest first.  The longest is the context size.
TIERS = (512, 1024, 2048, 4096)
END_ID = 2
STEP_TOKENS = 1 << 18
_BATCH_ROWS = 1000
_MAX_WORDS = 1 << 19
_BORDER = "\x01"

PIECES = ("doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long, "
          "sequence_tokens int, step_id long")


class WordTokens:
    """Ids of texts, for a tokenizer whose tokens never reach over white space.

    Each distinct word is tokenized once and remembered by its hash, up to
    ``_MAX_WORDS`` words; then the memory starts anew."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core already
        self.tokenizer = Tokenizer.from_str(definition)
        self.border = self.tokenizer.encode(_BORDER, add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        self.words, self.begin, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _tokenize(self, words: list[str]) -> list[np.ndarray]:
        """Ids of each word; many words are tokenized as one text with borders between them."""
        found = self._encode([f" {_BORDER} ".join(words)])[0]
        borders = np.flatnonzero(found == self.border[0])
        if len(self.border) > 1 or len(borders) != len(words) - 1:  # a word holds the border itself
            return self._encode(words)
        return [part[k > 0:] for k, part in enumerate(np.split(found, borders))]

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        new = [ids for at in range(0, len(words), 2000) for ids in self._tokenize(words[at:at + 2000])]
        size = np.array([len(ids) for ids in new], np.int64)
        begin = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, *new])
        order = np.argsort(np.concatenate([self.words, hashes]))
        self.words, self.begin, self.size = (
            np.concatenate(pair)[order] for pair in ((self.words, hashes), (self.begin, begin), (self.size, size)))

    def of(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text."""
        for _, data, offsets in slices(texts):
            starts, ends, firsts = word_spans(data, offsets)
            words, seen, word = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
            if len(new := np.flatnonzero(~np.isin(words, self.words, assume_unique=True))):
                raw = data.tobytes()
                spans = [(starts[k], ends[k]) for k in seen[new]]
                if len(self.words) + len(new) > _MAX_WORDS:
                    self._forget()
                    new, spans = np.arange(len(words)), [(starts[k], ends[k]) for k in seen]
                self._learn(words[new], [raw[a:b].decode() for a, b in spans])
            at = np.searchsorted(self.words, words)
            sizes = self.size[at][word]
            upto = np.concatenate([[0], np.cumsum(sizes)])
            ids = self.ids[np.repeat(self.begin[at][word] - upto[:-1], sizes) + np.arange(upto[-1])]
            yield from (ids[upto[a]:upto[b]] for a, b in zip(firsts[:-1], firsts[1:]))


@lru_cache(maxsize=1)
def _word_tokens(definition: str) -> WordTokens:
    """One memory of words per Python worker, which its tasks share."""
    return WordTokens(definition)


class Packer:
    """Packs token pieces (document, start, length) into sequences that are full to the last token.

    Documents longer than the longest tier are first cut into whole sequences.
    What is left of a document waits in the shortest tier that holds it.
    ``pack`` opens a sequence for each piece of a tier, longest tier first, and
    fills the gap with whole pieces of shorter tiers, the longest that fit
    first; the last one is cut to the size of the gap."""

    def __init__(self, tiers: tuple[int, ...] = TIERS):
        self.tiers = tiers
        self.waiting = {t: deque() for t in tiers}
        self.done: list[tuple[int, list[tuple]]] = []

    def add(self, doc, length: int) -> None:
        longest, start = self.tiers[-1], 0
        while length - start >= longest:
            self.done.append((longest, [(doc, start, longest)]))
            start += longest
        if length > start:
            self._wait((doc, start, length - start))

    def _wait(self, piece: tuple) -> None:
        self.waiting[next(t for t in self.tiers if t >= piece[2])].append(piece)

    def _fill(self, size: int, pieces: list[tuple], tiers: tuple[int, ...]) -> int:
        """Fill a sequence up to ``size`` from ``tiers``; returns the gap that is left."""
        gap = size - sum(p[2] for p in pieces)
        for cut in (False, True):
            for tier in reversed(tiers):
                queue = self.waiting[tier]
                while gap and queue and (cut or queue[0][2] <= gap):
                    doc, start, length = queue.popleft()
                    pieces.append((doc, start, min(length, gap)))
                    if length > gap:
                        self._wait((doc, start + gap, length - gap))
                    gap -= pieces[-1][2]
        return gap

    def pack(self) -> None:
        """Complete all sequences that the waiting pieces can fill."""
        for i in range(len(self.tiers) - 1, -1, -1):
            size, queue = self.tiers[i], self.waiting[self.tiers[i]]
            while queue:
                pieces = [queue.popleft()]
                if self._fill(size, pieces, self.tiers[:max(i, 1)]):
                    for piece in pieces:
                        self._wait(piece)
                    break
                self.done.append((size, pieces))

    def finish(self) -> None:
        """Pack what is left, cutting freely; only the very last sequence can have a gap."""
        left = sum(p[2] for q in self.waiting.values() for p in q)
        while left:
            size = next((t for t in reversed(self.tiers) if t <= left), self.tiers[-1])
            pieces: list[tuple] = []
            self._fill(size, pieces, self.tiers)
            self.done.append((size, pieces))
            left -= sum(p[2] for p in pieces)

    def take(self) -> list[tuple[int, list[tuple]]]:
        done, self.done = self.done, []
        return done


def step_groups(sequences: list[tuple[int, list[tuple]]], step_tokens: int = STEP_TOKENS) -> list[int]:
    """Deal sequences into groups of about ``step_tokens`` with even attention cost.

    The cost of a sequence is the sum of its pieces' squared lengths.  The
    dearest goes first, always to the group that has the least so far."""
    groups = [(0, g) for g in range(max(1, sum(s for s, _ in sequences) // step_tokens))]
    cost = [sum(p[2] ** 2 for p in pieces) for _, pieces in sequences]
    out = [0] * len(sequences)
    for i in sorted(range(len(sequences)), key=lambda i: -cost[i]):
        load, out[i] = groups[0]
        heapq.heapreplace(groups, (load + cost[i], out[i]))
    return out


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID, tiers: tuple[int, ...] = TIERS,
                   step_tokens: int = STEP_TOKENS) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text), end each document with ``end_id`` and pack all ids into sequences.

    Returns one row per piece of a document: start (ids of the document before
    it), ids (little-endian unsigned 32-bit), doc_tokens, sequence_id, offset
    in the sequence, sequence_tokens (its padded length) and step_id (sequences
    of one training step).  Each id lies in exactly one piece.

    Every task packs the documents it reads, so nothing is shuffled, and its
    ids are numbered under its partition.  All sequences of a task are full
    except one at the end, which is padded to the longest tier.  A null or
    empty text is the end id alone; a null doc_id stays null; repeated rows are
    packed each.  Memory is bounded by an Arrow batch and the pieces that wait.

    ``tokenizer_file`` is read by the driver, and its content sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _word_tokens(definition)
        packer, base = Packer(tiers), TaskContext.get().partitionId() << 36
        sequence_id = step_id = base

        def rows() -> Iterator[pa.RecordBatch]:
            nonlocal sequence_id, step_id
            sequences = packer.take()
            if not sequences:
                return
            groups, out = step_groups(sequences, step_tokens), []
            for (size, pieces), group in zip(sequences, groups):
                offset = 0
                for (doc_id, ids), start, length in pieces:
                    piece = ids[start:start + length].tobytes()
                    out.append((doc_id, start, piece, len(ids), sequence_id, offset, size, step_id + group))
                    offset += length
                sequence_id += 1
            step_id += max(groups) + 1
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset", "sequence_tokens", "step_id"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

        for batch in (b.slice(at, _BATCH_ROWS) for b in batches for at in range(0, len(b), _BATCH_ROWS)):
            for doc_id, ids in zip(batch.column(0).to_pylist(), tokens.of(batch.column(1))):
                ids = np.append(ids, np.uint32(end_id))
                packer.add((doc_id, ids), len(ids))
                if len(packer.done) >= 1024:
                    yield from rows()
            packer.pack()
            yield from rows()
        packer.finish()
        yield from rows()

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(pack, PIECES)
