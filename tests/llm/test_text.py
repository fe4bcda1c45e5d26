import re

import numpy as np
import pyarrow as pa
import pytest

from marketsignals.llm import fingerprints, text
from marketsignals.llm.graph import connected_components
from marketsignals.llm.ordering import in_slices, running_total

ODD = ["", None, " ", "a", "\n\ta  b\x0b", "Ä ö ab", "end ", " x", "a" * 3000, "no break b"]


def test_words_match_the_split_text():
    data, offsets = text.buffers(pa.array(ODD))
    starts, ends, firsts = text.word_spans(data, offsets)
    words = [data[a:b].tobytes().decode() for a, b in zip(starts, ends)]
    for k, value in enumerate(ODD):
        assert words[firsts[k]:firsts[k + 1]] == re.findall(r"[^\x20\x09-\x0D]+", value or "")


def test_hashes_depend_on_the_word_only_and_slices_change_nothing():
    column = pa.array(["the cat", "Cat the", "sat cat"])
    whole = [s.tolist() for s in text.shingle_sets(column, 1)]
    assert len({*whole[0]} & {*whole[1]}) == 2 and len({*whole[0]} & {*whole[2]}) == 1
    parts = [data for _, data, _ in text.slices(pa.array(ODD), 4)]
    assert b"".join(p.tobytes() for p in parts).decode() == "".join(t or "" for t in ODD)


def test_shingles_of_short_texts_are_the_whole_text():
    a, b, c, d = text.shingle_sets(pa.array(["one two", "one two", "two one", ""]), 3)
    assert a.tolist() == b.tolist() != c.tolist() and len(a) == 1 and len(d) == 0


@pytest.mark.parametrize("links", [[], [(1, 2)], [(i, i + 1) for i in range(40)],
                                   [(0, i) for i in range(1, 60)] + [(70, 71), (71, 71), (None, 3)]])
def test_components_match_union_find(spark, links):
    got = {r[0]: r[1] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    low = {x: x for pair in links for x in pair if None not in pair}
    for _ in low:
        for a, b in links:
            if None not in (a, b):
                low[a] = low[b] = min(low[a], low[b])
    assert got == {k: v for k, v in low.items() if any(k in p and p[0] != p[1] and None not in p for p in links)}


def test_running_total_counts_every_row_once(spark):
    df = spark.range(500).selectExpr("id", "id % 3 = 0 as g", "id % 5 as v")
    rows = running_total(df, "g", ["id"], "v", "before", parts=7).collect()
    for g in (True, False):
        spans = sorted((r.before, r.v) for r in rows if r.g == g)
        assert len(spans) and all(a + v == b for (a, v), (b, _) in zip(spans, spans[1:]) if v) and spans[0][0] == 0


def test_slices_hold_every_row_and_its_neighbours(spark, monkeypatch):
    monkeypatch.setattr("marketsignals.llm.ordering.ROWS_PER_SLICE", 10)
    df = spark.range(0, 300, 3).withColumnRenamed("id", "k").selectExpr("k", "k as t")
    rows = in_slices(df, "k", ties="t", circular=True).collect()
    assert sorted(r.k for r in rows if r.place == 0) == list(range(0, 300, 3))
    after = {}
    for a, b in zip(rows, rows[1:]):
        if a.place == 0 and a.slice == b.slice:
            after[a.k] = b.k
    assert after == {k: (k + 3) % 300 for k in range(0, 300, 3)}


def test_sketches_merge_and_estimate_containment():
    rng = np.random.default_rng(1)
    large = np.unique(rng.integers(0, 1 << 63, 20_000, dtype=np.uint64) * np.uint64(2))
    small = np.sort(rng.choice(large, 2_000, replace=False))
    a, b = fingerprints.sketch(small), fingerprints.sketch(large)
    assert fingerprints.containment(a, b) == 1.0 and abs(fingerprints.containment(b, a) - 0.1) < 0.03
    assert fingerprints.merge(a, b).tolist() == b.tolist()
    assert fingerprints.decode(fingerprints.encode(a)).tolist() == a.tolist()


def test_fingerprints_of_edited_neighbours(spark):
    texts = {1: "a b c d e f g h", 2: None, 3: "a b c d e f g h", 5: "é" * 7, 9: ""}
    rows = {r.doc_id: r for r in fingerprints.fingerprint_edits(
        spark.createDataFrame([*texts.items(), (None, "gone")], "doc_id long, text string")).collect()}
    assert set(rows) == set(texts)
    assert rows[1].fingerprint == rows[3].fingerprint and rows[2].fingerprint == rows[9].fingerprint == ""
    import hashlib
    assert rows[3].edited_sha256 == hashlib.sha256(("a b c d " + "é" * 7).encode()).hexdigest()
    assert rows[9].near_next == 0.0 and rows[5].n_chars == 7
    assert fingerprints.fingerprint_edits(spark.createDataFrame([], "doc_id long, text string")).count() == 0
