"""Ranked search, page archives and hard negatives, as their queries return them, against plain versions."""

import gzip
import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketsignals.llm import hard_negatives, jobs, lexical, warc

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def tables(spark, folder, **rows):
    """Write small tables; each is (schema, rows)."""
    for name, (schema, data) in rows.items():
        spark.createDataFrame(data, schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def terms(text):
    return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or ""))


def plain_search(docs, items, ranks):
    held = [(doc_id, terms(text)) for doc_id, text in docs if doc_id is not None]
    held = [(doc_id, t) for doc_id, t in held if t]
    n, total = len(held), sum(sum(t.values()) for _, t in held)
    frequency = Counter(t for _, own in held for t in own)
    out = {}
    for item_id, text in items:
        scores = []
        for doc_id, own in held:
            m = 75 + 25 * sum(own.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * frequency[t] + 1))) * c
                        * (10 ** 9 * own[t] // (1000 * own[t] + 12 * m)) for t, c in terms(text).items() if t in own)
            if score:
                scores.append((-score, doc_id))
        for rank, (score, doc_id) in enumerate(sorted(scores)[:ranks], 1):
            out[item_id, rank] = doc_id, -score
    return out


def made_up_texts(rng, n):
    """Texts of common and rare made-up words, with odd ones among them."""
    odd = [None, "", " \n", "...", "É", "one", "ONE one_two x2", "one " * 700, "ünï cödé ONE"]
    return odd + [" ".join(f"w{int(rng.paretovariate(0.6)) % 400}" for _ in range(rng.choice((3, 40, 40, 200))))
                  for _ in range(n)]


def test_benchmark_search_ranks_like_scoring_every_document(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lexical, "MAX_KEYS", 150)  # some documents have no signature
    monkeypatch.setattr(lexical, "SEARCH_TERMS", 100)  # several searches
    rng = random.Random(3)
    docs = list(enumerate(made_up_texts(rng, 600)))
    docs += [(k + 1000, text) for k, text in docs[20:60]]  # equal scores
    items = [(k, text) for k, text in enumerate([None, "", "absent", "one", "one one ONE", *made_up_texts(rng, 12)[9:]])]
    path = tables(spark, tmp_path, documents=("doc_id long, text string", docs + [(None, "one two")]),
                  benchmark=("item_id long, text string", items + [items[4]]))
    found = jobs.benchmark_search(spark, path)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert {(r.item_id, r.rank): (r.doc_id, r.score) for r in found.collect()} == plain_search(docs, items, 20)


def test_search_without_documents_or_items_is_empty(spark):
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = some.where("doc_id = 0")
    items = some.withColumnRenamed("doc_id", "item_id")
    assert lexical.search(none, items).count() == 0
    assert lexical.search(some, items.where("item_id = 0")).count() == 0
    assert lexical.search(some, items).count() == 1


def test_signature_bounds_are_never_below_the_score(spark):
    rng = random.Random(5)
    docs = spark.createDataFrame(list(enumerate(made_up_texts(rng, 300))), "doc_id long, text string")
    loose = lexical.search(docs, docs.limit(40).withColumnRenamed("doc_id", "item_id"), ranks=1).collect()
    best = plain_search([tuple(r) for r in docs.collect()], [tuple(r) for r in docs.limit(40).collect()], 1)
    assert {(r.item_id, r.rank): (r.doc_id, r.score) for r in loose} == best


def test_archives_store_each_payload_once_and_read_back_whole(spark, tmp_path):
    long, other = "<p>shared é</p>\r\n\r\nWARC/1.1\r\n" * 9, "y" * 100
    pages = [(5, "http://a/1", long), (3, "http://a/2", long), (9, None, long), (7, "http://a/x y\r\nB: c", other),
             (8, "", other), (1, "http://b", "short"), (2, "http://b", "short"), (4, "http://b", None), (6, None, ""),
             (10, "http://b", "z" * 300_000), (None, "http://c", other), (11, "u", "v" * 99), (12, "u", "v" * 99)]
    path = tables(spark, tmp_path, pages=("page_id long, url string, html string", pages))
    got = {r.page_id: r for r in jobs.archived_pages(spark, path).collect()}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        payload = (html or "").encode()
        first = min(p for p, _, h in pages if p is not None and (h or "") == (html or ""))
        repeats = page_id is not None and len(payload) >= 100 and page_id != first
        assert got[page_id].payload_bytes == len(payload)
        assert got[page_id].payload_digest == hashlib.sha256(payload).hexdigest()
        assert got[page_id].record_type == ("revisit" if repeats else "response")
        assert got[page_id].refers_to == (first if repeats else None)

    folder = str(tmp_path / "archives")
    warc.write_archives(spark.read.parquet(path + "/pages.parquet"), folder)
    records = warc.read_archives(spark, folder).collect()
    stored = Counter(bytes(r.payload) for r in records if r.fields["warc-type"] == "response")
    assert stored[long.encode()] == 1 and stored[other.encode()] == 2  # a page without an id is always stored
    assert all(not r.payload for r in records if r.fields["warc-type"] == "revisit")
    assert len({r.fields["warc-record-id"] for r in records}) == len(records)


def test_archives_compressed_record_by_record_or_not_at_all_are_read(spark, tmp_path):
    def record(kind, payload):
        return (f"WARC/1.0\r\nWARC-Type: {kind}\r\nContent-Length: {len(payload)}\r\n\r\n".encode() + payload
                + b"\r\n\r\n")

    both = [record("warcinfo", b"made: up"), record("resource", b"\r\n\r\n\x00\xff")]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, both)))
    (tmp_path / "b.warc").write_bytes(b"".join(both))
    found = [(r.fields["warc-type"], bytes(r.payload)) for r in warc.read_archives(spark, str(tmp_path)).collect()]
    assert sorted(found) == sorted([("warcinfo", b"made: up"), ("resource", b"\r\n\r\n\x00\xff")] * 2)
    (tmp_path / "c.warc").write_bytes(both[1][:-8])
    with pytest.raises(Exception, match="ends within record"):
        warc.read_archives(spark, str(tmp_path)).collect()


def plain_negatives(rows):
    """Every pair scored in whole numbers."""
    held = {}
    for vec_id, label, v in rows:
        if label is not None and v and all(x is not None and math.isfinite(x) for x in v):
            held[vec_id] = (label + 1) % 10 if vec_id % 7 == 0 else label, np.array([math.floor(256 * x) for x in v])
    out = set()
    for a, (label, v) in held.items():
        if a % 100:
            continue
        ranked = sorted((-int(v @ w), b, other) for b, (other, w) in held.items() if b != a)
        for p_score, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [r for r in ranked if r[2] != label and 80 * -p_score <= 100 * -r[0] <= 100 * -p_score][:5]
            out |= {(a, positive, k, n, -p_score, -s) for k, (s, n, _) in enumerate(fits, 1)}
    return out


def test_hard_negatives_equal_those_of_all_pairs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS", 4)
    monkeypatch.setattr(hard_negatives, "TILE", 16)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(8, 12))
    rows = [(k, int(rng.integers(0, 10)), (centres[k % 8] + rng.normal(size=12) * 0.4).tolist()) for k in range(1500)]
    rows += [(k + 2000, 3, rows[k][2]) for k in range(0, 300, 3)]  # ties
    rows += [(3000, 1, None), (3100, None, [1.0] * 12), (3200, 1, [1.0] * 11 + [None]), (3300, 1, [math.nan] * 12),
             (3400, 1, [0.0] * 12), (3500, 2, [0.001] * 12), (3600, 2, [-1e5] * 12), (3601, 3, [-1e5] * 12)]
    path = tables(spark, tmp_path, embeddings=("vec_id long, label int, embedding array<double>", rows))
    found = jobs.embedding_hard_negatives(spark, path)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == plain_negatives(rows)


def test_score_bounds_hold_and_exclude_most_tiles_of_clustered_rows():
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(10, 64)) * 40
    vectors = np.floor(np.repeat(centres, 64, axis=0) + rng.normal(size=(640, 64)) * 4).astype(np.int64)
    norms = np.linalg.norm(vectors, axis=1)
    angles = hard_negatives._angles(vectors.astype(float), norms, hard_negatives._directions(vectors.astype(float)))
    rows = hard_negatives._Rows(np.arange(640), np.zeros(640, int), vectors, norms, angles)
    excluded = 0
    for start in range(0, 640, 64):
        tile = rows.part(slice(start, start + 64))
        low, high = hard_negatives.score_bounds(rows, tile)
        scores = tile.vectors @ rows.vectors.T
        assert (scores >= low).all() and (scores <= high).all()
        excluded += (high < 0.8 * norms ** 2).sum()
    assert excluded > 0.8 * 640 * 9


def test_tables_without_usable_vectors_give_no_negatives(spark):
    rows = spark.createDataFrame([(0, 1, None), (None, 1, [1.0])], "vec_id long, label int, embedding array<double>")
    every = F.col("vec_id") % 100 == 0
    assert hard_negatives.mine(rows, every).count() == 0
    one = spark.createDataFrame([(0, 1, [1.0]), (0, 1, [1.0])], "vec_id long, label int, embedding array<double>")
    assert hard_negatives.mine(one, every).count() == 0
