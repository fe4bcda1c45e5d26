"""Every query over the documents and embeddings tables, as it returns its columns, against plain versions of them."""

import math
import os
import random
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from marketsignals.llm import jobs, mixing

LETTERS = {"xx": "abcdeh", "yy": "klmnop", "zz": "uvwäöy"}  # made-up languages


def fold(doc_id, n):
    return zlib.crc32(str(doc_id).encode()) % n


@pytest.fixture(scope="module")
def documents():
    """Made-up texts: three languages, made-up insults in every fifth text, spoilt words in every third, odd rows."""
    rng, rows = random.Random(21), []
    for i in range(360):
        lang = "xyz"[i % 3] * 2
        text = ["".join(rng.choices(LETTERS[lang], k=rng.randint(2, 6))) for _ in range(rng.randint(20, 60))]
        if i % 5 == 0:
            for _ in range(4):
                text.insert(rng.randrange(len(text)), "zorkzark")
        if i % 4 < 2:
            text = [w + "###" * rng.randint(0, 2) for w in text]
        rows.append((i, " ".join(text), lang, ("hot", "hot", "hot", "b", None)[i % 5 if i % 7 else 4], int(i % 5 == 0), int(i % 4 > 1)))
    copies = [(400 + i, rows[i][1], *rows[i][2:]) for i in (1, 1, 2)]
    copies[1] = (500, rows[1][1] + " end", *rows[1][2:])
    odd = [(600, None, None, None, None, None), (601, "", "xx", "tiny", 0, 0), (602, " \t\n", "yy", "tiny", 0, None),
           (603, "one two", "zz", "tiny", None, 1), (604, "Ünï 😀 12", None, "b", 0, 1)]
    return rows + copies + odd


@pytest.fixture(scope="module")
def tables(spark, documents, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    df = spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, toxic int, quality int")
    (df.selectExpr("doc_id", "text", "lang", "source", "cast(length(text) as long) as n_chars").repartition(3)
     .write.parquet(f"{path}/documents.parquet"))
    df.select("doc_id", "toxic", "quality").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.mark.parametrize("job, folds, rest, column", [(jobs.document_toxicity, 3, 1, 4), (jobs.document_quality, 4, 2, 5)])
def test_scores_of_texts_not_learned_from(spark, tables, documents, job, folds, rest, column):
    got = {r.doc_id: r for r in job(spark, tables).collect()}
    assert len(got) == len(documents)
    assert all(r.held_out == (fold(i, folds) == rest) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.7)
               for i, r in got.items())
    held = [d for d in documents[:360] if got[d[0]].held_out]
    assert sum((got[d[0]].score >= 0.5) == bool(d[column]) for d in held) > 0.95 * len(held)
    assert got[600].score == got[601].score


def test_languages_of_texts_not_learned_from(spark, tables, documents):
    got = {r.doc_id: r for r in jobs.document_languages(spark, tables).collect()}
    assert len(got) == len(documents) and all(r.held_out == (fold(i, 3) == 1) for i, r in got.items())
    assert all(got[d[0]].lang_pred == d[2] for d in documents[:360])
    assert {got[i].lang_pred for i in (600, 601, 602)} == {"und"} and all(0 <= r.score <= 1 for r in got.values())


def test_mix_takes_each_source_to_its_target(spark, tables, documents):
    got = {r.doc_id: r for r in jobs.source_mix(spark, tables).collect()}
    size = {d[0]: len((d[1] or "").split()) for d in documents}
    assert {i: r["size"] for i, r in got.items()} == size
    sizes, taken = Counter(), Counter()
    for d in documents:
        sizes[d[3]] += size[d[0]]
        taken[d[3]] += got[d[0]].taken
    targets = mixing.source_targets(sizes)
    assert taken == {s: round(t) for s, t in targets.items()}
    assert all(r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source]) and
               r.taken <= 3 * r["size"] for r in got.values())


def test_small_sources_meet_their_targets(spark):
    docs = spark.createDataFrame([(i, "word " * 20, "abc"[i % 3]) for i in range(30)], "doc_id long, text string, source string")
    placed, pieces = mixing.mix_sources(docs)
    taken = {r[0]: r[1] for r in pieces.groupBy("source_no").agg({"length": "sum"}).collect()}
    assert taken == {0: 100, 1: 200, 2: 300} and placed.count() == 30


def test_shards_drawn_in_groups_use_up_every_quota(spark, monkeypatch):
    monkeypatch.setattr(mixing, "DRAW_GROUPS", 4)
    quota = np.array([500, 0, 7, 93])
    rows = mixing._shard_draws(spark, quota, 10, 1).collect()
    shards, places = Counter(), defaultdict(list)
    for r in rows:
        shards[r.out_shard] += r.draws
        places[r.source_no] += range(r.first_draw, r.first_draw + r.draws)
    assert shards == {k: 10 for k in range(60)}
    assert all(sorted(places[s]) == list(range(n)) for s, n in enumerate(quota))


def test_pieces_of_sequences(spark, tables, documents):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, ends = defaultdict(list), Counter()
    for r in sorted(jobs.packed_sequences(spark, tables).collect(), key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
        pieces[r.doc_id].append(r)
    for d in documents:
        ids, at = np.array(tokenizer.encode(d[1] or "", add_special_tokens=False).ids + [2], "<u4"), 0
        for r in sorted(pieces[d[0]], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    assert max(ends.values()) <= 4096


def test_fingerprints_of_edited_texts(spark, tables, documents):
    got = {r.doc_id: r for r in jobs.document_fingerprints(spark, tables).collect()}
    ordered = sorted(documents, key=lambda d: d[0])

    def shingles(text, width=5):
        w = text.split()
        return {tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()

    errors = []
    for d, after in zip(ordered, ordered[1:] + ordered[:1]):
        text, other, r = d[1] or "", after[1] or "", got[d[0]]
        half = len(text) // 2
        edited = text[:len(text) - half] + other[:half]
        assert r.n_chars == len(text) and r.edited_sha256 == sha256(edited.encode()).hexdigest()
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        if own := shingles(text):
            errors += [(r.near_edited - len(own & shingles(edited)) / len(own), r.near_next - len(own & shingles(other)) / len(own))]
        if text == edited:
            assert r.fingerprint == r.edited_fingerprint
    prints = defaultdict(set)
    for d in documents:
        prints[d[1] or ""].add(got[d[0]].fingerprint)
    assert all(len(p) == 1 for p in prints.values())
    assert np.abs(np.mean(errors, axis=0)).max() < 0.04 and np.std(errors, axis=0).max() < 0.3  # few hashes of short texts


def test_shards_and_places_of_documents(spark, tables, documents):
    got = {r.doc_id: r for r in jobs.document_shards(spark, tables).collect()}
    slots = defaultdict(list)
    for d in documents:
        r, data = got[d[0]], (d[1] or "").encode()
        assert (r["size"], r.text_crc32, r.law) == (len(data) + 8, zlib.crc32(data), "key")
        assert 0 <= r.shard < 24 and r.grown_shard in (r.shard, 24)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_near_documents_and_vectors_keep_the_first_of_a_group(spark, tables, tmp_path):
    got = {r.doc_id: r for r in jobs.near_duplicate_documents(spark, tables).collect()}
    assert got[401].component_id == got[500].component_id == 1 and got[402].component_id == 2
    assert all(r.kept == (r.component_id == i) for i, r in got.items())
    assert [got[i].n_shingles for i in (600, 601, 602, 603)] == [0, 0, 0, 1]
    turned = [math.cos(0.2), math.sin(0.2), 0.0]  # a cosine of 0.98 with the first
    spark.createDataFrame([(5, [1.0, 0.0, 0.0], 1), (6, turned, 2), (7, [0.0, 0.0, 1.0], 1), (8, None, None)],
                          "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = sorted(jobs.near_duplicate_vectors(spark, str(tmp_path)).collect())
    assert [(r.vec_id, r.n_links, r.component_id, r.kept) for r in rows] == [
        (5, 1, 5, True), (6, 1, 5, False), (7, 0, 7, True), (8, 0, 8, True)]


def test_pipeline_packs_what_its_stages_keep(spark, tables, documents):
    packed = defaultdict(int)
    for r in corpus_pipeline.run(spark, tables).collect():
        packed[r.doc_id] += len(r.ids) // 4
    toxic = {d[0] for d in documents if d[4]}
    assert not set(packed) & (toxic | {401, 402, 500, 600, 601, 602})
    assert len(packed) > 200 and min(packed.values()) > 1
