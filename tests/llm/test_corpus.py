"""Corpus operators on small made-up tables, against plain versions of what they compute."""

import random
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from marketsignals.llm import language, mixing, near_text, near_vectors, packing, pages, quality, sharding, stages, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng, n, letters="abcdefgh"):
    """Made-up words."""
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


def brute_components(texts, width, percent):
    sets = {}
    for key, value in texts.items():
        w = (value or "").lower().split()
        sets[key] = {tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()
    low = {k: k for k in texts}
    links = [(a,
              b) for a in texts for b in texts if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and sets[b]]
    for _ in texts:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low, {k: len(s) for k, s in sets.items()}


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(4)
    texts, base = {0: None, 1: "", 2: "one", 3: "one", 4: "one two"}, words(rng, 60).split()
    for k in range(5, 60):  # a large group around one text, beyond the length of a list that is paired up
        copy = list(base)
        for _ in range(rng.choice((0, 1, 1, 2, 3))):
            copy[rng.randrange(60)] = words(rng, 1)
        texts[k] = " ".join(copy)
    for k in range(60, 80, 2):
        texts[k] = words(rng, 30)
        texts[k + 1] = texts[k] + " " + words(rng, rng.randint(0, 6))
    rows = near_text.near_duplicates(spark.createDataFrame([*texts.items()], "doc_id long, text string"), width=3,
                                     percent=85).collect()
    low, sizes = brute_components(texts, 3, 85)
    assert {r.doc_id: r.component_id for r in rows} == low
    assert {r.doc_id: r.n_shingles for r in rows} == sizes
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_forms_filled_in_from_the_same_options_are_linked(spark):
    rng = random.Random(12)
    fields = [(words(rng, 20), words(rng, 20)) for _ in range(16)]
    texts = {k: " ".join(rng.choice(options) for options in fields) for k in range(700)}  # all shingles are common
    rows = near_text.near_duplicates(spark.createDataFrame([*texts.items()], "doc_id long, text string"), width=3,
                                     percent=85).collect()
    low, _ = brute_components(texts, 3, 85)
    assert len(set(low.values())) < 690
    assert {r.doc_id: r.component_id for r in rows} == low


def test_near_copies_within_a_template_family_are_found(spark):
    rng = random.Random(8)
    template, texts = words(rng, 270).split(), {}
    for k in range(0, 400, 2):  # each is too far from all others but its own copy
        text = template + words(rng, 30).split()
        texts[k] = " ".join(text)
        text[rng.randrange(300)] = "changed"
        texts[k + 1] = " ".join(text)
    for k in range(400, 440):  # one more with many copies
        text[rng.randrange(300)] = words(rng, 1)
        texts[k] = " ".join(text)
        text = texts[399].split()
    rows = near_text.near_duplicates(spark.createDataFrame([*texts.items()], "doc_id long, text string"), width=3,
                                     percent=85).collect()
    assert {r.doc_id: r.component_id for r in rows} == brute_components(texts, 3, 85)[0]


def test_excerpts_of_one_text_are_linked_wherever_they_are_alike(spark):
    rng = random.Random(3)
    base = [f"w{i}" for i in range(100)]
    # Every word is in most excerpts, and an excerpt is like only the few that leave out nearly the same words.
    texts = {k: " ".join(w for w in base if w not in left_out) for k in range(600) for left_out in [set(rng.sample(base, 12))]}
    rows = near_text.near_duplicates(spark.createDataFrame([*texts.items()], "doc_id long, text string"), width=1,
                                     percent=86).collect()
    low, _ = brute_components(texts, 1, 86)
    assert 20 < len(set(low.values())) < 580
    assert {r.doc_id: r.component_id for r in rows} == low


def test_pairs_considered_grow_with_the_texts_of_a_large_group(spark, monkeypatch):
    rng = random.Random(6)
    base = [f"w{i}" for i in range(200)]
    rows = []
    for k in range(800):  # each is like about one in sixteen of the others, and all are connected
        text = list(base)
        for i in rng.sample(range(200), 9):
            text[i] = f"own{k}x{i}"
        rows.append((k, " ".join(text)))
    meet, considered = near_text._meet_apart, []

    def counted(*args):
        pairs = meet(*args)
        considered.append(pairs.count())
        return pairs

    monkeypatch.setattr(near_text, "_meet_apart", counted)
    found = near_text.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=1, percent=85)
    assert found.where("component_id = 0").count() == len(rows)
    assert 0 < sum(considered) < 60 * len(rows)


def test_pairs_at_the_limit_are_all_linked(spark):
    rows = []
    for k in range(0, 8000, 2):  # 80 shared words of 100
        text = [f"w{k}x{i}" for i in range(100)]
        rows += [(k, " ".join(text[:90])), (k + 1, " ".join(text[:80] + text[90:]))]
    found = near_text.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=1, percent=80)
    assert found.where("component_id != doc_id - doc_id % 2").count() == 0


def test_near_duplicates_of_nothing(spark):
    assert near_text.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    x = [rng.normal(size=16) for _ in range(60)]
    x += [x[0] + rng.normal(size=16) * 0.05 for _ in range(40)] + [x[1]] * 5 + [x[2] * 3]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(200, None), (201, [0.0] * 16), (202, [float("nan")] * 16),
                                                         (203, [None] * 16), (204, [1.0])]
    got = {r.vec_id: r for r in near_vectors.near_vectors(spark.createDataFrame(rows,
                                                                                "vec_id long, embedding array<double>"),
                                                                                references=32).collect()}
    unit = np.array(x) / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    assert [got[i].n_links for i in range(len(x))] == (linked.sum(axis=1) - 1).tolist()
    assert got[70].component_id == 0 and not got[70].kept and got[len(x) - 1].component_id == 2
    assert all(got[i].n_links == 0 and got[i].kept for i in range(200, 205))
    assert near_vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_codewords_are_far_apart():
    for n in (2, 4, 7, 12, 40):
        codes = language.codewords(n).astype(int)
        distance = (codes.shape[1] - codes @ codes.T) // 2
        assert (distance + 99 * np.eye(n) >= codes.shape[1] // 4).all() and distance.max() <= codes.shape[1]


def test_languages_are_told_apart(spark):
    rng = random.Random(1)
    letters = {"xx": "abcde", "yy": "klmno", "zz": "uvwäö"}  # made-up languages
    rows = [(i, words(rng, 1 + i % 30, letters[lang]), lang) for i, lang in enumerate(["xx", "yy", "zz"] * 60)]
    df = spark.createDataFrame(rows + [(900, None, "xx"), (901, "12 !?", "yy"), (902, words(rng, 9, "klmno"), None)],
                               "doc_id long, text string, lang string")
    got = {r.doc_id: r.found for r in df.select("doc_id",
                                                language.identify("text", language.fit(df.where("doc_id % 2 = 0")))
                                                .alias("found")).collect()}
    assert sum(got[i].lang == lang for i, _, lang in rows) > 175 and got[902].lang == "yy"
    assert [got[i].lang for i in (900, 901)] == ["und", "und"] and all(0 <= f.score <= 1 for f in got.values())
    nothing = language.fit(df.where("false"))
    assert {r[0] for r in df.select(language.identify("text", nothing)["lang"]).collect()} == {"und"}


def test_segments_match_all_ranges():
    rng = np.random.default_rng(0)
    for _ in range(50):
        places = np.flatnonzero(rng.random(30) < 0.4)
        scores = rng.integers(1, 6, len(places)).astype(float)
        found = toxicity.segments(scores, places, 1.0)
        every = np.full(30, -1.0)
        every[places] = scores
        best = max((every[a:b].sum() for a in range(30) for b in range(a + 1, 31)), default=0)
        assert max((s for _, _, s in found), default=0) == pytest.approx(max(best, 0))
        assert all(every[a:b + 1].sum() == pytest.approx(s) for a, b, s in found)
        assert all(b < c for (_, b, _), (c, _, _) in zip(found, found[1:]))


def test_toxic_texts_are_found_in_texts_not_learned_from(spark):
    rng = random.Random(2)
    rows = []
    for i in range(400):  # made-up insults among made-up words
        text = words(rng, 60).split()
        if i % 4 == 0:
            for _ in range(3):
                text[rng.randrange(60)] = "zork" + words(rng, 1)
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    df = spark.createDataFrame(rows + [(900, None, None), (901, "", 0)], "doc_id long, text string, toxic int")
    model = toxicity.fit(df, df.where("doc_id % 3 > 0"))
    got = {r.doc_id: r.found for r in df.select("doc_id", toxicity.score("text", model).alias("found")).collect()}
    assert all((got[i].score >= 0.7) == bool(t) for i, _, t in rows)
    assert got[900].score == got[901].score < 0.5 and got[901].passages == []
    assert toxicity.fit(df, df.where("false")).units.size == 0


def test_every_toxic_passage_is_found():
    hashes, _ = next(toxicity._units(pa.array(["zork zark zirk"])))  # made-up insults
    units = np.sort(hashes[:, 0])
    passage, calm = ["zork", "zark", "zirk"] * 2, ["calm"] * 500
    scattered = ["zork", *calm, "zark", *calm, "zirk", *calm]
    texts = pa.array([" ".join(t) for t in (passage + calm + passage, scattered + passage, scattered)])
    (_, twice), (n, late), (m, never) = toxicity._passages(texts, units, np.full(3, 4.0), 0.1)
    assert twice == [(0, 5, 24.0), (506, 511, 24.0)]
    assert late[-1] == (1503, 1508, 24.0) and toxicity.evidence(late, n) > 10 > toxicity.evidence(never, m) == 0


def test_quality_is_learned_and_calibrated(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(w + "###" * (i % 2) for w in words(rng, rng.randint(1, 40)).split()),
             1 - i % 2) for i in range(600)]
    df = spark.createDataFrame(rows + [(900, None, None), (901, "", 1)], "doc_id long, text string, quality int")
    model = quality.fit(df, df.where("doc_id % 3 > 0"))
    got = {r.doc_id: r.s for r in df.select("doc_id", quality.score("text", model).alias("s")).collect()}
    assert sum((got[i] >= 0.5) == bool(q) for i, _, q in rows) > 580 and got[900] == got[901]
    assert {r[0] for r in df.select(quality.score("text", quality.fit(df, df.where("false")))).collect()} == {0.5}


def test_targets_share_all_words_and_respect_the_limit():
    targets = mixing.source_targets({"a": 10, "b": 1000, None: 500, "ä": 90})
    assert sum(targets.values()) == pytest.approx(1600) and targets["a"] == 30 and targets["ä"] == 270
    assert targets["b"] / targets[None] == pytest.approx(2) and mixing.source_targets({}) == {}


def test_mix_takes_the_targets_and_repeats_itself(spark):
    rng = random.Random(5)
    rows = [(i, words(rng, rng.randint(0, 50)) if i % 9 else None,
             "hot" if i % 3 else rng.choice(["a", "b", None])) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    docs, pieces = mixing.mix_sources(df, block_words=8, shard_blocks=100)
    found = pieces.collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple,
                                                   mixing.mix_sources(df.repartition(2), block_words=8,
                                                                      shard_blocks=100)[1].collect()))
    size = {i: len((t or "").split()) for i, t, _ in rows}
    source, taken, used = {i: s for i, _, s in rows}, Counter(), defaultdict(Counter)
    for p in found:
        taken[source[p.doc_id]] += p.length
        used[p.doc_id].update(range(p.start, p.start + p.length))
    assert all(set(u) <= set(range(size[i])) and max(u.values()) <= 3 for i, u in used.items())
    for r in docs.select("source", "target").distinct().collect():
        assert taken[r.source] == pytest.approx(r.target, rel=0.03)
    assert mixing.mix_sources(df.where("false"))[1].count() == 0


def test_packer_cuts_every_token_into_one_place():
    rng = random.Random(6)
    packer, sizes = packing.Packer((4, 8, 16)), [rng.choice((1, 2, 3, 5, 9, 14, 16, 40)) for _ in range(200)]
    for k, n in enumerate(sizes):
        packer.add(k, n)
        if k % 20 == 0:
            packer.pack()
    packer.finish()
    sequences = packer.take()
    seen = Counter((doc, start + i) for _, pieces in sequences for doc, start, n in pieces for i in range(n))
    assert seen == Counter((k, i) for k, n in enumerate(sizes) for i in range(n))
    assert all(sum(p[2] for p in pieces) == size for size, pieces in sequences[:-1])
    groups = packing.step_groups(sequences, step_tokens=64)
    loads = Counter()
    for (_, pieces), g in zip(sequences, groups):
        loads[g] += sum(p[2] ** 2 for p in pieces)
    assert max(loads.values()) - min(loads.values()) <= 256


@pytest.fixture(scope="module")
def tokenizer_file():
    import os
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packed_sequences_give_back_all_ids(spark, tokenizer_file):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_file)
    texts = {1: "It's a test", 2: None, 3: "", 4: "x Ä \x01 <|endoftext|> \x01", 5: "word 12 " * 900}
    rows = packing.pack_documents(spark.createDataFrame([*texts.items()], "doc_id long, text string")
                                  .repartition(2), tokenizer_file).collect()
    for i, text in texts.items():
        ids = b"".join(r.ids for r in sorted(rows, key=lambda r: r.start) if r.doc_id == i)
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
    ends = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += len(r.ids) // 4


def test_a_new_shard_takes_rows_only_into_itself(spark):
    df = spark.range(4000).union(spark.createDataFrame([(None,)] * 2, "id long"))
    for n in (1, 5, 24):
        placed = sharding.place(sharding.place(df, "id", sharding.shard_tree(n)), "id", sharding.shard_tree(n + 1),
                                "grown").collect()
        assert all(r.shard == r.grown or r.grown == n for r in placed) and {r.shard for r in placed} == set(range(n))
    sizes = Counter(r.shard for r in placed)
    assert max(sizes.values()) < 2 * min(sizes.values())


def test_weights_move_rows_only_into_the_shard_that_grew(spark):
    tree = sharding.shard_tree(30)
    heavier = [{**leaf, "weight": 5.0} if leaf["shard"] == 13 else leaf for leaf in tree]
    rows = sharding.place(sharding.place(spark.range(3000), "id", tree), "id", heavier, "grown").collect()
    assert all(r.shard == r.grown or r.grown == 13 for r in rows) and sum(r.grown == 13 for r in rows) > 350
    slots = defaultdict(list)
    for r in sharding.number_rows(sharding.place(spark.range(500), "id", tree), "shard", ["id"]).collect():
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


PAGE = ("<html><head><title>T</title><script>var t='</p>';</script></head><body><nav class=x>Menu</nav><div class='ad box'>Buy</div>"
        "<article><h1>Head &amp; line</h1><p>One <b>two</b>\n three<br>four<p>Five<aside>no</aside><ul class=comments><li>Nice!</ul><!-- <p>x -->"
        "</article><form>Send</form><footer>&copy; all</footer></body>")


def test_article_text_without_its_surroundings():
    assert pages.main_text(pages.blocks(PAGE), []) == "Head & line\nOne two three four\nFive"
    assert pages.blocks("") == [] and pages.blocks("a < b") == [("a < b", False, False)]


@pytest.mark.parametrize("page", [
    "<div class='site-content right-sidebar'><article><p>Long text</article></div>",
    "<div class='post no-comments'><p>Long text</p></div>",
    "<div id=sidebar><div>Menu</div><article><p>Long text<div class=share-buttons>Post it</div></article>More</div>",
    "<form><main>Long text</main></form><p>Short</p>",
    "<div>Long text</div><div class=related><article>Teaser</article></div>",
    "<article>Long text</article><ol class=comment-list><li><article>A comment longer than it</article></ol>",
    "<p>Long text</p><div class=comments><article class=comment-body>A comment longer than it</article></div>"])
def test_names_of_a_wrapper_do_not_hide_the_article(page):
    assert pages.main_text(pages.blocks(page), []) == "Long text"


def test_pages_without_an_article_lose_lines_that_neighbours_share(spark):
    def page(text):
        return f"<div>Shop now</div><p>{text}</p><p>All rights reserved, made up</p>"
    rows = [(1, "http://h.example/a/1", page("First text with more words than the lines that are shared by all pages")),
            (2, "http://h.example/a/2?q=1", page("Second text, it also has more words than the lines that are shared")),
            (3, "http://other.example/a", page("Lonely")), (4, None, None),
            (5, "http://h.example/b", "<p>A copy of a longer text</p>"),
            (6, "http://h.example/b", "<p>A copy of a longer text</p>")]
    got = {r.page_id: r.text for r in pages.extract_text(spark.createDataFrame(rows,
                                                                               "page_id long, url string, html string")).collect()}
    assert got[1].startswith("First text") and "\n" not in got[1] and "\n" not in got[2]
    assert got[3].count("\n") == 2 and got[4] == "" and got[5] == got[6] == "A copy of a longer text"


def test_common_lines_keep_their_order():
    assert pages.common_lines(list("abcxd"), list("xabcd")) == {0, 1, 2, 4}
    assert pages.common_lines(["a"] * 1000, ["a"] * 999) == set(range(999)) and pages.common_lines([], ["a"]) == set()


def test_stages_keep_columns_and_clean_documents(spark, tmp_path):
    rng = random.Random(7)
    rows = [(i, words(rng, 80), "en", f"s{i % 3}", None) for i in range(90)]
    rows += [(100, None, "en", "s1", 0), (101, "...", None, None, 3), (102, rows[0][1], "en", "s1", 1),
             (102, rows[0][1], "en", "s1", 1)]
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "1 as stage_found", "2 as size")
    spark.createDataFrame([(i, 0) for i in range(50)],
                          "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for stage in (stages.keep_known_languages, stages.drop_toxic, stages.drop_near_duplicates, stages.mix_sources):
        kept = stage(spark, docs, str(tmp_path))
        if stage is not stages.keep_known_languages:
            assert kept.columns == docs.columns
        ids = {r.doc_id for r in kept.collect()}
        assert ids >= set(range(90)) or stage is stages.mix_sources and len(ids) > 60
        docs = kept
    assert not {100, 101, 102} & ids


def test_long_texts_are_summed_in_parts_like_short_ones():
    rng = np.random.default_rng(1)
    odds, grams = rng.normal(size=(50, 3)), rng.integers(0, 50, 400_000)
    firsts = np.array([0, 5, 5, 300_000, 400_000])
    want = [odds[grams[a:b]].sum(axis=0) for a, b in zip(firsts[:-1], firsts[1:])]
    np.testing.assert_allclose(language._sums(grams, firsts, odds), want, atol=1e-6)


def test_documents_without_any_language_label_stay_if_they_have_letters(spark):
    docs = spark.createDataFrame([(1, "some text", None, "s", 9), (2, "123", None, "s", 3), (3, None, None, "s", 0)], DOCS)
    assert [r.doc_id for r in stages.keep_known_languages(spark, docs, "").collect()] == [1]


def test_mixing_keeps_a_column_named_like_its_own(spark):
    docs = spark.createDataFrame([(k, "some words here " * 50, "en", "ab"[k % 2], 800, k) for k in range(20)], DOCS + ", position int")
    mixed = stages.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns and mixed.count() > 0


def test_segments_are_the_maximal_ones_and_found_in_linear_time():
    def plain(scores, first=0):
        """The best segment, shortest and leftmost, then the same on both sides of it."""
        sums = np.concatenate([[0], np.cumsum(scores)])
        best = max(((sums[j] - sums[i], -(j - i), -i) for i in range(len(scores)) for j in range(i + 1, len(sums))), default=(0,))
        if best[0] <= 0:
            return []
        i = -best[2]
        j = i - best[1]
        return plain(scores[:i], first) + [(first + i, first + j - 1, int(best[0]))] + plain(scores[j:], first + j)

    rng = random.Random(9)
    for _ in range(200):
        scores = [rng.randint(-6, 5) for _ in range(rng.randint(1, 40))]
        assert toxicity.segments(np.array(scores, float), np.arange(len(scores)), 1.0) == plain(scores)
    start = time.process_time()
    assert len(toxicity.segments(np.ones(200_000), np.arange(200_000) * 9, 1.0)) == 200_000
    assert time.process_time() - start < 10


def test_pages_with_broken_tags_are_read_in_linear_time_and_keep_their_text():
    start = time.process_time()
    pages.blocks("<a " * 100_000)
    pages.blocks("<p class=\"x" * 50_000)
    assert time.process_time() - start < 10
    page = "<main><a href=/x title=don't>Two isn't here</a><p title='a > b' data-x=\"<i>\">kept</p></main>"
    assert pages.main_text(pages.blocks(page), []) == "Two isn't here\nkept"


@pytest.mark.parametrize("mark", ["class=user-comments", 'class="comment-thread"', "class='site-footer'",
                                  'class="newsletter-signup wide"', "id=ad-top-1"])
def test_parts_named_as_something_else_are_not_main_text(mark):
    page = f"<main><p>The article.</p><div {mark}><p>Not part of it.</p></div><p>Its end.</p></main>"
    assert pages.main_text(pages.blocks(page), []) == "The article.\nIts end."
