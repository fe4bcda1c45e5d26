"""Pipeline stages: each takes (spark, docs, tables_dir) and returns the documents it keeps.

All but the last return the columns of ``docs``.  Working columns start with
``stage_``; a column of that name in the input is replaced.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketsignals.llm import language, mixing, near_text, packing, toxicity
from marketsignals.llm.text import slices, word_spans
from marketsignals.session import read_table

TOXIC_ABOVE = 0.7


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: no text, no letter, or two languages equally near.

    The languages are learned from the documents' own ``lang`` column.  If no
    document has one, nothing can be told apart, and all with a letter stay."""
    model = language.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return (docs.withColumn("stage_found", language.identify("text", model))
            .where((F.col("stage_found.lang") != language.UNDETERMINED) & ~F.col("stage_found.ambiguous"))
            .drop("stage_found"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are toxic with a probability of ``TOXIC_ABOVE`` or more.

    Learned from the rows of the ``labels`` table whose documents are in ``docs``."""
    model = toxicity.fit(docs, read_table(spark, tables_dir, "labels"))
    return (docs.withColumn("stage_score", toxicity.score("text", model)["score"])
            .where(F.col("stage_score") < TOXIC_ABOVE).drop("stage_score"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest doc_id.

    Of rows that share a doc_id one stays.  Rows without a doc_id can't be
    referred to by later stages and go."""
    dropped = near_text.near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return (docs.where("doc_id is not null").join(dropped.distinct(), "doc_id", "left_anti")
            .select(docs.columns).dropDuplicates(["doc_id"]))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or cut documents so that the sources have their target shares of all words.

    A document returns once for each pass over its source that takes any of
    it; a pass that takes only some of its blocks returns it in as many pieces
    as they leave, each with the words of adjoining blocks."""
    placed, pieces = mixing.mix_sources(docs)
    sources = placed.select("source_no", F.col("source").alias("stage_source")).distinct()
    runs = (pieces.join(F.broadcast(sources), "source_no")  # one row per source
            .withColumnsRenamed({"doc_id": "stage_id", "position": "stage_position"})
            .groupBy("stage_id", "stage_source", "stage_position", "round")
            .agg(F.array_sort(F.collect_list(F.struct("start", "length"))).alias("parts"))
            .groupBy("stage_id", "stage_source", "stage_position").agg(F.collect_list("parts").alias("stage_rounds")))
    taken = docs.join(runs, (F.col("doc_id") == F.col("stage_id")) & F.col("source").eqNullSafe(F.col("stage_source")))
    return (taken.withColumn("text", F.explode(_cut("text", "stage_rounds")))
            .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def _cut(text: str, rounds: str) -> Column:
    """The pieces of each text, given per round the (start, length) of the blocks taken, in words."""

    @F.arrow_udf("array<string>")
    def of(texts: pa.Array, taken: pa.Array) -> pa.Array:
        out: list[list[str]] = []
        wanted = taken.to_pylist()
        for first, data, offsets in slices(texts):
            starts, ends, firsts = word_spans(data, offsets)
            raw = data.tobytes()
            for k, (a, b) in enumerate(zip(firsts[:-1], firsts[1:])):
                found = []
                for part in wanted[first + k]:
                    spans: list[list[int]] = []
                    for p in part:
                        if spans and spans[-1][1] == p["start"]:
                            spans[-1][1] += p["length"]
                        else:
                            spans.append([p["start"], p["start"] + p["length"]])
                    for start, end in spans:
                        cut = slice(starts[a + start], ends[a + end - 1])
                        if start == 0 and end == b - a:  # the whole text, with its white space at both ends
                            cut = slice(offsets[k], offsets[k + 1])
                        found.append(raw[cut].decode())
                out.append(found)
        return pa.array(out, pa.list_(pa.string()))

    return of(text, rounds)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
