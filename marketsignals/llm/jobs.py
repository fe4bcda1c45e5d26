"""One query per corpus operator, each over a whole table of a tables folder.

Every function takes (spark, tables_dir) and returns a DataFrame.  Labels are
learned from one part of the documents, told by a checksum of their ids; the
column ``held_out`` marks the others.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketsignals.llm import (fingerprints, hard_negatives, language, lexical, mixing, near_text, near_vectors,
                               packing, pages, quality, sharding, toxicity, warc)
from marketsignals.session import read_table, work_dir

SHARDS = 24
THRESHOLD = 0.7


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, and how sure it is."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.fit(docs.select("doc_id", "text", "lang").where(_fold(3) != 1))
    return (docs.select("doc_id", (_fold(3) == 1).alias("held_out"), language.identify("text", model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources with target weights takes."""
    docs, pieces = mixing.mix_sources(read_table(spark, tables_dir, "documents"))
    taken = pieces.groupBy("source_no", "position").agg(F.sum("length").alias("taken"))
    # Documents without words share a position with the next one, and take nothing.
    return (docs.withColumn("key", F.when(F.col("size") > 0, F.col("position")))
            .join(taken.withColumnRenamed("position", "key"), ["source_no", "key"], "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences of up to 4096 tokens, with a checksum of each piece's ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return (packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer)
            .select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                    F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "sequence_tokens",
                    "step_id"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is toxic, and its toxic passages."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = toxicity.fit(docs, labels.where(_fold(3) != 1))
    return (docs.select("doc_id", (_fold(3) == 1).alias("held_out"), toxicity.score("text", model).alias("found"))
            .select("doc_id", "held_out", "found.score",
                    (F.col("found.score") >= THRESHOLD).cast("int").alias("predicted"), "found.passages"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is of good quality."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = quality.fit(docs, labels.where(_fold(4) != 2))
    return (docs.select("doc_id", (_fold(4) == 2).alias("held_out"), quality.score("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of its text with the second half replaced, and how alike they are."""
    return fingerprints.fingerprint_edits(read_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their runs of three words."""
    return near_text.near_duplicates(read_table(spark, tables_dir, "documents"), width=3, percent=85)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of at least 0.95."""
    return near_vectors.near_vectors(read_table(spark, tables_dir, "embeddings"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract_text(read_table(spark, tables_dir, "pages"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and place in the shard of every document, and its shard if there were one more."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    placed = sharding.place(docs, "doc_id", sharding.shard_tree(SHARDS))
    return (sharding.place(sharding.number_rows(placed, "shard", ["doc_id", "text_crc32", "size"]),
                           "doc_id", sharding.shard_tree(SHARDS + 1), "grown_shard")
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return lexical.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives that hold each payload once, and list the records read back from them."""
    path = work_dir(spark, "archives")
    warc.write_archives(read_table(spark, tables_dir, "pages"), path)
    return warc.resolve_revisits(warc.read_archives(spark, path)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding and its five nearest of the same label.

    A seventh of the rows count under the next label, as if mislabelled."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(read_table(spark, tables_dir, "embeddings").withColumn("label", moved),
                               F.col("vec_id") % 100 == 0)
