"""Labelled texts for fitting a classifier, in bounded number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_FIT_ROWS = 100_000


def bounded_sample(labelled: DataFrame, key: str, rows: int = MAX_FIT_ROWS) -> DataFrame:
    """About ``rows`` labelled rows at most, chosen by a hash of ``key``, so reruns choose the same.

    A smaller table is kept whole."""
    n = labelled.select(key).count()
    if n <= rows:
        return labelled
    return labelled.where(F.pmod(F.xxhash64(F.lit("fit"), key), F.lit(1 << 30)) < int(rows / n * (1 << 30)))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int = MAX_FIT_ROWS,
                   once: bool = False) -> DataFrame:
    """Texts of ``docs`` (doc_id, text) with their ``label`` from ``labels``: doc_id, text and label.

    Rows of ``labels`` without a label, and those beyond ``rows`` (see
    ``bounded_sample``), are left out.  With ``once``, equal texts count once,
    by their smallest doc_id.  The labels are few by construction and are
    broadcast, so the texts are not shuffled."""
    few = bounded_sample(labels.where(F.col(label).isNotNull()).select("doc_id", label), "doc_id", rows)
    texts = docs.select("doc_id", "text")
    if once:
        first = F.min_by(F.struct("doc_id", label), "doc_id")
        few = (texts.join(F.broadcast(few), "doc_id").groupBy(F.xxhash64("text"), F.length("text"))
               .agg(first.alias("first")).select("first.*"))
    return texts.join(F.broadcast(few), "doc_id")
