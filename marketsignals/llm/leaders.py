"""The first few of many scored candidates per group, kept while the candidates come in batches."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUFFER = 1 << 17


class Leaders:
    """The ``k`` best candidates of each group: highest score first, ties by smaller id.

    ``least`` holds for each group the score that a further candidate needs;
    callers need not offer any below it."""

    def __init__(self, k: int, least: np.ndarray):
        self.k, self.least = k, least.astype(np.int64)
        self._held = [np.zeros((3, 0), np.int64)]
        self._size = 0

    def offer(self, groups: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        self._held.append(np.stack([groups, scores, ids]).astype(np.int64))
        self._size += len(groups)
        if self._size > BUFFER:
            self.best()

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Groups, scores and ids of the best candidates so far, in order."""
        found = np.concatenate(self._held, axis=1)
        groups, scores, ids = found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        rank = np.arange(len(groups)) - np.searchsorted(groups, groups)
        last = rank == self.k - 1
        self.least[groups[last]] = np.maximum(self.least[groups[last]], scores[last])
        self._held, self._size = [found[:, rank < self.k]], 0
        return tuple(self._held[0])


def first_ranked(found: DataFrame, group: list[str], score: str, tie: str, k: int) -> DataFrame:
    """The ``k`` best rows of each group over all tasks, with their ``rank`` from 1.

    Spark drops all but ``k`` rows of a group in each task before it shuffles them."""
    order = Window.partitionBy(*group).orderBy(F.desc(score), tie)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
