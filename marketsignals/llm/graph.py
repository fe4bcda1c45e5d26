"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketsignals.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` has two columns of ids; direction, repeats and self-links do not
    matter, and rows with a null are ignored.  Returns (node, component_id),
    one row per node that has a link to another node.

    Each round hooks every node's larger neighbours to its smallest one, then
    its smaller neighbours likewise.  Rounds grow with the logarithm of the
    longest chain.  A node's neighbours are only ever reduced to their minimum,
    so no task gathers the neighbours of a hub, and each round is checkpointed,
    so a lost executor costs one round.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    edges = materialize(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                        .where("u > v").distinct())
    state = None
    while True:
        new_state = edges.agg(F.count("*"), F.sum(F.hash("u", "v"))).first()
        if new_state == state:
            return edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component_id")).union(
                edges.select("v", "v").distinct())
        state = new_state
        edges = materialize(_hook_smaller(_hook_larger(edges)))


def _hook_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("low"))
    return (edges.select("u", F.col("v").alias("node"))
            .join(lowest.withColumnRenamed("u", "node"), "node", "left")
            .select("u", F.coalesce("low", "node").alias("v")).distinct())


def _hook_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("low"))
    return (edges.join(lowest, "u")
            .select(F.explode(F.array(F.struct(F.col("u"), F.col("low").alias("v")),
                                      F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("e"))
            .select("e.*").where("u > v").distinct())
