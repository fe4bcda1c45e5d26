"""Stable placement of rows on a weighted tree of regions, racks and shards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketsignals.llm.ordering import running_total

SHARDS_PER_RACK = 4
RACKS_PER_REGION = 3


def shard_tree(shards: int) -> list[dict]:
    """Shards 0 to ``shards`` - 1 of weight 1, filled rack by rack and region by region."""
    racks = [s // SHARDS_PER_RACK for s in range(shards)]
    return [{"shard": s, "rack": rack, "region": rack // RACKS_PER_REGION, "weight": 1.0}
            for s, rack in enumerate(racks)]


def place(df: DataFrame, key: str, tree: list[dict], name: str = "shard") -> DataFrame:
    """Add the shard of each row as column ``name``, decided by ``key`` and the tree alone.

    Each level is a race of weighted hash draws: the row goes to the region
    with the smallest draw, there to the rack and there to the shard with the
    smallest.  A shard draws -ln(u) / weight from a hash of key and shard; a
    rack or region takes the smallest draw below it, which is distributed as
    one draw with the summed weight.  So shares follow the weights on every
    level.  When a weight grows, rows move only into that shard, and when it
    shrinks only out of it; all other subtrees keep their rows.

    A null key is a key like any other.  Equal keys share a shard.  A column
    that already has the output's name is replaced.
    """
    uniform = "((xxhash64({key}, {shard}L) & 4503599627370495) + 0.5D) / 4503599627370496D"
    draws = {leaf["shard"]: F.expr(f"-ln({uniform.format(key=f'`{key}`', shard=leaf['shard'])}) / {leaf['weight']}D")
             for leaf in tree if leaf["weight"] > 0}

    def descend(leaves: list[dict], levels: list[str]):
        """(draw, shard) of the subtree over ``leaves``."""
        if not levels:
            shard = leaves[0]["shard"]
            return F.struct(draws[shard].alias("draw"), F.lit(shard).alias("shard"))
        below: dict[int, list[dict]] = {}
        for leaf in leaves:
            below.setdefault(leaf[levels[0]], []).append(leaf)
        found = [descend(b, levels[1:]) for b in below.values()]
        return F.array_min(F.array(*found))

    leaves = [leaf for leaf in tree if leaf["weight"] > 0]
    return df.withColumn(name, descend(leaves, ["region", "rack", "shard"])["shard"])


def number_rows(df: DataFrame, shard: str, order: list[str], name: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps, in an order that reruns repeat."""
    return running_total(df, shard, order, F.lit(1).cast("long"), name)
