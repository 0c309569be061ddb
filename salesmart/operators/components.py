"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.staging import Staged


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for all nodes but those smallest ones.

    ``edges`` has two columns of comparable values without nulls; direction,
    repeated edges and loops don't matter. Every round moves each node's
    edges to its smallest neighbour, first from the larger ones and then from
    the smaller ones, until nothing changes. A node's smallest neighbour is
    found by a partial aggregation and joined back, so that a node with very
    many edges never meets them all in one task.
    """
    a, b = edges.columns[:2]
    stage = Staged(edges.sparkSession, "components")
    now = stage.write(
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct()
    )
    state = _state(now)
    while state[0]:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        now = stage.write(small.where("u <> v").distinct())
        stage.drop(stage.count - 1)
        before, state = state, _state(now)
        if state == before:
            break
    return now.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _state(edges: DataFrame) -> tuple:
    """Tells whether a round changed anything: a count and an order-free sum of hashes."""
    return tuple(
        edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
    )


#: Parts into which the rows of one key are dealt before they are linked.
LINK_PARTS = 256


def links_by_key(rows: DataFrame, node: str, key: str) -> DataFrame:
    """Edges that connect all nodes with the same ``key``; nulls connect nothing.

    Nodes link to the smallest one in their part of the key's rows, and these
    link to the smallest one of the key. A very common key is therefore spread
    over many tasks, and n nodes need less than 2 n edges.
    """
    part = F.pmod(F.xxhash64(node), F.lit(LINK_PARTS)).alias("part")
    keyed = rows.where(F.col(key).isNotNull()).select(F.col(node).alias("u"), F.col(key).alias("key"), part)
    near = keyed.groupBy("key", "part").agg(F.min("u").alias("v"))
    far = near.groupBy("key").agg(F.min("v").alias("w"), F.count(F.lit(1)).alias("parts")).where("parts > 1")
    edges = keyed.join(near, ["key", "part"]).select("u", "v")
    return edges.unionByName(near.join(far, "key").select(F.col("v").alias("u"), F.col("w").alias("v"))).where("u <> v")
