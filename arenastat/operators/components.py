"""Connected components of a graph given as a table of links.

Every round points nodes at the smallest neighbour they know of, first from the larger
side of each link and then from the smaller one.  Chains shorten by a factor each round,
so the number of rounds grows with the logarithm of the longest chain and there is no
round limit.  Links are checkpointed each round: lineage stays short and a lost executor
repeats one round.  Two numbers a round reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenastat.session import checkpoint_root


def _with_least(links: DataFrame) -> DataFrame:
    """Links (u, v) with ``low``, the smallest of u and its neighbours."""
    least = links.groupBy("u").agg(F.min("v").alias("low"))
    return links.join(least.select("u", F.least("u", "low").alias("low")), "u")


def _round(links: DataFrame) -> DataFrame:
    """One pass over links (u, v) with u > v; the result has the same components."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    up = _with_least(both).filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
    down = _with_least(up)
    return (
        down.select("u", F.col("low").alias("v"))
        .unionByName(down.filter("v > low").select(F.col("v").alias("u"), F.col("low").alias("v")))
        .distinct()
    )


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node of a link; component is its smallest node.

    Links with a null end are ignored; a link of a node to itself gives a component of
    one.  Repeated and reversed links change nothing.  An empty table gives no rows.
    """
    checkpoint_root(links.sparkSession)
    given = links.select(F.col(left).alias("a"), F.col(right).alias("b")).dropna().distinct().checkpoint()
    current = given.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    seen = None
    while True:
        current = current.checkpoint()
        state = tuple(current.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
        if state == seen:
            break
        seen = state
        current = _round(current)
    nodes = given.select(F.col("a").alias("node")).unionByName(given.select(F.col("b").alias("node"))).distinct()
    return nodes.join(current.select(F.col("u").alias("node"), "v"), "node", "left").select(
        "node", F.coalesce("v", "node").alias("component")
    )
