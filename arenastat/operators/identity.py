"""Identity clusters: accounts, tags and person ids that belong together.

Nodes are account handles, display tags and person ids; participant rows and identity
map rows link them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenastat.operators.components import connected_components
from arenastat.operators.enrich import parse_participants

# Node ids carry their kind, so a tag never equals a handle of the same text.  Handles
# sort first, so the smallest node of a component with a handle is its smallest handle.
_HANDLE, _TAG, _PERSON = "h:", "t:", "u:"


def identity_links(players: DataFrame, lookup: DataFrame) -> DataFrame:
    """Distinct links (a, b) from each account to its tags and persons.

    An account without a tag is linked to itself, so that it still forms a cluster.
    """
    handle = F.concat(F.lit(_HANDLE), "toonhandle").alias("a")
    tag = F.concat(F.lit(_TAG), "battletag").alias("b")
    person = F.concat(F.lit(_PERSON), F.col("player_id").cast("string")).alias("b")
    parts = parse_participants(players).select("toonhandle", "battletag")
    known = lookup.select("toonhandle", "battletag", "player_id")
    pairs = parts.unionByName(known.select("toonhandle", "battletag")).distinct()
    return (
        pairs.select(handle, F.coalesce(tag, handle).alias("b"))
        .unionByName(known.select(handle, person))
        .filter("a IS NOT NULL AND b IS NOT NULL")
        .distinct()
    )


def identity_clusters(players: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per distinct account handle: its cluster id, cluster size and person-id count."""
    labels = connected_components(identity_links(players, lookup), "a", "b")
    sizes = labels.groupBy("component").agg(
        F.count_if(F.col("node").startswith(_HANDLE)).alias("cluster_size"),
        F.count_if(F.col("node").startswith(_PERSON)).alias("n_player_ids"),
    )
    return (
        labels.filter(F.col("node").startswith(_HANDLE))
        .join(sizes, "component")
        .select(
            F.expr(f"substring(node, {len(_HANDLE) + 1})").alias("toonhandle"),
            F.expr(f"substring(component, {len(_HANDLE) + 1})").alias("cluster_id"),
            "cluster_size",
            "n_player_ids",
        )
    )
