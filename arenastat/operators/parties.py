"""Groups of accounts that regularly play on one team.

A party is a set of accounts with enough teams in common that no further account shares all of
them.  Parties grow from smaller ones: an account is added, together with all others that were on
every team of the grown set.  A grown party counts only if the accounts that joined it sort after
the added one, so each party is reached on one way and no set needs comparing with another.  A
regular group of many accounts takes one step, not one for each of its subsets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenastat.operators.enrich import parse_participants
from arenastat.operators.matches import surplus_uploads
from arenastat.session import checkpoint_root

GROWTH = ["party", "added"]


def played_teams(replayinfo: DataFrame, players: DataFrame) -> DataFrame:
    """(members, won, lost) of each team of each real match; won and lost are 0 or 1."""
    people = parse_participants(players).join(surplus_uploads(replayinfo, players), "replayid", "left_anti")
    has = lambda result: F.count_if(F.col("gameresult") == result) > 0
    return people.groupBy("replayid", "team").agg(
        F.array_sort(F.collect_set("toonhandle")).alias("members"),  # one team's accounts
        has(1).cast("int").alias("won"),
        (has(2) & ~has(1)).cast("int").alias("lost"),
    ).drop("replayid", "team")


def _grown(parties: DataFrame, min_matches: int) -> DataFrame:
    """All parties with one more step, each with a row for every team that held it."""
    later = F.filter(F.array_except("members", "party"), lambda a: F.col("last").isNull() | (a > F.col("last")))
    tries = parties.select("party", "members", "won", "lost", F.explode(later).alias("added"))
    regular = tries.groupBy(*GROWTH).agg(F.count(F.lit(1)).alias("matches")).filter(F.col("matches") >= min_matches)
    tries = tries.join(regular, GROWTH)
    always = (
        tries.select(*GROWTH, "matches", F.explode("members").alias("member"))
        .groupBy(*GROWTH, "matches", "member").agg(F.count(F.lit(1)).alias("present"))
        .filter("present = matches")
        .groupBy(*GROWTH).agg(F.array_sort(F.collect_list("member")).alias("whole"))  # no more than one team's accounts
        .filter(F.forall(F.array_except("whole", "party"), lambda a: a >= F.col("added")))
    )
    return tries.join(always, GROWTH).select(F.col("whole").alias("party"), F.col("added").alias("last"), "members", "won", "lost")


def player_parties(replayinfo: DataFrame, players: DataFrame, min_matches: int = 3) -> DataFrame:
    """(accounts, size, matches, wins, losses) of every party with at least ``min_matches`` teams.

    Matches uploaded twice count once, and so do repeated rows.  Rows without an account or a
    readable document name nobody.  Teams without a result count in matches alone.
    """
    if min_matches < 2:
        raise ValueError("min_matches must be at least 2")
    checkpoint_root(players.sparkSession)
    start = played_teams(replayinfo, players).filter(F.size("members") > 1)
    parties = start.select(F.array().cast("array<string>").alias("party"), F.lit(None).cast("string").alias("last"), "members", "won", "lost")
    steps = []
    while not steps or not steps[-1].isEmpty():
        parties = _grown(parties, min_matches).checkpoint()
        steps.append(parties)
    return reduce(DataFrame.unionByName, steps).filter(F.size("party") > 1).groupBy(F.col("party").alias("accounts")).agg(
        F.size("accounts").alias("size"), F.count(F.lit(1)).alias("matches"), F.sum("won").alias("wins"), F.sum("lost").alias("losses")
    )
