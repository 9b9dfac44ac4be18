"""Skill ratings of accounts, allowing for the strength of teammates and opponents.

Every account has a strength; a team's strength is the sum over its accounts, and the odds of a
win follow the difference between the teams.  The strengths that explain all results best, held
near zero by half the sum of their squares, are the only maximum of a concave function.

It is found by conjugate gradients.  Accounts keep their strength, matches the difference between
their teams, and both move along one direction at a time, so a step needs one shuffle by match
and one by account.  These hold numbers only: who played where is kept in place, once dealt by
match and once by account.  Sums alone reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenastat.operators.enrich import parse_participants
from arenastat.operators.matches import surplus_uploads
from arenastat.session import checkpoint_root

# A step is searched among multiples of one that can't overshoot.
_MULTIPLES = (0.0, 1.0, 1.1, 1.25, 1.5, 2.0, 3.0, 5.0, 10.0, 30.0, 100.0, 1000.0)


def decided_matches(replayinfo: DataFrame, players: DataFrame) -> DataFrame:
    """(replayid, toonhandle, side) of matches between a winning (1) and a losing (-1) team.

    Matches uploaded twice count once.  side is 0 for an account on both teams.
    """
    people = parse_participants(players).join(surplus_uploads(replayinfo, players), "replayid", "left_anti")
    result = F.when(F.count_if(F.col("gameresult") == 1) > 0, 1).when(F.count_if(F.col("gameresult") == 2) > 0, -1)
    teams = people.groupBy("replayid", "team").agg(result.alias("side"))
    decided = teams.groupBy("replayid").agg(F.count(F.lit(1)).alias("teams"), F.min("side").alias("low"), F.max("side").alias("high"))
    decided = decided.filter("teams = 2 AND low = -1 AND high = 1").select("replayid")
    members = people.filter("toonhandle IS NOT NULL").select("replayid", "team", "toonhandle").distinct()
    return members.join(teams.join(decided, "replayid"), ["replayid", "team"]).groupBy("replayid", "toonhandle").agg(
        F.sum("side").alias("side"), F.max("side").alias("best")
    )


def numbered(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``decided_matches`` with numbers for accounts and matches, which take less room than their ids.

    Returns (account, toonhandle, matches, wins, slope, scale), with the slope and curvature where every
    match is a toss-up, and (match, members), the members as an array of (toonhandle, side).  Accounts
    on both teams are left out of the members.
    """
    one_side = F.col("side") != 0
    accounts = rows.groupBy("toonhandle").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("best") == 1).alias("wins"),
        (F.sum("side") / 2).alias("slope"),
        (1 + F.count_if(one_side) / 4).alias("scale"),
    )
    teams = rows.filter(one_side).groupBy("replayid").agg(F.collect_list(F.struct("toonhandle", "side")).alias("members"))
    # Numbers hold only once they are written.
    return (
        accounts.select(F.monotonically_increasing_id().alias("account"), "*").checkpoint(),
        teams.select(F.monotonically_increasing_id().alias("match"), "members").checkpoint(),
    )


def _next_step(matches: DataFrame, along: float, squares: float, slope: float) -> float:
    """How far to go along the direction: where the function stops rising."""
    curvature = matches.agg(F.sum(F.col("move") * F.col("move"))).first()[0] or 0.0
    safe = slope / (curvature / 4 + squares)
    rise = lambda step: F.sum(F.col("move") / (1 + F.exp(F.col("lead") + step * F.col("move"))))
    low, high = 0.0, math.inf
    tried = [safe * m for m in _MULTIPLES]
    for _ in range(3):
        sums = matches.agg(*(rise(step) for step in tried)).first()
        slopes = [(s or 0.0) - along - step * squares for s, step in zip(sums, tried)]
        last = max(i for i, s in enumerate(slopes) if s >= 0 or i == 0)
        low = tried[last]
        if last + 1 == len(tried):
            return low
        high = tried[last + 1]
        middle = low + (high - low) * slopes[last] / (slopes[last] - slopes[last + 1])
        if high - low < 1e-3 * high:
            return middle
        width = (high - low) / 50
        tried = sorted({low, high, *(min(max(middle + i * width, low), high) for i in (-4, -1, 0, 1, 4))})
    return middle


def player_ratings(replayinfo: DataFrame, players: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """(toonhandle, rating, matches, wins) of every account in a decided match.

    rating is 1500 for strength 0, and 400 more for ten times the odds.  The search ends when no
    account's slope exceeds ``tolerance``.  An account on both teams of a match counts it as won.
    """
    spark = players.sparkSession
    checkpoint_root(spark)
    names, teams = numbered(decided_matches(replayinfo, players).checkpoint())
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sides = teams.select("match", F.inline("members")).join(names.select("toonhandle", "account"), "toonhandle").drop("toonhandle")
    by_account = sides.repartition(parts, "account").persist()
    by_match = by_account.repartition(parts, "match").persist()
    accounts = names.filter("scale > 1").select(
        "account", F.lit(0.0).alias("strength"), "slope", "scale", (F.col("slope") / F.col("scale")).alias("way")
    )
    leads = teams.select("match", F.lit(0.0).alias("lead"))
    while True:
        fit = F.col("slope") * F.col("slope") / F.col("scale")
        steepest, along, squares, slope, quality = accounts.agg(
            F.max(F.abs("slope")), F.sum(F.col("strength") * F.col("way")), F.sum(F.col("way") * F.col("way")), F.sum(F.col("slope") * F.col("way")), F.sum(fit)
        ).first()
        if not steepest or steepest <= tolerance:
            break
        moves = by_account.join(accounts.select("account", "way"), "account").groupBy("match").agg(F.sum(F.col("side") * F.col("way")).alias("move"))
        matches = leads.join(moves, "match").checkpoint()
        step = _next_step(matches, along, squares, slope)
        leads = matches.select("match", (F.col("lead") + step * F.col("move")).alias("lead"))
        pulls = by_match.join(leads, "match").groupBy("account").agg(F.sum(F.col("side") / (1 + F.exp("lead"))).alias("pull"))
        strength = F.col("strength") + step * F.col("way")
        moved = accounts.join(pulls, "account").select(
            "account", strength.alias("strength"), (F.col("pull") - strength).alias("slope"), F.col("slope").alias("before"), "scale", "way"
        ).checkpoint()
        change = moved.agg(F.sum(F.col("slope") * (F.col("slope") - F.col("before")) / F.col("scale")), F.sum(F.col("slope") * F.col("way"))).first()
        keep = max(change[0] / quality, 0.0)
        uphill = moved.agg(F.sum(fit)).first()[0] + keep * change[1] > 0
        way = F.col("slope") / F.col("scale") + (keep if uphill else 0.0) * F.col("way")
        accounts = moved.select("account", "strength", "slope", "scale", way.alias("way"))
    by_match.unpersist()
    by_account.unpersist()
    rating = 1500 + 400 / math.log(10) * F.coalesce("strength", F.lit(0.0))
    return names.join(accounts.select("account", "strength"), "account", "left").select("toonhandle", rating.alias("rating"), "matches", "wins")
