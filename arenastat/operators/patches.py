"""What game updates changed: heroes whose popularity or win rate moved beyond chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arenastat.operators.enrich import parse_participants, parse_replays
from arenastat.operators.matches import surplus_uploads

_TERMS = 60  # of the series and the continued fraction below


def _two_sided(z: Column) -> Column:
    """Two-sided p-value of a normal statistic.

    Near zero from the power series of the distribution, further out from the continued fraction
    of its tail; both are exact to about twelve digits.
    """
    x = F.abs(z)
    density = F.exp(-x * x / 2) * 0.3989422804014327
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(_TERMS)),
        F.struct(x.alias("term"), x.alias("sum")),
        lambda s, i: F.struct((s["term"] * x * x / (2 * i + 1)).alias("term"), (s["sum"] + s["term"] * x * x / (2 * i + 1)).alias("sum")),
    )["sum"]
    fraction = F.aggregate(F.sequence(F.lit(_TERMS), F.lit(1), F.lit(-1)), x, lambda s, i: x + i / s)
    return F.when(x < 3, 1 - 2 * density * series).otherwise(2 * density / fraction)


def hero_patch_shifts(replayinfo: DataFrame, players: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Per version but the first, hero and measure: hits and trials beside those of the version before.

    Measure 'pick' counts teams with the hero among all teams, 'win' won among decided appearances.
    z compares the two shares; moved marks changes that stand out among all of the version's,
    with at most a share ``alpha`` of them expected to be chance (Benjamini and Hochberg).
    """
    versions = parse_replays(replayinfo).groupBy("replayid").agg(F.max("gameversion").alias("gameversion")).dropna()
    versions = versions.join(surplus_uploads(replayinfo, players), "replayid", "left_anti")
    result = F.when(F.count_if(F.col("gameresult") == 1) > 0, 1).when(F.count_if(F.col("gameresult") == 2) > 0, 0)
    seen = (
        parse_participants(players).join(versions, "replayid")
        .groupBy("gameversion", "replayid", "team", F.lower("heroname").alias("heroname")).agg(result.alias("won"))
    )
    heroes = seen.groupBy("gameversion", "heroname").agg(
        F.count(F.lit(1)).alias("picks"), F.count("won").alias("decided"), F.coalesce(F.sum("won"), F.lit(0)).cast("bigint").alias("wins")
    )
    # One row per version from here on; the game's updates bound these windows.
    teams = seen.select("gameversion", "replayid", "team").distinct().groupBy("gameversion").agg(F.count(F.lit(1)).alias("teams"))
    order = Window.orderBy("gameversion")
    steps = teams.select("gameversion", "teams", F.lag("gameversion").over(order).alias("previous"), F.lag("teams").over(order).alias("prev_teams")).filter("previous IS NOT NULL")
    either = steps.join(heroes.select("gameversion", "heroname"), "gameversion").select("gameversion", "heroname").unionByName(
        steps.join(heroes.select(F.col("gameversion").alias("previous"), "heroname"), "previous").select("gameversion", "heroname")
    ).distinct()
    figures = ("picks", "decided", "wins")
    before = heroes.select(F.col("gameversion").alias("previous"), "heroname", *(F.col(c).alias(f"prev_{c}") for c in figures))
    both = (
        either.join(steps, "gameversion").join(heroes, ["gameversion", "heroname"], "left").join(before, ["previous", "heroname"], "left")
        .fillna(0, [*figures, *(f"prev_{c}" for c in figures)])
    )
    measures = F.inline(F.array(
        F.struct(F.lit("pick").alias("measure"), F.col("picks").alias("hits"), F.col("teams").alias("trials"), F.col("prev_picks").alias("prev_hits"), F.col("prev_teams").alias("prev_trials")),
        F.struct(F.lit("win").alias("measure"), F.col("wins").alias("hits"), F.col("decided").alias("trials"), F.col("prev_wins").alias("prev_hits"), F.col("prev_decided").alias("prev_trials")),
    ))
    rows = both.select("gameversion", "heroname", measures)
    share, prev_share = F.col("hits") / F.col("trials"), F.col("prev_hits") / F.col("prev_trials")
    pooled = (F.col("hits") + F.col("prev_hits")) / (F.col("trials") + F.col("prev_trials"))
    spread = F.sqrt(pooled * (1 - pooled) * (1 / F.col("trials") + 1 / F.col("prev_trials")))
    equal = F.col("hits") * F.col("prev_trials") == F.col("prev_hits") * F.col("trials")
    known = (F.col("trials") > 0) & (F.col("prev_trials") > 0)
    rows = rows.withColumn("z", F.when(known, F.when(equal, 0.0).otherwise((share - prev_share) / spread)))
    ranked = rows.withColumn("p", _two_sided(F.col("z")))
    # Two rows for each hero of a version, so the hero list bounds these windows.
    version = Window.partitionBy("gameversion")
    rank = F.count("p").over(version.orderBy("p").rangeBetween(Window.unboundedPreceding, 0))
    ranked = ranked.withColumn("passes", F.col("p") <= alpha * rank / F.count("p").over(version))
    limit = F.max(F.when(F.col("passes"), F.col("p"))).over(version)
    return ranked.select(
        "gameversion", "heroname", "measure", "hits", "trials", "prev_hits", "prev_trials", "z", F.coalesce(F.col("p") <= limit, F.lit(False)).alias("moved")
    )
