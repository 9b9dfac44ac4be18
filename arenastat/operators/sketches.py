"""Approximate distinct counts and quantiles with mergeable sketches.

Distinct accounts use Apache DataSketches HLL sketches (``hll_sketch_agg``): each task
builds a small fixed-size sketch and only sketches are shuffled, so a hero holding a
third of all rows costs no more shuffle than any other.  Small counts stay exact,
since the sketch keeps individual hashes until it fills.  Quantiles use Spark's
``percentile_approx`` (a mergeable quantile summary) with a rank error of 1/10000.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenastat.operators.enrich import first_parse, parse_participants, parse_replays

HLL_LG_K = 14
QUANTILE_ACCURACY = 10000


def distinct_players_per_hero_approx(players: DataFrame, replayinfo: DataFrame) -> DataFrame:
    """Estimated distinct accounts per lower-cased hero and month of match time."""
    months = (
        parse_replays(replayinfo)
        .filter(F.col("match_date").isNotNull())
        .select("replayid", F.trunc("match_date", "month").alias("month"))
        .distinct()
    )
    rows = (
        parse_participants(players)
        .filter(F.col("toonhandle").isNotNull())
        .select("replayid", F.lower("heroname").alias("heroname"), "toonhandle")
        .join(months, "replayid")
    )
    return rows.groupBy("heroname", "month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("toonhandle", HLL_LG_K)).alias("accounts")
    )


def match_duration_quantiles_approx(replayinfo: DataFrame) -> DataFrame:
    """Approximate p50/p90/p99 match length in seconds per map and game type."""
    matches = first_parse(parse_replays(replayinfo)).filter(
        F.col("gameloops").isNotNull() & F.col("mapname").isNotNull() & F.col("gametype").isNotNull()
    )
    seconds = (F.col("gameloops") / F.lit(16.0)).cast("double")
    q = F.percentile_approx(seconds, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        matches.groupBy("mapname", "gametype")
        .agg(F.count(F.lit(1)).alias("n_matches"), q.alias("_q"))
        .select(
            "mapname",
            "gametype",
            "n_matches",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def metric_quantiles_by_hero(metric_rows: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of each metric per hero over long metric rows."""
    q = F.percentile_approx("value", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        metric_rows.groupBy("heroname", "metric")
        .agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
        .select(
            "heroname",
            "metric",
            "n_values",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
        )
    )
