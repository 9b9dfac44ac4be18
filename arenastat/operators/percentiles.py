"""Exact standings in large groups, ranked without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenastat.schemas import DERIVED_METRICS


def count_lower(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Each distinct (group, order) with how many rows of its group come before it (lower) and
    how many the group has (accounts).

    Rows are dealt to tasks by sorted ranges, which split large groups; each range counts on from
    the sum of those before it.  Needs a checkpoint folder, which keeps the ranges fixed.
    """
    distinct = rows.groupBy(*group, *order).agg(F.count(F.lit(1)).alias("_n"))
    ranges = distinct.repartitionByRange(*group, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    sums = ranges.groupBy(*group, "_range").agg(F.sum("_n").alias("_sum"))
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        *group, "_range",
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"),
        F.sum("_sum").over(Window.partitionBy(*group)).alias("accounts"),
    )
    inside = Window.partitionBy(*group, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    counted = ranges.withColumn("_before", F.coalesce(F.sum("_n").over(inside), F.lit(0)))
    return counted.join(starts, [*group, "_range"]).select(*group, *order, (F.col("_start") + F.col("_before")).alias("lower"), "accounts")


def player_hero_percentiles(player_stats: DataFrame, min_games: int = 5) -> DataFrame:
    """Where each account's average stands on each hero and metric, among accounts with ``min_games``.

    Averages compare as exact fractions: by their whole part, then by their first 18 decimals,
    which tell any two apart whose accounts have fewer than a billion games.
    """
    totals = (
        player_stats.filter(~F.col("metric").isin(*DERIVED_METRICS))
        .groupBy("heroname", "metric", "toonhandle")
        .agg(F.sum("games").alias("games"), F.sum("value").alias("_value"))
        .filter(F.col("games") >= min_games)
        .selectExpr(
            "*", "_value DIV games AS _whole",
            "(CAST(_value % games AS DECIMAL(10, 0)) * 1000000000000000000) DIV games AS _decimals",
        )
    )
    group, order = ["heroname", "metric"], ["_whole", "_decimals"]
    share = F.when(F.col("accounts") > 1, F.col("lower") / (F.col("accounts") - 1)).otherwise(0.0)
    return totals.join(count_lower(totals, group, order), [*group, *order]).select(
        *group, "toonhandle", "games", (F.col("_value") / F.col("games")).alias("average"), "accounts", share.alias("percentile")
    )
