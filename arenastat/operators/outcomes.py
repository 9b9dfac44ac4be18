"""Derived per-participant metrics: match outcome and match length.

Outcomes are read from participant documents and counted once per match even when the
same match was uploaded under several replay ids: they are de-duplicated on match and
identity facts, not on replay id.  Match length is the mean of game loops over the
participant's metric rows (16 loops per second), so replays carrying more metric rows
weigh more, as the day's player stats carry it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenastat.functions.rounding import seconds_from_loops

# Columns that identify one participant's appearance in a match, without replay id.
APPEARANCE = [
    "heroname",
    "mapname",
    "match_date",
    "gameversion",
    "gametype",
    "toonhandle",
    "name",
    "battletag",
]


def outcome_values(result: Column) -> Column:
    """array of (metric, value) for won / lost / undecided from a game result code."""
    won = F.when(result == 1, 1).otherwise(0).cast("bigint")
    lost = F.when(result == 2, 1).otherwise(0).cast("bigint")
    undecided = F.when(result.isNotNull() & ~result.isin(1, 2), 1).otherwise(0).cast("bigint")
    return F.array(
        F.struct(F.lit("match_won").alias("metric"), won.alias("value")),
        F.struct(F.lit("match_lost").alias("metric"), lost.alias("value")),
        F.struct(F.lit("match_undecided").alias("metric"), undecided.alias("value")),
    )


def _carry(base: DataFrame, cols: list[str]) -> list[str]:
    """Grouping columns plus ``process_date`` when the base carries upload days."""
    return (["process_date"] if "process_date" in base.columns else []) + cols


def outcome_metrics(base: DataFrame) -> DataFrame:
    """Won, lost and undecided rows per distinct appearance and result of enriched metric rows."""
    keys = _carry(base, APPEARANCE + ["gameresult"])
    return (
        base.select(*keys)
        .distinct()
        .select(*keys, F.inline(outcome_values(F.col("gameresult"))))
        .drop("gameresult")
    )


def match_duration(base: DataFrame) -> DataFrame:
    """Whole-second match length per distinct appearance, from the mean of its rows' game loops."""
    keys = _carry(base, APPEARANCE)
    return base.groupBy(*keys).agg(
        F.lit("match_duration").alias("metric"),
        seconds_from_loops(F.sum("gameloops"), F.count("gameloops")).alias("value"),
    )


def participant_outcomes(base: DataFrame) -> DataFrame:
    """Won/lost/undecided per (replay, team, hero, result) and duration per (replay, team, hero)."""
    who = _carry(base, ["replayid", "team", "heroname"])
    results = (
        base.select(*who, "gameresult")
        .distinct()
        .select(*who, F.inline(outcome_values(F.col("gameresult"))))
    )
    durations = base.groupBy(*who).agg(
        F.lit("match_duration").alias("metric"),
        seconds_from_loops(F.sum("gameloops"), F.count("gameloops")).alias("value"),
    )
    return results.unionByName(durations)


def _day_base_sql(ds: str) -> str:
    from arenastat.operators.enrich import PARTICIPANT_FACTS_SQL, REPLAY_FACTS_SQL
    from arenastat.operators.unpivot import metric_rows_sql

    day = f"updated_at BETWEEN TIMESTAMP '{ds} 00:00:00' AND TIMESTAMP '{ds} 23:59:59.999'"
    return "WITH " + metric_rows_sql(day) + ", " + REPLAY_FACTS_SQL + ", " + PARTICIPANT_FACTS_SQL + """,
base AS (
  SELECT m.replayid, m.team, m.heroname, m.metric, m.value, r.mapname, r.gametype, r.gameloops, r.gameversion,
         r.match_date, p.toonhandle, p.name, p.battletag, p.gameresult
  FROM metric_rows m JOIN replay_facts r USING (replayid) JOIN participant_facts p USING (replayid, team, heroname)
)"""


# Reference SQL (DuckDB) of the derived metrics of the default report day.
METRIC_ROWS_ENRICHED_SQL = _day_base_sql("2026-03-26") + "\nSELECT * FROM base"

OUTCOME_METRICS_SQL = _day_base_sql("2026-03-26") + """,
d AS (SELECT DISTINCT heroname, mapname, match_date, gameversion, gametype, toonhandle, name, battletag, gameresult FROM base)
SELECT heroname, mapname, match_date, gameversion, gametype, toonhandle, name, battletag, o.metric, o.value
FROM d, LATERAL (VALUES
    ('match_won', CASE WHEN gameresult = 1 THEN 1 ELSE 0 END),
    ('match_lost', CASE WHEN gameresult = 2 THEN 1 ELSE 0 END),
    ('match_undecided', CASE WHEN gameresult IS NOT NULL AND gameresult NOT IN (1, 2) THEN 1 ELSE 0 END)) o(metric, value)"""

MATCH_DURATION_SQL = _day_base_sql("2026-03-26") + """
SELECT heroname, mapname, match_date, gameversion, gametype, toonhandle, name, battletag, 'match_duration' AS metric,
       CASE WHEN count(gameloops) > 0 THEN
         ((200 * sum(gameloops)::HUGEINT + 16 * count(gameloops)) // (32 * count(gameloops)) + 50) // 100 END AS value
FROM base GROUP BY heroname, mapname, match_date, gameversion, gametype, toonhandle, name, battletag"""

PARTICIPANT_OUTCOMES_SQL = _day_base_sql("2026-03-26") + """,
d AS (SELECT DISTINCT replayid, team, heroname, gameresult FROM base)
SELECT replayid, team, heroname, o.metric, o.value
FROM d, LATERAL (VALUES
    ('match_won', CASE WHEN gameresult = 1 THEN 1 ELSE 0 END),
    ('match_lost', CASE WHEN gameresult = 2 THEN 1 ELSE 0 END),
    ('match_undecided', CASE WHEN gameresult IS NOT NULL AND gameresult NOT IN (1, 2) THEN 1 ELSE 0 END)) o(metric, value)
UNION ALL
SELECT replayid, team, heroname, 'match_duration',
       CASE WHEN count(gameloops) > 0 THEN
         ((200 * sum(gameloops)::HUGEINT + 16 * count(gameloops)) // (32 * count(gameloops)) + 50) // 100 END
FROM base GROUP BY replayid, team, heroname"""
