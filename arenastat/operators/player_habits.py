"""When accounts play: sittings of consecutive matches, and how many come back week by week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenastat.operators.enrich import (
    PARTICIPANT_FACTS_SQL,
    REPLAY_FACTS_SQL,
    parse_participants,
    parse_replays,
)


def _appearances(players: DataFrame, replayinfo: DataFrame) -> DataFrame:
    """Account, match start, game loops and result of each participant with a known start."""
    people = parse_participants(players).filter(F.col("toonhandle").isNotNull())
    starts = parse_replays(replayinfo).filter(F.col("match_date").isNotNull())
    return people.select("replayid", "toonhandle", "gameresult").join(
        starts.select("replayid", "match_date", "gameloops"), "replayid"
    )


def play_sessions(players: DataFrame, replayinfo: DataFrame, gap: int = 30) -> DataFrame:
    """Each account's matches grouped into sittings.

    A match starts a new session when it begins more than ``gap`` minutes after all earlier
    matches of the account ended.  Matches are told apart by their start, so one uploaded
    twice counts once.  The windows hold one account's matches, which playing time bounds.
    """
    end = F.col("match_date") + F.coalesce(F.max("gameloops"), F.lit(0)) * F.expr("INTERVAL '0.0625' SECOND")
    matches = _appearances(players, replayinfo).groupBy("toonhandle", "match_date").agg(
        end.alias("match_end"), F.coalesce(F.max(F.col("gameresult") == 1), F.lit(False)).alias("won")
    )
    order = Window.partitionBy("toonhandle").orderBy("match_date")
    last_end = F.max("match_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    joins = F.col("match_date") <= last_end + F.lit(gap) * F.expr("INTERVAL '1' MINUTE")
    opened = matches.withColumn("opens", F.when(joins, 0).otherwise(1))
    return (
        opened.withColumn("session", F.sum("opens").over(order))
        .groupBy("toonhandle", "session")
        .agg(
            F.min("match_date").alias("session_start"),
            F.max("match_end").alias("session_end"),
            F.count(F.lit(1)).alias("matches"),
            F.count_if("won").alias("wins"),
        )
        .drop("session")
    )


def weekly_player_retention(players: DataFrame, replayinfo: DataFrame) -> DataFrame:
    """Per week of first matches and later week: the share of its accounts that still play.

    Every week up to the last one with a match has a row, also if nobody of the cohort played.
    """
    weeks = _appearances(players, replayinfo).select("toonhandle", F.trunc("match_date", "week").alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("toonhandle"))
    active = (
        weeks.select("week", first.alias("cohort_week"))
        .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no"))
        .agg(F.count(F.lit(1)).alias("active"), F.max("week").alias("week"))
    )
    cohorts = active.groupBy("cohort_week").agg(
        F.map_from_entries(F.collect_list(F.struct("week_no", "active"))).alias("by_week"), F.max("week").alias("last")
    )
    # One row per cohort is left here, so the calendar bounds this window.
    last = F.max("last").over(Window.partitionBy(F.lit(1)))
    spread = cohorts.withColumn("weeks", (F.datediff(last, "cohort_week") / 7).cast("int")).select(
        "cohort_week", "by_week", F.explode(F.sequence(F.lit(0), "weeks")).alias("week_no")
    )
    size = F.col("by_week")[F.lit(0)]
    playing = F.coalesce(F.col("by_week")[F.col("week_no")], F.lit(0).cast("bigint"))
    return spread.select(
        "cohort_week", "week_no", size.alias("cohort_size"), playing.alias("active"), (playing / size).alias("retention")
    )


# Reference SQL (DuckDB) for both reports, with sessions parted by more than 30 minutes.
_APPEARANCES_SQL = "WITH " + REPLAY_FACTS_SQL + ", " + PARTICIPANT_FACTS_SQL + """,
appearances AS (
  SELECT p.toonhandle, p.gameresult, r.match_date, r.gameloops
  FROM participant_facts p JOIN replay_facts r USING (replayid)
  WHERE p.toonhandle IS NOT NULL AND r.match_date IS NOT NULL
)"""

PLAY_SESSIONS_SQL = _APPEARANCES_SQL + """,
matches AS (
  SELECT toonhandle, match_date, match_date + to_microseconds(62500 * coalesce(max(gameloops), 0)::BIGINT) AS match_end,
         coalesce(bool_or(gameresult = 1), false) AS won
  FROM appearances GROUP BY toonhandle, match_date
),
opened AS (
  SELECT *, CASE WHEN match_date <= INTERVAL 30 MINUTE + max(match_end) OVER (
      PARTITION BY toonhandle ORDER BY match_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS opens
  FROM matches
),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY toonhandle ORDER BY match_date) AS session FROM opened)
SELECT toonhandle, min(match_date) AS session_start, max(match_end) AS session_end, count(*) AS matches,
       count(*) FILTER (WHERE won) AS wins
FROM numbered GROUP BY toonhandle, session"""

WEEKLY_PLAYER_RETENTION_SQL = _APPEARANCES_SQL + """,
weeks AS (SELECT DISTINCT toonhandle, CAST(date_trunc('week', match_date) AS DATE) AS week FROM appearances),
cohorts AS (SELECT toonhandle, min(week) AS cohort_week FROM weeks GROUP BY toonhandle),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week),
later AS (SELECT DISTINCT s.*, w.week FROM sizes s, (
            SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week FROM weeks) w
          WHERE w.week >= s.cohort_week)
SELECT l.cohort_week, CAST((l.week - l.cohort_week) // 7 AS INTEGER) AS week_no, l.cohort_size,
       count(w.toonhandle) AS active, count(w.toonhandle)::DOUBLE / l.cohort_size AS retention
FROM later l LEFT JOIN (SELECT * FROM weeks JOIN cohorts USING (toonhandle)) w
  ON w.cohort_week = l.cohort_week AND w.week = l.week
GROUP BY l.cohort_week, l.week, l.cohort_size"""
