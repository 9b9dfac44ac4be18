"""Which raw rows an upload day's player stats were made from.

A day's batch depends on its stat uploads and, through their replay ids, on match, participant
and identity-map rows that may arrive, change or go at any later time.  ``day_inputs`` condenses
all of them into three sums per upload day and replay.  Kept beside each loaded day, they tell
later which days rest on rows that have changed since.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenastat.operators.enrich import PARTICIPANT_KEY, parse_participants
from arenastat.operators.unpivot import upload_slice
from arenastat.sources.raw import RawTables

INPUT_SUMS = ["stat_rows", "match_rows", "participant_rows"]


def _sum_of_rows(*columns: str) -> Column:
    """A sum that changes with any row added, removed or altered, in whatever order rows come."""
    return F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))


def day_inputs(raw: RawTables, start=None, end=None) -> DataFrame:
    """(process_date, replayid) of the stat uploads of days start..end, with INPUT_SUMS.

    match_rows and participant_rows are null where a replay has no such rows yet.  A participant
    counts together with the persons that the identity map gives its account.
    """
    stats = upload_slice(raw.generalstats, start, end).groupBy("process_date", "replayid").agg(
        _sum_of_rows("team", "heroname", "updated_at", "doc").alias("stat_rows")
    )
    replays = stats.select("replayid").distinct()
    matches = raw.replayinfo.join(replays, "replayid", "left_semi").groupBy("replayid").agg(
        _sum_of_rows("updated_at", "doc").alias("match_rows")
    )
    persons = raw.lookup.groupBy("battletag", "toonhandle").agg(_sum_of_rows("player_id").alias("persons"))
    people = parse_participants(raw.players.join(replays, "replayid", "left_semi")).join(persons, ["battletag", "toonhandle"], "left")
    people = people.groupBy("replayid").agg(
        _sum_of_rows(*PARTICIPANT_KEY[1:], "toonhandle", "battletag", "name", "gameresult", "persons").alias("participant_rows")
    )
    return stats.join(matches, "replayid", "left").join(people, "replayid", "left").select("process_date", "replayid", *INPUT_SUMS)


def changed_days(before: DataFrame, now: DataFrame) -> DataFrame:
    """Upload days (process_date) on which ``day_inputs`` differ between two points in time."""
    key = ["process_date", "replayid"]
    tagged = before.select(*key, *INPUT_SUMS, F.lit(0).alias("at")).unionByName(now.select(*key, *INPUT_SUMS, F.lit(1).alias("at")))
    states = tagged.groupBy(*key, *INPUT_SUMS).agg(F.count_distinct("at").alias("times"))
    return states.filter(F.col("times") < 2).select("process_date").distinct()
