"""Real matches: one replay id for each, however often it was uploaded, with who took part."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenastat.functions.json_text import parse_object
from arenastat.operators.enrich import PARTICIPANT_KEY, latest_replay_parse, parse_participants, parse_replays
from arenastat.operators.quality import duplicate_match_uploads
from arenastat.operators.unpivot import greatest_values, pack_metrics


def match_copies(replayinfo: DataFrame, players: DataFrame) -> DataFrame:
    """(replayid, kept, uploads) of every replay that was uploaded under several ids.

    kept marks the least id of each match; uploads is the number of its ids.
    """
    groups = duplicate_match_uploads(replayinfo, players)
    return groups.select(F.posexplode("replayids").alias("place", "replayid"), "n_replays").select(
        "replayid", (F.col("place") == 0).alias("kept"), F.col("n_replays").cast("bigint").alias("uploads")
    )


def surplus_uploads(replayinfo: DataFrame, players: DataFrame) -> DataFrame:
    """Replay ids that repeat a match known under a lesser id."""
    return match_copies(replayinfo, players).filter(~F.col("kept")).select("replayid")


def match_participant_facts(generalstats: DataFrame, replayinfo: DataFrame, players: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row per participant of each real match, with its match, account, person and metrics.

    Heroes are told apart in lower case.  Of several documents for one match or participant the
    latest counts, and of those equally late the greatest text.  Participants that only one of the
    two participant tables has are there too, with nulls or an empty map for the rest.
    """
    is_object = parse_object(F.col("doc")).isNotNull()
    matches = parse_replays(latest_replay_parse(replayinfo.filter(is_object))).drop("updated_at")
    copies = match_copies(replayinfo, players)
    matches = matches.join(copies, "replayid", "left").filter(F.coalesce("kept", F.lit(True)))

    lower = F.lower("heroname").alias("heroname")
    stat_rows = generalstats.select("replayid", "team", lower, "updated_at", "doc")
    people_rows = players.select("replayid", "team", lower, "doc")
    latest_stats = stat_rows.filter(is_object).groupBy(*PARTICIPANT_KEY).agg(F.max(F.struct("updated_at", "doc"))["doc"].alias("doc"))
    # Keys that differ only in case are one metric, so its greatest value counts.
    stats = pack_metrics(latest_stats).select(*PARTICIPANT_KEY, greatest_values(F.col("metrics")).alias("stats"))
    accounts = parse_participants(people_rows.filter(is_object).groupBy(*PARTICIPANT_KEY).agg(F.max("doc").alias("doc"))).drop("name")
    persons = lookup.groupBy("battletag", "toonhandle").agg(F.min("player_id").alias("player_id"))

    everyone = stat_rows.select(*PARTICIPANT_KEY).unionByName(people_rows.select(*PARTICIPANT_KEY)).distinct()
    rows = everyone.join(matches, "replayid").join(accounts, PARTICIPANT_KEY, "left").join(stats, PARTICIPANT_KEY, "left")
    return rows.join(persons, ["battletag", "toonhandle"], "left").select(
        *PARTICIPANT_KEY,
        F.coalesce("uploads", F.lit(1)).cast("bigint").alias("uploads"),
        "match_date",
        "mapname",
        "gametype",
        "gameversion",
        (F.col("gameloops") / 16).cast("double").alias("seconds"),
        "toonhandle",
        "battletag",
        F.coalesce("player_id", F.lit(-1)).cast("bigint").alias("player_id"),
        "gameresult",
        F.coalesce("stats", F.create_map().cast("map<string,bigint>")).alias("stats"),
    )
