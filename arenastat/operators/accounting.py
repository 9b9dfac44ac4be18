"""Where metric values go between upload and table, and which metrics game versions carry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenastat.operators.enrich import PARTICIPANT_KEY, parse_participants, parse_replays
from arenastat.operators.player_stats import PLAYER_STATS_KEY, key_complete
from arenastat.operators.unpivot import unpivot_metrics, upload_slice, with_judged_entries
from arenastat.schemas import DERIVED_METRICS, TRACKED_METRICS
from arenastat.sources.raw import RawTables

_COUNTS = ["valid_rows", "no_match", "no_participant", "matched", "joined_rows", "person_rows", "null_key_rows", "stored_rows"]


def load_reconciliation(raw: RawTables, start=None, end=None) -> DataFrame:
    """Account for every valid metric value uploaded on days start..end (all days by default).

    A value is lost for want of a match or of a participant, or matched; repeated match,
    participant and identity rows multiply it; copies without a full table key aren't stored.
    All joins are on counts per participant, so no value is copied to count its copies.
    """
    values = unpivot_metrics(upload_slice(raw.generalstats, start, end)).groupBy("process_date", *PARTICIPANT_KEY).agg(F.count(F.lit(1)).alias("n"))
    in_key = key_complete(["match_date", "mapname", "gameversion", "gametype"])
    matches = parse_replays(raw.replayinfo).groupBy("replayid").agg(
        F.count(F.lit(1)).alias("parses"), F.count_if(in_key).alias("full_parses")
    )
    persons = raw.lookup.groupBy("battletag", "toonhandle").agg(F.count(F.lit(1)).alias("persons"))
    copies = F.coalesce("persons", F.lit(1))
    people = parse_participants(raw.players).join(persons, ["battletag", "toonhandle"], "left").groupBy(*PARTICIPANT_KEY).agg(
        F.count(F.lit(1)).alias("people"),
        F.sum(copies).alias("copies"),
        F.sum(F.when(key_complete(["toonhandle", "name"]), copies).otherwise(0)).alias("full_copies"),
    )
    rows = values.join(matches, "replayid", "left").join(people, PARTICIPANT_KEY, "left").selectExpr(
        "process_date AS upload_day",
        "n AS valid_rows",
        "IF(parses IS NULL, n, 0) AS no_match",
        "IF(parses IS NOT NULL AND people IS NULL, n, 0) AS no_participant",
        "IF(parses IS NOT NULL AND people IS NOT NULL, n, 0) AS matched",
        "coalesce(n * parses * people, 0) AS joined_rows",
        "coalesce(n * parses * copies, 0) AS person_rows",
        "coalesce(n * (parses * copies - full_parses * full_copies), 0) AS null_key_rows",
        "coalesce(n * full_parses * full_copies, 0) AS stored_rows",
    )
    return rows.groupBy("upload_day").agg(*[F.sum(c).alias(c) for c in _COUNTS])


def stored_differences(reconciliation: DataFrame, batches: DataFrame) -> DataFrame:
    """Upload days whose player stats batches hold another number of raw values than accounted for."""
    raw_rows = batches.filter(key_complete(PLAYER_STATS_KEY) & ~F.col("metric").isin(*DERIVED_METRICS))
    loaded = raw_rows.groupBy(F.col("process_date").alias("upload_day")).agg(F.sum("games").alias("loaded_rows"))
    both = reconciliation.select("upload_day", "stored_rows").join(loaded, "upload_day", "full")
    both = both.select("upload_day", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("stored_rows", "loaded_rows")])
    return both.filter("stored_rows != loaded_rows")


def metric_coverage_by_version(generalstats: DataFrame, replayinfo: DataFrame) -> DataFrame:
    """Per game version and tracked metric, how many participants carry a valid value.

    A participant counts once however often it was uploaded, and has a metric if any of its
    documents does.  previous_coverage is that of the next lower version.
    """
    judged = with_judged_entries(generalstats.select(*PARTICIPANT_KEY, "doc")).filter(F.col("_judged").isNotNull())
    valid = F.filter("_judged", lambda e: e["reason"].isNull())
    carried = judged.select(*PARTICIPANT_KEY, F.transform(valid, lambda e: F.lower(e["key"])).alias("_metrics"))
    # At most the tracked metrics for each participant.
    people = carried.groupBy(*PARTICIPANT_KEY).agg(F.array_distinct(F.flatten(F.collect_set("_metrics"))).alias("_metrics"))
    versions = parse_replays(replayinfo).select("replayid", "gameversion").dropna().distinct()
    flags = [F.count_if(F.array_contains("_metrics", m)).alias(m) for m in TRACKED_METRICS]
    wide = people.join(versions, "replayid").groupBy("gameversion").agg(F.count(F.lit(1)).alias("participants"), *flags)
    rows = wide.unpivot(["gameversion", "participants"], list(TRACKED_METRICS), "metric", "with_metric")
    coverage = F.col("with_metric") / F.col("participants")
    earlier = Window.partitionBy("metric").orderBy("gameversion")  # one row for each version
    return rows.select("gameversion", "metric", "participants", "with_metric", coverage.alias("coverage")).withColumn(
        "previous_coverage", F.lag("coverage").over(earlier)
    )
