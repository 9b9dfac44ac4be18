"""Per-player aggregates of one or more upload days and their published tables.

Two tables are published from the same enriched metric rows:

* player stats (long): per match timestamp, player, hero, map and metric, the sum of
  values and the number of long rows; each day's totals are added to existing keys.
* player-day facts: per match day, player, hero and map, all metrics folded into one
  ``map<string,bigint>``; a later upload replaces a key's stats but keeps its first
  games count.

Batches carry ``process_date`` (upload day), so a range of days is computed in one job
and then folded into the published table as the day-by-day upserts would have left it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arenastat.functions.rounding import seconds_from_loops

from arenastat.operators.enrich import with_person_lists, with_persons
from arenastat.operators.outcomes import (
    APPEARANCE,
    outcome_values,
    match_duration,
    outcome_metrics,
)

# Published key of the player stats table (battletag is not part of it).
PLAYER_STATS_KEY = [
    "match_date",
    "player_id",
    "toonhandle",
    "name",
    "mapname",
    "gameversion",
    "gametype",
    "heroname",
    "metric",
]
# Grain of one day's batch: the key plus battletag.
PLAYER_STATS_GRAIN = PLAYER_STATS_KEY[:3] + ["battletag"] + PLAYER_STATS_KEY[3:]
PLAYER_STATS_COLUMNS = [
    "match_date", "player_id", "toonhandle", "battletag", "name", "mapname", "gameversion",
    "gametype", "heroname", "metric", "value", "games", "process_date",
]

PLAYER_DAY_KEY = [
    "match_date",
    "player_id",
    "toonhandle",
    "name",
    "mapname",
    "gameversion",
    "gametype",
    "heroname",
]
PLAYER_DAY_COLUMNS = [
    "player_id", "toonhandle", "battletag", "name", "mapname", "gameversion", "match_date",
    "process_date", "heroname", "stats", "games", "gametype",
]
PLAYER_DAY_LONG_GRAIN = [
    "heroname", "mapname", "gameversion", "gametype", "toonhandle", "battletag", "player_id",
    "name", "metric", "match_date",
]


def long_player_rows(base: DataFrame) -> DataFrame:
    """Raw metric rows plus derived outcome and duration rows, one schema."""
    cols = ["process_date"] + APPEARANCE + ["metric", "value"]
    raw = base.select(*cols)
    return reduce(
        DataFrame.unionByName,
        [raw, outcome_metrics(base).select(*cols), match_duration(base).select(*cols)],
    )


def _derived_entries(results: Column, null_result: Column, loop_sum: Column, loop_count: Column) -> Column:
    """Outcome and duration entries of one appearance: (metric, value, games) structs.

    ``results`` holds the appearance's distinct non-null game results and
    ``null_result`` whether a null result occurred too; each distinct result is one
    outcome row, so games counts them and the values count the matching ones.
    """
    n_results = (F.size(results) + null_result.cast("int")).cast("bigint")

    def count_where(pred) -> Column:
        return F.size(F.filter(results, pred)).cast("bigint")

    def entry(name: str, value: Column, games: Column) -> Column:
        return F.struct(F.lit(name).alias("metric"), value.alias("value"), games.alias("games"))

    return F.array(
        entry("match_won", count_where(lambda r: r == 1), n_results),
        entry("match_lost", count_where(lambda r: r == 2), n_results),
        entry("match_undecided", count_where(lambda r: ~r.isin(1, 2)), n_results),
        entry("match_duration", seconds_from_loops(loop_sum, loop_count), F.lit(1).cast("bigint")),
    )


def _let(value: Column, use) -> Column:
    """``use(value)``, with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def _total(entries: Column, field: str) -> Column:
    """Sum of a field of the entries; null when it is null in all of them."""
    return F.aggregate(entries, F.lit(None).cast("bigint"), lambda sum_, e: F.coalesce(sum_ + e[field], sum_, e[field]))


def _per_metric(entries: Column, merge) -> Column:
    """``merge(metric, entries of the metric)`` for each metric."""
    metrics = F.array_distinct(F.transform(entries, lambda e: e["metric"]))
    return F.transform(metrics, lambda m: _let(F.filter(entries, lambda e: e["metric"] == m), lambda same: merge(m, same)))


def _several(entries: Column) -> Column:
    """True when some metric has several entries."""
    return F.size(F.array_distinct(F.transform(entries, lambda e: e["metric"]))) < F.size(entries)


def _one_per_metric(entries: Column) -> Column:
    """Entries with those of the same metric added up."""
    added = _per_metric(
        entries, lambda m, same: F.struct(m.alias("metric"), _total(same, "value").alias("value"), _total(same, "games").alias("games"))
    )
    return F.when(_several(entries), added).otherwise(entries)


def _documents(base: DataFrame) -> DataFrame:
    """Documents with their ``metrics``; of single metric rows, each counts as a document."""
    return base if "metrics" in base.columns else base.withColumn("metrics", F.array(F.struct("metric", "value")))


def _appearance_facts() -> list[Column]:
    """Metrics, loop totals and results of an appearance's documents, each metric counting as a row."""
    n_rows = F.size("metrics").cast("bigint")
    return [
        F.flatten(F.collect_list("metrics")).alias("_metrics"),
        F.sum(F.col("gameloops") * n_rows).alias("_loops"),
        F.sum(F.when(F.col("gameloops").isNull(), 0).otherwise(n_rows)).alias("_loops_n"),
        F.collect_set("gameresult").alias("_results"),
        F.max(F.col("gameresult").isNull()).alias("_null_result"),
    ]


def _raw_entries(copies: Column) -> Column:
    """Entries of ``_metrics``, each ``copies`` times."""
    return F.transform(
        "_metrics", lambda m: F.struct(m["metric"].alias("metric"), (m["value"] * copies).alias("value"), copies.alias("games"))
    )


def appearance_totals(base: DataFrame) -> DataFrame:
    """Per upload day and appearance: every long row of the day's player stats, summed, as the
    array ``entries`` of (metric, value, games).

    ``base`` has documents with their ``metrics``, or single metric rows.  An appearance seldom has
    more than one document, so its metrics are added up within the row: as rows of their own they
    would take many times the room in each grouping.  Rows that come for each person are summed
    for each person.
    """
    keys = ["process_date", *APPEARANCE, *[c for c in ("player_id", "copies") if c in base.columns]]
    per_appearance = _documents(base).groupBy(*keys).agg(*_appearance_facts())
    raw = _raw_entries(F.lit(1).cast("bigint"))
    derived = _derived_entries(F.col("_results"), F.col("_null_result"), F.col("_loops"), F.col("_loops_n"))
    return per_appearance.select(*keys, F.concat(_let(raw, _one_per_metric), derived).alias("entries"))


def player_stats_entries(base: DataFrame, lookup: DataFrame) -> DataFrame:
    """``player_stats_batches`` with the metrics of an appearance in one row, as ``entries``."""
    totals = appearance_totals(base)
    known = totals if "copies" in totals.columns else with_persons(totals, lookup)
    copies = F.col("copies")
    multiplied = F.transform(
        "entries",
        lambda e: F.struct(e["metric"].alias("metric"), (e["value"] * copies).alias("value"), (e["games"] * copies).alias("games")),
    )
    return known.select(
        "process_date",
        *APPEARANCE,
        F.coalesce("player_id", F.lit(-1).cast("bigint")).alias("player_id"),
        F.when(copies == 1, F.col("entries")).otherwise(multiplied).alias("entries"),
    )


def player_stats_batches(base: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per upload day, totals per batch grain: value sum and long-row count.

    Long rows are raw metric rows, outcome rows (once per distinct appearance and
    result) and duration rows (once per appearance).  k identity-map rows for one
    account give k copies of its rows, so values and counts are multiplied by the
    number of stored copies of each (tag, handle, person) row rather than grouped again.
    ``base`` may have its persons already.
    """
    rows = player_stats_entries(base, lookup)
    return rows.select(*[c for c in rows.columns if c != "entries"], F.inline("entries")).select(*PLAYER_STATS_COLUMNS)


def match_won_batches(participants: DataFrame, lookup: DataFrame) -> DataFrame:
    """The match_won rows of ``player_stats_batches``, from participants without their metrics."""
    result = F.col("gameresult")
    results = F.size(F.collect_set(result)) + F.max(result.isNull()).cast("int")
    won = participants.groupBy("process_date", *APPEARANCE).agg(
        F.lit("match_won").alias("metric"),
        F.coalesce(F.max((result == 1).cast("bigint")), F.lit(0).cast("bigint")).alias("value"),
        results.cast("bigint").alias("games"),
    )
    return _per_person(won, lookup)


def _per_person(totals: DataFrame, lookup: DataFrame) -> DataFrame:
    """Totals per appearance with person ids, multiplied by the identity map's stored copies."""
    known = with_persons(totals, lookup)
    figures = {
        "player_id": F.coalesce(F.col("player_id"), F.lit(-1).cast("bigint")),
        "value": F.col("value") * F.col("copies"),
        "games": F.col("games") * F.col("copies"),
    }
    return known.select(*[figures[c].alias(c) if c in figures else c for c in PLAYER_STATS_COLUMNS])


def key_complete(cols: list[str]):
    """Predicate: no column of ``cols`` is null."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def key_incomplete(cols: list[str]):
    """Predicate: some column of ``cols`` is null."""
    return ~key_complete(cols)


def fold_player_stats(batches: DataFrame) -> DataFrame:
    """The published player stats table after upserting every batch day in order.

    Values and games add up across days; battletag and process_date stay those of the
    earliest day that wrote the key (that day's greatest battletag, as its batch was
    collapsed to the key).  Rows with a null key column are not written.  One grouping:
    the day-by-day upserts reduce to sums and an arg-min over (day, battletag).
    ``batches`` may have the metrics of a match in one row, as ``player_stats_entries``.
    """
    if "entries" in batches.columns:
        return fold_player_stats_entries(batches)
    first_writer = F.struct(-F.unix_date("process_date"), F.col("battletag"))
    return (
        batches.filter(key_complete(PLAYER_STATS_KEY))
        .groupBy(*PLAYER_STATS_KEY)
        .agg(
            F.sum("value").alias("value"),
            F.sum("games").alias("games"),
            F.max_by("battletag", first_writer).alias("battletag"),
            F.min("process_date").alias("process_date"),
        )
        .select(*PLAYER_STATS_COLUMNS)
    )


def _folded_entries(days: Column) -> Column:
    """Entries of one player's match over its upload days, one for each metric."""
    def with_writer(day: Column) -> Column:
        writer = F.struct((-F.unix_date(day["process_date"])).alias("day"), day["battletag"].alias("battletag"))
        return F.transform(day["entries"], lambda e: F.struct(e["metric"].alias("metric"), e["value"].alias("value"), e["games"].alias("games"), writer.alias("writer")))

    def folded(metric: Column, same: Column) -> Column:
        first = F.array_max(F.transform(same, lambda e: e["writer"]))
        return F.struct(
            metric.alias("metric"), _total(same, "value").alias("value"), _total(same, "games").alias("games"),
            first["battletag"].alias("battletag"), F.date_from_unix_date(-first["day"]).alias("process_date"),
        )

    return _let(F.flatten(F.transform(days, with_writer)), lambda entries: _per_metric(entries, folded))


def fold_player_stats_entries(days: DataFrame, null_keys: bool = False) -> DataFrame:
    """``fold_player_stats`` of ``player_stats_entries``: the metrics of a match become rows last.

    null_keys: keep the rows with a null key column.
    ``days`` may be dealt by the ``day`` of the match.
    """
    match = [c for c in PLAYER_STATS_KEY if c != "metric"]
    kept = days if null_keys else days.filter(key_complete(match))
    per_match = kept.groupBy(*match, *[c for c in days.columns if c == "day"]).agg(F.collect_list(F.struct("process_date", "battletag", "entries")).alias("_days"))
    only = F.col("_days")[0]
    as_written = F.transform(
        only["entries"],
        lambda e: F.struct(
            e["metric"].alias("metric"), e["value"].alias("value"), e["games"].alias("games"),
            only["battletag"].alias("battletag"), only["process_date"].alias("process_date"),
        ),
    )
    entries = F.when(F.size("_days") == 1, as_written).otherwise(_folded_entries(F.col("_days")))
    return per_match.select(*match, F.inline(entries)).select(*PLAYER_STATS_COLUMNS)


def first_written_entries(days: DataFrame) -> DataFrame:
    """Rows of ``player_stats_entries`` at the table key, with their upload day and without null keys.

    games is 1 in one row of each key, of the first upload day that wrote it, and 0 in the others.
    """
    match = [c for c in PLAYER_STATS_KEY if c != "metric"]
    per_match = days.filter(key_complete(match)).groupBy(*match).agg(F.collect_list(F.struct("process_date", "entries")).alias("_days"))

    def dated(day: Column) -> Column:
        value = lambda e: F.coalesce(e["value"], F.lit(0)).alias("value")
        return F.transform(day["entries"], lambda e: F.struct(day["process_date"].alias("process_date"), e["metric"].alias("metric"), value(e)))

    def counted(e: Column, games: Column) -> Column:
        return F.struct(*[e[c].alias(c) for c in ("process_date", "metric", "value")], games.cast("bigint").alias("games"))

    def first_counts(_, same: Column) -> Column:
        return F.transform(F.array_sort(same), lambda e, i: counted(e, i == 0))

    several = _let(F.flatten(F.transform("_days", dated)), lambda entries: F.flatten(_per_metric(entries, first_counts)))
    once = F.transform(dated(F.col("_days")[0]), lambda e: counted(e, F.lit(1)))
    return per_match.select(*match, F.inline(F.when(F.size("_days") == 1, once).otherwise(several)))


def player_day_entries(base: DataFrame, lookup: DataFrame) -> DataFrame:
    """``player_day_long`` with the metrics of a player's match day in one row, as the array
    ``entries`` of (metric, value, games).

    One pass over the documents, or metric rows, of ``base``: they are grouped per participant
    appearance, and the participant-wide results and loop totals are spread to the appearances by a
    window over (replay, team, hero).  ``enriched_documents`` come dealt by upload day and hero,
    which every grouping here reuses, and with the persons of their account.  These carry how often each
    (tag, handle, person) row is stored, so values and counts are multiplied instead of rows copied.
    """
    known = base if "persons" in base.columns else with_person_lists(base, lookup)
    who = ["process_date", "replayid", "team", "heroname"]
    attrs = ["mapname", "gameversion", "gametype", "toonhandle", "battletag", "name", "match_date"]
    per_appearance = _documents(known).groupBy(*who, *attrs).agg(*_appearance_facts(), F.first("persons").alias("persons"))
    participant = Window.partitionBy(*who)
    spread = per_appearance.select(
        *who,
        *attrs,
        "persons",
        "_metrics",
        F.sum("_loops").over(participant).alias("_loops"),
        F.sum("_loops_n").over(participant).alias("_loops_n"),
        F.array_distinct(F.flatten(F.collect_list("_results").over(participant))).alias("_results"),
        F.max("_null_result").over(participant).alias("_null_result"),
    )
    resolved = spread.select(*[c for c in spread.columns if c != "persons"], F.inline("persons")).withColumns(
        {"player_id": F.coalesce("player_id", F.lit(-1).cast("bigint")), "match_day": F.to_date("match_date")}
    )
    results = F.concat(
        F.transform(F.col("_results"), lambda r: r.cast("int")),
        F.when(F.col("_null_result"), F.array(F.lit(None).cast("int"))).otherwise(F.array().cast("array<int>")),
    )
    duration = F.struct(
        F.lit("match_duration").alias("metric"), seconds_from_loops(F.col("_loops"), F.col("_loops_n")).cast("bigint").alias("value")
    )
    derived = F.transform(
        F.concat(F.flatten(F.transform(results, outcome_values)), F.array(duration)),
        lambda e: F.struct(F.col("match_date").alias("match_date"), e["metric"].alias("metric"), e["value"].alias("value")),
    )
    grain = ["process_date", *["match_day" if c == "match_date" else c for c in PLAYER_DAY_LONG_GRAIN if c != "metric"]]
    # Derived rows count once per distinct (row attributes, metric, value), raw rows each time.
    per_day = (
        resolved.select(*grain, _raw_entries(F.col("copies")).alias("_raw"), derived.alias("_derived"))
        .groupBy(*grain)
        .agg(F.flatten(F.collect_list("_raw")).alias("_raw"), F.array_distinct(F.flatten(F.collect_list("_derived"))).alias("_derived"))
    )
    once = F.transform(
        "_derived", lambda e: F.struct(e["metric"].alias("metric"), e["value"].alias("value"), F.lit(1).cast("bigint").alias("games"))
    )
    return per_day.select(*grain, _let(F.concat("_raw", once), _one_per_metric).alias("entries")).withColumnRenamed("match_day", "match_date")


def player_day_long(base: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per upload day, match day, player, hero, map and metric: value sum and long-row count.

    Long rows are the raw metric rows plus derived rows: per participant (replay, team,
    hero) its won, lost and undecided values for each distinct game result and its match
    length, taken once per distinct (appearance, player, metric, value).
    """
    days = player_day_entries(base, lookup)
    rows = days.select(*[c for c in days.columns if c != "entries"], F.inline("entries"))
    return rows.select("process_date", *PLAYER_DAY_LONG_GRAIN, "value", "games")


def player_day_tags(days: DataFrame) -> DataFrame:
    """``player_day_entries``, or rows of ``player_day_long``, with all battletags of a table key in one
    row: the array ``tags`` of (known, battletag, entries), greatest battletag first."""
    if "entries" not in days.columns:
        days = days.withColumn("entries", F.array(F.struct("metric", "value", "games")))
    tag = F.struct(F.col("battletag").isNotNull().alias("known"), "battletag", "entries")
    return days.groupBy("process_date", *PLAYER_DAY_KEY).agg(F.sort_array(F.collect_list(tag), asc=False).alias("tags"))


def player_day_facts_batches(days: DataFrame) -> DataFrame:
    """Fold each player-day's metrics into a map; per metric the row of the greatest battletag wins.

    ``days`` are ``player_day_entries``, the rows of ``player_day_long`` or ``player_day_tags``.
    """
    tags = days if "tags" in days.columns else player_day_tags(days)
    per_day = tags.select(
        "process_date", *PLAYER_DAY_KEY, F.flatten(F.col("tags")["entries"]).alias("_entries"), F.col("tags")[0]["battletag"].alias("battletag")
    )
    entries = F.col("_entries")
    greatest = F.when(_several(entries), _per_metric(entries, lambda _, same: same[0])).otherwise(entries)
    stats = F.transform(greatest, lambda e: F.struct(e["metric"].alias("metric"), e["value"].alias("value")))
    return per_day.select(
        "process_date",
        *PLAYER_DAY_KEY,
        "battletag",
        F.map_from_entries(F.array_sort(stats)).alias("stats"),
        F.array_max(F.transform(entries, lambda e: e["games"])).alias("games"),
    ).select(*PLAYER_DAY_COLUMNS)


def fold_player_day_facts(batches: DataFrame) -> DataFrame:
    """The published player-day facts after upserting batch days in order.

    stats come from the latest day that wrote the key; games, battletag and
    process_date from the earliest.  Rows with a null key column are not written.
    """
    return (
        batches.filter(key_complete(PLAYER_DAY_KEY))
        .groupBy(*PLAYER_DAY_KEY)
        .agg(
            F.max_by("stats", "process_date").alias("stats"),
            F.min_by("games", "process_date").alias("games"),
            F.min_by("battletag", "process_date").alias("battletag"),
            F.min("process_date").alias("process_date"),
        )
        .select(*PLAYER_DAY_COLUMNS)
    )


# Reference SQL (DuckDB) for the player pipeline, written from the table rules rather
# than from the DataFrame code.
def _day(ds: str) -> str:
    return f"updated_at BETWEEN TIMESTAMP '{ds} 00:00:00' AND TIMESTAMP '{ds} 23:59:59.999'"


def player_stats_batches_sql(day_filter: str) -> str:
    """Reference SQL of the daily player stats batches of the selected upload days."""
    from arenastat.operators.enrich import PARTICIPANT_FACTS_SQL, REPLAY_FACTS_SQL
    from arenastat.operators.unpivot import metric_rows_sql

    return "WITH " + metric_rows_sql(day_filter) + ", " + REPLAY_FACTS_SQL + ", " + PARTICIPANT_FACTS_SQL + """,
base AS (
  SELECT m.process_date, m.heroname, r.mapname, r.match_date, r.gameversion, r.gametype, r.gameloops,
         p.toonhandle, p.name, p.battletag, p.gameresult, m.metric, m.value
  FROM metric_rows m JOIN replay_facts r USING (replayid) JOIN participant_facts p USING (replayid, team, heroname)
),
outcomes AS (
  SELECT DISTINCT process_date, heroname, mapname, match_date, gameversion, gametype, toonhandle, name, battletag, gameresult FROM base
),
long_rows AS (
  SELECT process_date, heroname, mapname, match_date, gameversion, gametype, toonhandle, name, battletag, metric, value FROM base
  UNION ALL
  SELECT process_date, heroname, mapname, match_date, gameversion, gametype, toonhandle, name, battletag, o.metric, o.value
  FROM outcomes, LATERAL (VALUES
      ('match_won', CASE WHEN gameresult = 1 THEN 1 ELSE 0 END),
      ('match_lost', CASE WHEN gameresult = 2 THEN 1 ELSE 0 END),
      ('match_undecided', CASE WHEN gameresult IS NOT NULL AND gameresult NOT IN (1, 2) THEN 1 ELSE 0 END)) o(metric, value)
  UNION ALL
  SELECT process_date, heroname, mapname, match_date, gameversion, gametype, toonhandle, name, battletag, 'match_duration',
         CASE WHEN count(gameloops) > 0 THEN
           ((200 * sum(gameloops)::HUGEINT + 16 * count(gameloops)) // (32 * count(gameloops)) + 50) // 100 END
  FROM base GROUP BY process_date, heroname, mapname, match_date, gameversion, gametype, toonhandle, name, battletag
),
resolved AS (
  SELECT x.*, coalesce(l.player_id, -1) AS player_id
  FROM long_rows x LEFT JOIN battletag_toonhandle_lookup l ON l.battletag = x.battletag AND l.toonhandle = x.toonhandle
)
SELECT match_date, player_id, toonhandle, battletag, name, mapname, gameversion, gametype, heroname, metric,
       CAST(sum(value) AS BIGINT) AS value, count(*) AS games, process_date
FROM resolved
GROUP BY process_date, match_date, player_id, toonhandle, battletag, name, mapname, gameversion, gametype, heroname, metric"""


def player_stats_history_sql(day_filter: str = "TRUE") -> str:
    """Reference SQL of the published player stats table over the selected upload days."""
    return "WITH batches AS (" + player_stats_batches_sql(day_filter) + """),
collapsed AS (
  SELECT process_date, match_date, player_id, toonhandle, name, mapname, gameversion, gametype, heroname, metric,
         sum(value) AS value, sum(games) AS games, max(battletag) AS battletag
  FROM batches GROUP BY ALL
)
SELECT match_date, player_id, toonhandle, arg_min(battletag, process_date) AS battletag, name, mapname, gameversion,
       gametype, heroname, metric, CAST(sum(value) AS BIGINT) AS value, CAST(sum(games) AS BIGINT) AS games,
       min(process_date) AS process_date
FROM collapsed
WHERE match_date IS NOT NULL AND player_id IS NOT NULL AND toonhandle IS NOT NULL AND name IS NOT NULL
  AND mapname IS NOT NULL AND gameversion IS NOT NULL AND gametype IS NOT NULL AND heroname IS NOT NULL AND metric IS NOT NULL
GROUP BY match_date, player_id, toonhandle, name, mapname, gameversion, gametype, heroname, metric"""


PLAYER_STATS_DAY_SQL = player_stats_batches_sql(_day("2026-03-26"))

PLAYER_STATS_HISTORY_SQL = player_stats_history_sql()
