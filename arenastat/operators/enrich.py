"""Parsing of match and participant documents and the joins that enrich metric rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenastat.functions.json_text import integer_text, is_digit_text, parse_object
from arenastat.functions.timeparse import parse_wall_time

REPLAY_FIELDS = ["mapname", "gametype", "gameloops", "gameversion", "match_date"]
PARTICIPANT_KEY = ["replayid", "team", "heroname"]
IDENTITY_FIELDS = ["toonhandle", "name", "battletag", "gameresult"]


def _is_json_string(doc: Column, key: str) -> Column:
    """True when ``key``'s value is written as a JSON string in the document text."""
    return doc.rlike(r'"' + key + r'"\s*:\s*"')


def _parsed_once(doc: Column) -> Column:
    """The document's fields behind a generator, below which no later filter repeats the parse."""
    return F.explode_outer(F.array(parse_object(doc)))


def json_integer(doc: Column, fields: Column, key: str, type_name: str) -> Column:
    """Integer of a field given as a JSON integer or as a digit string; NULL otherwise."""
    text = fields[key]
    as_string = _is_json_string(doc, key)
    return F.when(as_string, F.when(is_digit_text(text), text.try_cast(type_name))).otherwise(
        integer_text(text, type_name)
    )


def parse_replays(replayinfo: DataFrame) -> DataFrame:
    """Typed match facts of each replayinfo row whose document is a JSON object.

    A replay parsed twice gives two rows.  mapname and gametype are kept as written;
    gameloops and gameversion are integers (JSON number or digit string); match_date is
    the wall-clock start time with any zone suffix ignored.
    """
    doc = F.col("doc")
    return (
        replayinfo.select("replayid", "updated_at", "doc", _parsed_once(doc).alias("_f"))
        .filter(F.col("_f").isNotNull())
        .select(
            "replayid",
            "updated_at",
            F.col("_f")["mapName"].alias("mapname"),
            F.col("_f")["gameType"].alias("gametype"),
            json_integer(doc, F.col("_f"), "gameLoops", "int").alias("gameloops"),
            json_integer(doc, F.col("_f"), "gameVersion", "int").alias("gameversion"),
            parse_wall_time(F.col("_f")["startTime"]).alias("match_date"),
        )
    )


def first_parse(replays: DataFrame) -> DataFrame:
    """One parsed row per replayid: its earliest parse by updated_at."""
    picked = F.min(F.struct("updated_at", *REPLAY_FIELDS)).alias("_p")
    return replays.groupBy("replayid").agg(picked).select("replayid", "_p.*")


def latest_replay_parse(replayinfo: DataFrame) -> DataFrame:
    """Current parse per replayid: greatest updated_at, ties by greatest doc (nulls last)."""
    latest = F.max(
        F.struct("updated_at", F.col("doc").isNotNull().alias("_has_doc"), "doc")
    ).alias("_l")
    return replayinfo.groupBy("replayid").agg(latest, F.count(F.lit(1)).alias("n_parses")).select(
        "replayid", "_l.updated_at", "_l.doc", "n_parses"
    )


def replay_field_violations(replayinfo: DataFrame) -> DataFrame:
    """Per replayinfo row and required field, the first problem found, if any.

    Problems in order: missing, not_integer, string_integer, bad_time, padded.
    """
    f = F.col("_f")
    doc = F.col("doc")

    def text_problem(key: str) -> Column:
        return F.when(f[key].isNull(), F.lit("missing")).when(
            f[key].rlike(r"^\s|\s\z"), F.lit("padded")
        )

    def integer_problem(key: str) -> Column:
        as_string = _is_json_string(doc, key)
        ok_number = f[key].rlike(r"^-?[0-9]+\z")
        return (
            F.when(f[key].isNull(), F.lit("missing"))
            .when(as_string & ~is_digit_text(f[key]), F.lit("not_integer"))
            .when(~as_string & ~ok_number, F.lit("not_integer"))
            .when(as_string, F.lit("string_integer"))
        )

    def time_problem(key: str) -> Column:
        return F.when(f[key].isNull(), F.lit("missing")).when(
            parse_wall_time(f[key]).isNull(), F.lit("bad_time")
        )

    checks = F.array(
        F.struct(F.lit("mapName").alias("field"), text_problem("mapName").alias("problem")),
        F.struct(F.lit("gameType").alias("field"), text_problem("gameType").alias("problem")),
        F.struct(F.lit("gameLoops").alias("field"), integer_problem("gameLoops").alias("problem")),
        F.struct(F.lit("gameVersion").alias("field"), integer_problem("gameVersion").alias("problem")),
        F.struct(F.lit("startTime").alias("field"), time_problem("startTime").alias("problem")),
    )
    return (
        replayinfo.select("replayid", "updated_at", "doc", _parsed_once(doc).alias("_f"))
        .filter(f.isNotNull())
        .select("replayid", "updated_at", F.explode(F.filter(checks, lambda c: c["problem"].isNotNull())).alias("_c"))
        .select("replayid", "updated_at", "_c.field", "_c.problem")
    )


def parse_participants(players: DataFrame) -> DataFrame:
    """Account handle, display name, tag and game result of each participant document."""
    doc = F.col("doc")
    return (
        players.select(*PARTICIPANT_KEY, "doc", _parsed_once(doc).alias("_f"))
        .filter(F.col("_f").isNotNull())
        .select(
            *PARTICIPANT_KEY,
            F.col("_f")["toonHandle"].alias("toonhandle"),
            F.col("_f")["name"].alias("name"),
            F.col("_f")["battleTag"].alias("battletag"),
            json_integer(doc, F.col("_f"), "gameResult", "smallint").alias("gameresult"),
        )
    )


def enrich_metric_rows(metrics: DataFrame, replays: DataFrame, participants: DataFrame) -> DataFrame:
    """Attach match facts (by replayid) and participant facts (by replayid, team, heroname).

    Inner joins: every combination of matching rows is one output row.
    """
    replay_cols = replays.select("replayid", *REPLAY_FIELDS)
    people = participants.select(*PARTICIPANT_KEY, *IDENTITY_FIELDS)
    return metrics.join(replay_cols, "replayid").join(people, PARTICIPANT_KEY)


def with_persons(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Rows for each distinct person of their exact (battletag, toonhandle), with ``player_id`` and
    ``copies``, how often the identity map stores it; null and 1 when it has no entry."""
    ids = lookup.groupBy(F.col("battletag").alias("_bt"), F.col("toonhandle").alias("_th"), "player_id").agg(
        F.count(F.lit(1)).alias("copies")
    )
    cond = (F.col("battletag") == F.col("_bt")) & (F.col("toonhandle") == F.col("_th"))
    return rows.join(ids, cond, "left").select(*rows.columns, "player_id", F.coalesce("copies", F.lit(1)).alias("copies"))


def with_person_lists(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Rows with what ``with_persons`` finds for them in one array, ``persons`` of (player_id, copies)."""
    ids = lookup.groupBy(F.col("battletag").alias("_bt"), F.col("toonhandle").alias("_th"), "player_id").agg(
        F.count(F.lit(1)).alias("copies")
    )
    known = ids.groupBy("_bt", "_th").agg(F.collect_list(F.struct("player_id", "copies")).alias("persons"))
    nobody = F.array(F.struct(F.lit(None).cast("bigint").alias("player_id"), F.lit(1).cast("bigint").alias("copies")))
    cond = (F.col("battletag") == F.col("_bt")) & (F.col("toonhandle") == F.col("_th"))
    return rows.join(known, cond, "left").select(*rows.columns, F.coalesce("persons", nobody).alias("persons"))


def resolve_player_ids(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``player_id`` by exact (battletag, toonhandle); -1 when the identity map has no entry.

    k matching lookup rows give k output rows.  Null battletag or toonhandle never match.
    """
    ids = lookup.select(
        F.col("battletag").alias("_bt"), F.col("toonhandle").alias("_th"), "player_id"
    )
    cond = (F.col("battletag") == F.col("_bt")) & (F.col("toonhandle") == F.col("_th"))
    return (
        rows.join(ids, cond, "left")
        .withColumn("player_id", F.coalesce(F.col("player_id"), F.lit(-1).cast("bigint")))
        .drop("_bt", "_th")
    )


# Reference SQL (DuckDB) for the parsed match documents, used as a CTE by the reference
# queries of the reports: same rules as parse_replays, written independently.
REPLAY_FACTS_SQL = r"""
replay_facts AS (
  SELECT replayid, updated_at,
         json_extract_string(doc, '$.mapName') AS mapname,
         json_extract_string(doc, '$.gameType') AS gametype,
         CASE WHEN json_type(doc, '$.gameLoops') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(doc, '$.gameLoops') AS INTEGER)
              WHEN json_type(doc, '$.gameLoops') = 'VARCHAR' AND regexp_full_match(json_extract_string(doc, '$.gameLoops'), '[0-9]+')
                   THEN TRY_CAST(json_extract_string(doc, '$.gameLoops') AS INTEGER) END AS gameloops,
         CASE WHEN json_type(doc, '$.gameVersion') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(doc, '$.gameVersion') AS INTEGER)
              WHEN json_type(doc, '$.gameVersion') = 'VARCHAR' AND regexp_full_match(json_extract_string(doc, '$.gameVersion'), '[0-9]+')
                   THEN TRY_CAST(json_extract_string(doc, '$.gameVersion') AS INTEGER) END AS gameversion,
         CASE WHEN regexp_matches(json_extract_string(doc, '$.startTime'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN TRY_CAST(regexp_extract(json_extract_string(doc, '$.startTime'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)', 1)
                   || ' ' || regexp_extract(json_extract_string(doc, '$.startTime'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)', 2) AS TIMESTAMP) END AS match_date
  FROM replayinfo
  WHERE doc IS NOT NULL AND json_valid(doc) AND json_type(doc) = 'OBJECT'
),
first_replay AS (
  SELECT replayid, arg_min(mapname, updated_at) AS mapname, arg_min(gametype, updated_at) AS gametype,
         arg_min(gameloops, updated_at) AS gameloops, arg_min(gameversion, updated_at) AS gameversion,
         arg_min(match_date, updated_at) AS match_date
  FROM replay_facts GROUP BY replayid
)"""

# Reference SQL (DuckDB) for the parsed participant documents.
PARTICIPANT_FACTS_SQL = r"""
participant_facts AS (
  SELECT replayid, team, heroname,
         json_extract_string(doc, '$.toonHandle') AS toonhandle,
         json_extract_string(doc, '$.name') AS name,
         json_extract_string(doc, '$.battleTag') AS battletag,
         CASE WHEN json_type(doc, '$.gameResult') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(doc, '$.gameResult') AS SMALLINT)
              WHEN json_type(doc, '$.gameResult') = 'VARCHAR' AND regexp_full_match(json_extract_string(doc, '$.gameResult'), '[0-9]+')
                   THEN TRY_CAST(json_extract_string(doc, '$.gameResult') AS SMALLINT) END AS gameresult
  FROM players
  WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'
)"""

REPLAY_ENRICHMENT_SQL = "WITH " + REPLAY_FACTS_SQL + """
SELECT replayid, updated_at, mapname, gametype, gameloops, gameversion, match_date FROM replay_facts"""

PARTICIPANT_PARSE_SQL = "WITH " + PARTICIPANT_FACTS_SQL + """
SELECT replayid, team, heroname, toonhandle, name, battletag, gameresult FROM participant_facts"""

LATEST_REPLAY_PARSE_SQL = """
SELECT replayid, arg_max(updated_at, (updated_at, doc IS NOT NULL, doc)) AS updated_at,
       arg_max(doc, (updated_at, doc IS NOT NULL, doc)) AS doc, count(*) AS n_parses
FROM replayinfo GROUP BY replayid"""

PLAYER_ID_RESOLUTION_SQL = "WITH " + PARTICIPANT_FACTS_SQL + """
SELECT p.replayid, p.team, p.heroname, p.toonhandle, p.battletag, coalesce(l.player_id, -1) AS player_id
FROM participant_facts p
LEFT JOIN battletag_toonhandle_lookup l ON l.battletag = p.battletag AND l.toonhandle = p.toonhandle"""
