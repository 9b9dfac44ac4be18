"""Data-quality checks: key and width violations, identity-map gaps, repeated uploads
and raw documents that no job can read.

Every check is a grouping over the table it inspects, so it scales with the data and
reports counts rather than pulling rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenastat.functions.json_text import STRICT_JSON, parse_object
from arenastat.operators.enrich import PARTICIPANT_FACTS_SQL, first_parse, parse_participants, parse_replays
from arenastat.operators.player_stats import PLAYER_STATS_KEY
from arenastat.schemas import COLUMN_WIDTHS


def key_violations(batch: DataFrame, key: list[str] = PLAYER_STATS_KEY) -> DataFrame:
    """Key values of a batch with a null key column ('null_key') or several rows ('duplicate')."""
    null_names = F.array_sort(
        F.filter(
            F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in key]),
            lambda x: x.isNotNull(),
        )
    )
    counted = batch.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows"))
    return (
        counted.select("*", null_names.alias("null_columns"))
        .withColumn(
            "reason",
            F.when(F.size("null_columns") > 0, F.lit("null_key")).when(F.col("n_rows") > 1, F.lit("duplicate")),
        )
        .filter(F.col("reason").isNotNull())
        .select(*key, "reason", "null_columns", "n_rows")
    )


def length_violations(table: DataFrame, widths: dict[str, int] = COLUMN_WIDTHS) -> DataFrame:
    """(column, value) pairs longer than the column's published width, with row counts."""
    pairs = F.array(
        *[
            F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value"), F.lit(limit).alias("max_chars"))
            for name, limit in widths.items()
        ]
    )
    too_long = F.filter(pairs, lambda p: F.char_length(p["value"]) > p["max_chars"])
    return (
        table.select(F.explode(too_long).alias("_p"))
        .groupBy("_p.column_name", "_p.value", "_p.max_chars")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(
            "column_name",
            "value",
            F.col("max_chars").cast("int"),
            F.char_length("value").cast("int").alias("chars"),
            "n_rows",
        )
    )


def lookup_misses(players: DataFrame, lookup: DataFrame) -> DataFrame:
    """Participant (toonhandle, battletag) pairs the identity map cannot resolve, with hints."""
    pairs = (
        parse_participants(players)
        .filter(F.col("toonhandle").isNotNull())
        .groupBy("toonhandle", "battletag")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    exact = lookup.select(
        F.col("toonhandle").alias("_th"), F.col("battletag").alias("_bt")
    ).distinct()
    misses = pairs.join(
        exact,
        (F.col("toonhandle") == F.col("_th")) & (F.col("battletag") == F.col("_bt")),
        "left_anti",
    )
    hinted = misses.join(exact, F.col("toonhandle") == F.col("_th"), "left")
    other_tag = F.col("_th").isNotNull() & ~F.coalesce(F.col("_bt") == F.col("battletag"), F.lit(False))
    case_only = F.coalesce(F.lower(F.col("_bt")) == F.lower(F.col("battletag")), F.lit(False))
    return hinted.groupBy("toonhandle", "battletag").agg(
        F.first("n_rows").alias("n_rows"),
        F.max(other_tag).alias("handle_known"),
        F.max(case_only).alias("case_only"),
    )


def lookup_duplicate_pairs(lookup: DataFrame) -> DataFrame:
    """Identity-map pairs stored more than once, with their distinct person ids ascending."""
    return (
        lookup.groupBy("battletag", "toonhandle")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.array_sort(F.collect_set("player_id")).alias("player_ids"))
        .filter(F.col("n_rows") >= 2)
    )


def repeated_stat_uploads(generalstats: DataFrame) -> DataFrame:
    """Participants whose stat document was uploaded more than once."""
    return (
        generalstats.groupBy("replayid", "team", "heroname")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            (F.countDistinct(F.sha2("doc", 256)) +F.max(F.col("doc").isNull().cast("int"))).cast("bigint").alias("n_docs"),
            F.min("updated_at").alias("first_upload"),
            F.max("updated_at").alias("last_upload"),
            F.countDistinct(F.to_date("updated_at")).alias("n_upload_days"),
        )
        .filter(F.col("n_rows") >= 2)
    )


def document_problem(doc: Column) -> Column:
    """'null', 'malformed' or 'not_object' for a JSON document held as text; NULL when it is an object."""
    as_object = parse_object(doc)
    # Wrapping a valid JSON value of any kind in an array gives valid JSON; malformed text stays malformed.
    as_any = F.from_json(F.concat(F.lit("["), doc, F.lit("]")), "array<string>", STRICT_JSON)
    return (
        F.when(doc.isNull(), F.lit("null"))
        .when(as_object.isNotNull(), F.lit(None).cast("string"))
        .when(as_any.isNull() | (F.size(as_any) != 1) | F.ltrim(doc).startswith("{"), F.lit("malformed"))
        .otherwise(F.lit("not_object"))
    )


def raw_document_quarantine(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of the document tables whose doc is null, malformed or not a JSON object."""
    parts = []
    for source, df in tables.items():
        cols = set(df.columns)
        parts.append(
            df.select(
                F.lit(source).alias("source"),
                "replayid",
                (F.col("team") if "team" in cols else F.lit(None)).cast("smallint").alias("team"),
                (F.col("heroname") if "heroname" in cols else F.lit(None)).cast("string").alias("heroname"),
                (F.col("updated_at") if "updated_at" in cols else F.lit(None)).cast("timestamp_ntz").alias("updated_at"),
                document_problem(F.col("doc")).alias("problem"),
                F.char_length("doc").cast("int").alias("doc_chars"),
            ).filter(F.col("problem").isNotNull())
        )
    return reduce(DataFrame.unionByName, parts)


def duplicate_match_uploads(replayinfo: DataFrame, players: DataFrame) -> DataFrame:
    """Matches uploaded under several replay ids, found by (start, map, participant handles)."""
    facts = first_parse(parse_replays(replayinfo)).filter(
        F.col("match_date").isNotNull() & F.col("mapname").isNotNull()
    )
    handles = (
        parse_participants(players)
        .filter(F.col("toonhandle").isNotNull())
        .groupBy("replayid")
        .agg(F.array_sort(F.collect_set("toonhandle")).alias("_handles"))
    )
    return (
        facts.join(handles, "replayid")
        .groupBy("match_date", "mapname", "_handles")
        .agg(F.count(F.lit(1)).alias("n_replays"), F.array_sort(F.collect_list("replayid")).alias("replayids"))
        .filter(F.col("n_replays") >= 2)
        .select("match_date", "mapname", "n_replays", "replayids")
    )


# Reference SQL (DuckDB) for the checks that SQL states directly.
REPEATED_STAT_UPLOADS_SQL = """
SELECT replayid, team, heroname, count(*) AS n_rows,
       count(DISTINCT doc) + max(CASE WHEN doc IS NULL THEN 1 ELSE 0 END) AS n_docs,
       min(updated_at) AS first_upload, max(updated_at) AS last_upload,
       count(DISTINCT CAST(updated_at AS DATE)) AS n_upload_days
FROM generalstats GROUP BY ALL HAVING count(*) >= 2"""

LOOKUP_DUPLICATE_PAIRS_SQL = """
SELECT battletag, toonhandle, count(*) AS n_rows, list_sort(list(DISTINCT player_id)) AS player_ids
FROM battletag_toonhandle_lookup GROUP BY ALL HAVING count(*) >= 2"""

LOOKUP_MISSES_SQL = "WITH " + PARTICIPANT_FACTS_SQL + """,
pairs AS (
  SELECT toonhandle, battletag, count(*) AS n_rows FROM participant_facts
  WHERE toonhandle IS NOT NULL GROUP BY ALL
)
SELECT p.toonhandle, p.battletag, p.n_rows,
       EXISTS (SELECT 1 FROM battletag_toonhandle_lookup l WHERE l.toonhandle = p.toonhandle
               AND (p.battletag IS NULL OR l.battletag <> p.battletag)) AS handle_known,
       EXISTS (SELECT 1 FROM battletag_toonhandle_lookup l WHERE l.toonhandle = p.toonhandle
               AND lower(l.battletag) = lower(p.battletag)) AS case_only
FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM battletag_toonhandle_lookup l
                  WHERE l.toonhandle = p.toonhandle AND l.battletag = p.battletag)"""

RAW_DOCUMENT_QUARANTINE_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS source, replayid, {team} AS team, {hero} AS heroname, {stamp} AS updated_at,
       CASE WHEN doc IS NULL THEN 'null' WHEN NOT json_valid(doc) THEN 'malformed' ELSE 'not_object' END AS problem,
       length(doc)::INTEGER AS doc_chars
FROM {name} WHERE doc IS NULL OR NOT json_valid(doc) OR json_type(doc) <> 'OBJECT'"""
    for name, team, hero, stamp in (
        ("generalstats", "team", "heroname", "updated_at"),
        ("replayinfo", "NULL::SMALLINT", "NULL::VARCHAR", "updated_at"),
        ("players", "team", "heroname", "NULL::TIMESTAMP"),
        ("teamgeneralstats", "team", "NULL::VARCHAR", "NULL::TIMESTAMP"),
    )
)
