"""Upload-day slicing and the unpivot of stat documents into long metric rows.

Every daily job reads ``generalstats`` by upload stamp.  A row belongs to upload day
``d`` when its stamp lies in ``[d 00:00:00, d 23:59:59.999]``; stamps later in that
last millisecond belong to no day.  Slices carry ``process_date`` (the upload day), so
one DataFrame can hold any range of days and every later grouping keeps days apart:
a range of days is one Spark job instead of one job per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenastat.functions.json_text import (
    digits_at_least,
    is_digit_text,
    last_occurrence,
    object_entries,
    parse_object,
)
from arenastat.functions.timeparse import day_bounds, in_no_day
from arenastat.schemas import TRACKED_METRICS, VALUE_CEILING

STAT_KEY = ["replayid", "team", "heroname", "updated_at"]


def upload_slice(
    generalstats: DataFrame,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """Rows uploaded on days start..end (both included), with ``process_date``.

    ``start=None`` takes every day up to ``end`` (every day when both are None).  The stamp filter is a range on a literal, so it is
    pushed into the Parquet scan.
    """
    if start is None:
        rows = generalstats.filter(~in_no_day(F.col("updated_at")))
        if end is not None:
            rows = rows.filter(F.col("updated_at") <= day_bounds(end)[1])
    else:
        lo, hi = day_bounds(start, end)
        rows = generalstats.filter(F.col("updated_at").between(lo, hi) & ~in_no_day(F.col("updated_at")))
    return rows.withColumn("process_date", F.to_date("updated_at"))


def day_slice(generalstats: DataFrame, ds: dt.date | str) -> DataFrame:
    """The five raw columns of the rows uploaded on day ``ds``, repeats kept."""
    return upload_slice(generalstats, ds).drop("process_date")


def _tracked(entries: Column) -> Column:
    return F.filter(entries, lambda e: F.lower(e["key"]).isin(*TRACKED_METRICS))


def _verdict(entry: Column) -> Column:
    """NULL for a valid entry, else 'not_digits' or 'too_large'."""
    text = entry["value"]
    return F.when(~is_digit_text(text), F.lit("not_digits")).when(
        digits_at_least(text, VALUE_CEILING), F.lit("too_large")
    )


def with_judged_entries(rows: DataFrame, name: str = "_judged") -> DataFrame:
    """Add ``array<struct<key,value,reason>>``: tracked entries (last exact duplicate kept)
    with their verdicts.

    The document is parsed once into a column in its own projection; the array
    functions then work on that column, so no element re-parses the document.
    """
    staged = rows.select(
        "*",
        _tracked(object_entries(F.col("doc"))).alias("_tracked"),
    )
    deduped = staged.select("*", last_occurrence(F.col("_tracked")).alias("_last"))
    judged = F.transform(
        F.col("_last"),
        lambda e: F.struct(
            e["key"].alias("key"),
            e["value"].alias("value"),
            _verdict(e).alias("reason"),
        ),
    )
    return deduped.select(*rows.columns, judged.alias(name))


def _judged_entries(rows: DataFrame) -> DataFrame:
    """One row per tracked entry with its verdict: reason NULL when the entry is valid.

    Entries are exploded first and judged with plain column expressions, which Spark
    compiles; the lambda-based last-occurrence pass runs only for the rare documents
    that repeat a key exactly.
    """
    carry = [c for c in rows.columns if c != "doc"]
    parsed = rows.select(*carry, parse_object(F.col("doc")).alias("_m"))
    keys = F.map_keys(F.col("_m"))
    entries = F.map_entries(F.col("_m"))
    unique = F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(last_occurrence(entries))
    # explode_outer keeps the optimizer from inferring a non-empty-array filter, which it
    # would push below the parse and so evaluate the parse twice.
    exploded = (
        parsed.select(*carry, F.explode_outer(unique).alias("_e"))
        .filter(F.col("_e").isNotNull() & F.lower(F.col("_e.key")).isin(*TRACKED_METRICS))
    )
    return exploded.select(
        *carry,
        F.col("_e.key").alias("raw_key"),
        F.col("_e.value").alias("raw_value"),
        _verdict(F.col("_e")).alias("reason"),
    )


def unpivot_metrics(rows: DataFrame) -> DataFrame:
    """Long metric rows of stat documents: lower-cased tracked key and whole-number value.

    Keeps values that are ASCII digits only and below 2147483647.  Null, malformed or
    non-object documents give no rows; repeated input rows each give their rows.
    Extra input columns (such as ``process_date``) are carried through.
    """
    judged = _judged_entries(rows).filter(F.col("reason").isNull())
    keep = [c for c in rows.columns if c != "doc"]
    return judged.select(
        *keep,
        F.lower("raw_key").alias("metric"),
        F.col("raw_value").cast("bigint").alias("value"),
    )


def pack_metrics(rows: DataFrame) -> DataFrame:
    """The documents that have rows in ``unpivot_metrics``, with these as ``metrics``, an array of
    (metric, value).  So a document's metrics stay one row until they are summed."""
    carry = [c for c in rows.columns if c != "doc"]
    parsed = rows.select(*carry, F.explode_outer(F.array(parse_object(F.col("doc")))).alias("_m"))
    keys, entries = F.map_keys("_m"), F.map_entries("_m")
    unique = F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(last_occurrence(entries))
    valid = F.filter(unique, lambda e: F.lower(e["key"]).isin(*TRACKED_METRICS) & _verdict(e).isNull())
    metrics = F.transform(
        valid, lambda e: F.struct(F.lower(e["key"]).alias("metric"), e["value"].cast("bigint").alias("value"))
    )
    # Behind a generator, as the parse: the filter would repeat both.
    return parsed.select(*carry, F.explode_outer(F.array(metrics)).alias("metrics")).filter(F.size("metrics") > 0)


def greatest_values(metrics: Column) -> Column:
    """Map of an array of (metric, value), with the greatest value of each metric."""
    def last_of_each(ordered: Column) -> Column:
        return F.filter(ordered, lambda e, i: ~F.get(ordered, i + 1)["metric"].eqNullSafe(e["metric"]))

    return F.map_from_entries(F.transform(F.array(F.array_sort(metrics)), last_of_each)[0])


def rejected_values(rows: DataFrame) -> DataFrame:
    """Tracked entries the unpivot drops, with ``reason`` 'not_digits' or 'too_large'."""
    return _judged_entries(rows).filter(F.col("reason").isNotNull())


def metric_unpivot(generalstats: DataFrame, ds: dt.date | str) -> DataFrame:
    """Valid tracked metric rows of one upload day."""
    return unpivot_metrics(day_slice(generalstats, ds))


def rejected_metric_values(generalstats: DataFrame, ds: dt.date | str) -> DataFrame:
    """Tracked entries of one upload day that the unpivot rejects, for the day's quarantine table."""
    return rejected_values(day_slice(generalstats, ds)).select(
        *STAT_KEY, "raw_key", "raw_value", "reason"
    )


def uploads_in_no_day(generalstats: DataFrame) -> DataFrame:
    """Per calendar date, rows stamped after 23:59:59.999 that no daily run picks up."""
    return (
        generalstats.filter(in_no_day(F.col("updated_at")))
        .groupBy(F.to_date("updated_at").alias("upload_day"))
        .agg(
            F.count(F.lit(1)).alias("lost_rows"),
            F.countDistinct("replayid").alias("lost_replays"),
        )
    )


def metric_key_case_collisions(generalstats: DataFrame, ds: dt.date | str) -> DataFrame:
    """Stat documents of one upload day holding two spellings of one tracked metric.

    Worked out inside each row with array functions, so no shuffle is needed.
    """
    judged = F.col("_judged")
    lowers = F.array_distinct(F.transform(judged, lambda e: F.lower(e["key"])))
    per_metric = F.transform(
        lowers,
        lambda k: F.struct(
            k.alias("metric"),
            F.array_sort(
                F.array_distinct(
                    F.transform(F.filter(judged, lambda e: F.lower(e["key"]) == k), lambda e: e["key"])
                )
            ).alias("raw_keys"),
            F.size(
                F.filter(judged, lambda e: (F.lower(e["key"]) == k) & e["reason"].isNull())
            ).alias("n_valid"),
        ),
    )
    collisions = F.filter(per_metric, lambda p: F.size(p["raw_keys"]) >= 2)
    return (
        with_judged_entries(day_slice(generalstats, ds))
        .select(*STAT_KEY, F.explode_outer(collisions).alias("_c"))
        .filter(F.col("_c").isNotNull())
        .select(*STAT_KEY, "_c.metric", "_c.raw_keys", F.col("_c.n_valid").cast("int").alias("n_valid"))
    )


def untracked_metric_keys(generalstats: DataFrame) -> DataFrame:
    """Profile of document keys outside the tracked list over all stat rows.

    Within a document, the first entry of each lower-cased key is flagged, so rows
    holding a key are counted without a distinct over row ids.
    """
    staged = generalstats.select(object_entries(F.col("doc")).alias("_entries"))
    entries = F.col("_entries")
    flagged = F.transform(
        entries,
        lambda e, i: F.struct(
            F.lower(e["key"]).alias("key_lower"),
            e["key"].alias("raw_key"),
            (
                is_digit_text(e["value"])
                & ~digits_at_least(e["value"], VALUE_CEILING)
            ).alias("valid"),
            (
                ~F.exists(F.slice(entries, 1, i), lambda x: F.lower(x["key"]) == F.lower(e["key"]))
            ).alias("first"),
        ),
    )
    untracked = F.filter(flagged, lambda e: ~e["key_lower"].isin(*TRACKED_METRICS))
    return (
        staged.select(F.explode_outer(untracked).alias("_e"))
        .filter(F.col("_e").isNotNull())
        .groupBy(F.col("_e.key_lower").alias("key_lower"))
        .agg(
            F.count_if(F.col("_e.first")).alias("n_docs"),
            F.countDistinct("_e.raw_key").alias("n_spellings"),
            F.count_if(F.col("_e.valid")).alias("n_digit_values"),
        )
    )


# Reference SQL (DuckDB) for the day slice of the default report day and the lost stamps.
UPLOAD_DAY_SLICE_SQL = """
SELECT replayid, team, heroname, updated_at, doc FROM generalstats
WHERE updated_at BETWEEN TIMESTAMP '2026-03-26 00:00:00' AND TIMESTAMP '2026-03-26 23:59:59.999'"""

UPLOADS_IN_NO_DAY_SQL = """
SELECT CAST(updated_at AS DATE) AS upload_day, count(*) AS lost_rows, count(DISTINCT replayid) AS lost_replays
FROM generalstats
WHERE updated_at > CAST(CAST(updated_at AS DATE) AS TIMESTAMP) + INTERVAL 86399999 MILLISECOND
GROUP BY 1"""


# Reference SQL (DuckDB) for the long metric rows, written from the table rules rather
# than from the DataFrame code.  {day_filter} selects the upload days of the run.
_METRIC_ROWS_SQL = r"""
sliced AS (
  SELECT row_number() OVER () AS rid, replayid, team, heroname, updated_at, doc,
         CAST(updated_at AS DATE) AS process_date
  FROM generalstats
  WHERE {day_filter}
    AND updated_at <= CAST(CAST(updated_at AS DATE) AS TIMESTAMP) + INTERVAL 86399999 MILLISECOND
    AND doc IS NOT NULL AND json_valid(doc) AND json_type(doc) = 'OBJECT'
),
entries AS (
  SELECT s.rid, s.replayid, s.team, s.heroname, s.updated_at, s.process_date, e.key, e.id,
         CASE WHEN e.type = 'VARCHAR' THEN e.value ->> '$' ELSE CAST(e.value AS VARCHAR) END AS txt
  FROM sliced s, json_each(s.doc) e
  WHERE lower(e.key) IN ({tracked})
),
last_entries AS (
  SELECT * FROM entries
  QUALIFY row_number() OVER (PARTITION BY rid, key ORDER BY id DESC) = 1
),
metric_rows AS (
  SELECT replayid, team, heroname, updated_at, process_date, lower(key) AS metric, CAST(txt AS BIGINT) AS value
  FROM last_entries
  WHERE regexp_full_match(txt, '[0-9]+') AND length(ltrim(txt, '0')) <= 10
    AND TRY_CAST(txt AS BIGINT) < 2147483647
)"""


def _tracked_list() -> str:
    return ", ".join(f"'{m}'" for m in TRACKED_METRICS)


def metric_rows_sql(day_filter: str) -> str:
    """CTE text ``sliced, entries, last_entries, metric_rows`` for the given day filter."""
    return _METRIC_ROWS_SQL.replace("{day_filter}", day_filter).replace("{tracked}", _tracked_list())


METRIC_UNPIVOT_SQL = "WITH " + metric_rows_sql(
    "updated_at BETWEEN TIMESTAMP '2026-03-26 00:00:00' AND TIMESTAMP '2026-03-26 23:59:59.999'"
) + """
SELECT replayid, team, heroname, updated_at, metric, value FROM metric_rows"""
