"""Give persons who ask for it a copy of all that is stored about their accounts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenastat.functions.json_text import parse_object
from arenastat.plans import daily
from arenastat.session import configure, scratch_path
from arenastat.sinks.store import TableStore, new_run_id
from arenastat.sources.raw import RawTables, load_raw

# A copy keeps nulls and microseconds.
RECORD_FORMAT = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
OWNER = ["player_id", "toonhandle"]
APPEARANCE = ["replayid", "team", "hero"]


def _records(rows: DataFrame, *keys) -> DataFrame:
    """Each row as JSON text, beside the columns that tell whose it is."""
    return rows.select(*keys, F.to_json(F.struct(*rows.columns), RECORD_FORMAT).alias("record"))


def stored_about(store: TableStore, raw: RawTables, persons: Iterable[int]) -> DataFrame:
    """(player_id, toonhandle, source, record): every stored row of the persons' accounts.

    A person's accounts are those that the identity map gives them under any tag; their rows
    count whatever person they were stored with.  Stat documents belong to the account that
    played the hero, also when they can't be read.  Repeated rows come as often as they are
    stored, an account of two persons comes for both, and unknown persons have no rows.
    """
    # Few accounts with few matches, so these go to the tables, not the tables to them.
    owners = F.broadcast(raw.lookup.filter(F.col("player_id").isin(*persons)).select(*OWNER).dropna().distinct())
    hero = F.lower("heroname").alias("hero")
    handle = parse_object(F.col("doc"))["toonHandle"].alias("toonhandle")
    people = _records(raw.players, handle, "replayid", "team", hero).join(owners, "toonhandle")
    played = F.broadcast(people.select(*OWNER, *APPEARANCE).distinct())
    found = {
        "players": people,
        "generalstats": _records(raw.generalstats, "replayid", "team", hero).join(played, APPEARANCE),
    }
    by_account = {
        "battletag_toonhandle_lookup": raw.lookup,
        daily.PLAYER_STATS: daily.published_player_stats(store),
        daily.PLAYER_DAY_FACTS: daily.published_player_day_facts(store),
        "player_trailing_winrates": store.read_current("player_trailing_winrates"),
    }
    found |= {name: _records(rows, "toonhandle").join(owners, "toonhandle") for name, rows in by_account.items()}
    return reduce(DataFrame.unionByName, (rows.select(*OWNER, F.lit(name).alias("source"), "record") for name, rows in found.items()))


def export_persons(store: TableStore, raw: RawTables, persons: Iterable[int]) -> DataFrame:
    """Write what is stored about each person to a folder of their own under ``exports``; returns all rows."""
    rows = stored_about(store, raw, persons)
    folder = f"exports/{new_run_id()}"
    rows.hint("rebalance", "player_id").write.partitionBy("player_id").parquet(f"{store.root}/{folder}")
    return store.read_folder(folder, rows.schema).select(*rows.columns)


def player_data_export(spark: SparkSession, base: str, ds=dt.date(2026, 3, 26), persons=(1, 2, 3), root: str | None = None) -> DataFrame:
    """Refresh the published tables for day ``ds``, then export all that is stored about ``persons``."""
    configure(spark)
    store, raw = TableStore(spark, root or scratch_path(spark, "tables")), load_raw(spark, base)
    daily.daily_refresh_run(store, raw, ds)
    return export_persons(store, raw, persons)
