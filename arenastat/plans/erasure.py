"""Erase persons who ask for it from the published tables, for good.

The accounts go to a list in the store that every later load obeys.  Days that hold rows of them
are written again without these rows, and so are the match months that rest on those days, so all
other rows stay as they are.  Everything switches in one commit.

Older files stay where they are, since files of earlier runs are the operator's to delete:
``files_with_erased_accounts`` names those that do.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenastat.plans import daily
from arenastat.schemas import PLAYER_DAY_FACTS_BATCH, PLAYER_STATS_BATCH
from arenastat.session import configure, scratch_path
from arenastat.sinks.store import ACCOUNTS, TableStore, new_run_id
from arenastat.sources.raw import RawTables, load_raw

WINRATES = "player_trailing_winrates"
# Snapshots that name accounts.
SNAPSHOTS = (WINRATES, "null_key_rows", daily.PLAYER_STATS_CHANGES)


def accounts_of(raw: RawTables, persons: Iterable[int]) -> DataFrame:
    """(toonhandle): every account that the identity map gives one of these persons, under any tag."""
    return raw.lookup.filter(F.col("player_id").isin(*persons)).select("toonhandle").dropna().distinct()


def _rewrite_days(store: TableStore, table: str, schema) -> None:
    """Write the days with rows of erased accounts again, without these rows."""
    ledger = store.ledger(table, schema)
    days = [r[0] for r in store.erased_rows(ledger).select("process_date").distinct().collect()]
    if days:
        run_id = new_run_id()
        kept = store.without_erased(ledger.filter(F.col("process_date").isin(days)))
        store.write_days(table, kept.drop("run_id"), run_id)
        store.mark_done(table, days, run_id)


def erase_persons(store: TableStore, raw: RawTables, persons: Iterable[int]) -> DataFrame:
    """Erase persons' accounts from all published tables and keep later loads from adding them.

    Rows go by account, whatever person they were stored with.  Returns rows_before, rows_removed
    and rows_after for each of the three player tables.
    """
    def tables() -> dict[str, DataFrame | None]:
        return {
            daily.PLAYER_STATS: daily.published_player_stats(store),
            daily.PLAYER_DAY_FACTS: daily.published_player_day_facts(store),
            WINRATES: store.read_current(WINRATES),
        }

    before = {name: rows.count() if rows is not None else 0 for name, rows in tables().items()}
    store.erase_accounts(accounts_of(raw, persons))
    _rewrite_days(store, daily.PLAYER_STATS, PLAYER_STATS_BATCH)
    _rewrite_days(store, daily.PLAYER_DAY_FACTS, PLAYER_DAY_FACTS_BATCH)
    versions = daily.rewrite_player_stats(store) | daily.rewrite_player_day_facts(store)
    for name in SNAPSHOTS:
        rows = store.read_current(name)
        if rows is not None:
            versions[name] = store.write_version(name, store.without_erased(rows))
    store.publish(versions)
    after = {name: rows.count() if rows is not None else 0 for name, rows in tables().items()}
    counts = [(name, n, n - after[name], after[name]) for name, n in before.items()]
    return store.spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint")


def files_with_erased_accounts(store: TableStore) -> DataFrame:
    """(file): files of the store that still hold rows of erased accounts.

    No current table reads them; they are what earlier versions, days and staging left behind.
    """
    rows = None
    for folder in ("ledger", "versions", "staging"):
        files = store.read_folder(folder, ACCOUNTS, recursiveFileLookup="true")
        if files.inputFiles():
            found = store.erased_rows(files.select("toonhandle", F.col("_metadata.file_path").alias("file"))).select("file")
            rows = found if rows is None else rows.unionByName(found)
    return rows.distinct() if rows is not None else store.spark.createDataFrame([], "file string")


def player_erasure(spark: SparkSession, base: str, ds=dt.date(2026, 3, 26), persons=(1, 2, 3), root: str | None = None) -> DataFrame:
    """Refresh the published tables for day ``ds``, then erase ``persons`` from them."""
    configure(spark)
    store, raw = TableStore(spark, root or scratch_path(spark, "tables")), load_raw(spark, base)
    daily.daily_refresh_run(store, raw, ds)
    return erase_persons(store, raw, persons)
