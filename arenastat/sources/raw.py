"""Read the six raw tables with their declared schemas.

Each table is one Parquet dataset ``<base>/<name>.parquet``.  Reading with an explicit
schema avoids schema inference over the whole dataset and keeps column types stable
(``team`` smallint, ``updated_at`` timestamp_ntz) however the files were written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from arenastat.schemas import RAW_SCHEMAS
from arenastat.session import STAT_TABLES_CONF, configure


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One raw table by name, read with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{base.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class RawTables:
    """The raw inputs of the daily jobs, as lazily read DataFrames."""

    generalstats: DataFrame
    replayinfo: DataFrame
    players: DataFrame
    teamgeneralstats: DataFrame
    lookup: DataFrame
    heroes: DataFrame


def load_raw(spark: SparkSession, base: str) -> RawTables:
    """All raw tables under ``base``, in a session set up for them."""
    configure(spark, STAT_TABLES_CONF)
    return RawTables(
        generalstats=read_table(spark, base, "generalstats"),
        replayinfo=read_table(spark, base, "replayinfo"),
        players=read_table(spark, base, "players"),
        teamgeneralstats=read_table(spark, base, "teamgeneralstats"),
        lookup=read_table(spark, base, "battletag_toonhandle_lookup"),
        heroes=read_table(spark, base, "heroes"),
    )
