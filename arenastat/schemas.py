"""Declared schemas of the raw tables and the tracked-metric allow-list."""

from pyspark.sql.types import (
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

GENERALSTATS = StructType(
    [
        StructField("replayid", StringType(), False),
        StructField("team", ShortType(), False),
        StructField("heroname", StringType(), False),
        StructField("updated_at", TimestampNTZType(), False),
        StructField("doc", StringType(), True),
    ]
)

REPLAYINFO = StructType(
    [
        StructField("replayid", StringType(), False),
        StructField("updated_at", TimestampNTZType(), False),
        StructField("doc", StringType(), True),
    ]
)

PLAYERS = StructType(
    [
        StructField("replayid", StringType(), False),
        StructField("team", ShortType(), False),
        StructField("heroname", StringType(), False),
        StructField("doc", StringType(), False),
    ]
)

TEAMGENERALSTATS = StructType(
    [
        StructField("replayid", StringType(), False),
        StructField("team", ShortType(), False),
        StructField("doc", StringType(), False),
    ]
)

IDENTITY_LOOKUP = StructType(
    [
        StructField("battletag", StringType(), False),
        StructField("toonhandle", StringType(), False),
        StructField("player_id", LongType(), False),
    ]
)

HEROES = StructType(
    [
        StructField("name", StringType(), False),
        StructField("attrib_name", StringType(), True),
        StructField("role", StringType(), False),
    ]
)

RAW_SCHEMAS = {
    "generalstats": GENERALSTATS,
    "replayinfo": REPLAYINFO,
    "players": PLAYERS,
    "teamgeneralstats": TEAMGENERALSTATS,
    "battletag_toonhandle_lookup": IDENTITY_LOOKUP,
    "heroes": HEROES,
}

# Raw stat-document keys the jobs keep, compared after lower-casing the key.
TRACKED_METRICS = (
    "cursedamagedone", "damagetaken", "deathcount", "deaths", "endofmatchawardmvpboolean",
    "escapesperformed", "experiencecontribution", "fortsdestroyed", "gamescore", "healing",
    "herodamage", "highestkillstreak", "killcount", "killcountbuildings", "killcountminions",
    "killcountneutral", "level", "merccampcaptures", "metaexperience", "miniondamage",
    "onfiretimeonfire", "outnumbereddeaths", "playsassassin", "playsdiablo", "playsfemale",
    "playsmale", "playsspecialist", "playsstarcraft", "playssupport", "playswarcraft",
    "playswarrior", "protectiongiventoallies", "regenglobestaken", "regenmasterstacks",
    "secondsdead", "selfhealing", "siegedamage", "solodeathscount", "solokill",
    "structuredamage", "summondamage", "takedowns", "teamfightdamagetaken",
    "teamfightescapesperformed", "teamfighthealingdone", "teamfightherodamage",
    "timeccdenemyheroes", "timerootingenemyheroes", "timesilencingenemyheroes",
    "timespentdead", "timestunningenemyheroes", "totaloutdmg", "townkills",
    "vengeancesperformed", "watchtowercaptures", "winsassassin", "winsdiablo", "winsfemale",
    "winsmale", "winsspecialist", "winsstarcraft", "winssupport", "winswarcraft", "winswarrior",
)

# Metrics the jobs derive from match and participant documents rather than read raw.
DERIVED_METRICS = ("match_won", "match_lost", "match_undecided", "match_duration")

# Largest accepted raw metric value is one below this bound.
VALUE_CEILING = 2147483647

# Published column widths in characters.
COLUMN_WIDTHS = {
    "toonhandle": 64,
    "battletag": 64,
    "name": 50,
    "mapname": 64,
    "heroname": 30,
}

# The published player stats table.
PLAYER_STATS_TABLE = """
match_date TIMESTAMP_NTZ, player_id BIGINT, toonhandle STRING, battletag STRING, name STRING,
mapname STRING, gameversion INT, gametype STRING, heroname STRING, metric STRING, value BIGINT,
games BIGINT, process_date DATE"""

# Batches of the published player tables, as their day ledgers hold them.  Player stats have the
# metrics of a match in one row, as entries; older batches have a row for each metric.
PLAYER_STATS_BATCH = f"""
{PLAYER_STATS_TABLE}, run_id STRING, entries ARRAY<STRUCT<metric: STRING, value: BIGINT, games: BIGINT>>"""
PLAYER_DAY_FACTS_BATCH = """
player_id BIGINT, toonhandle STRING, battletag STRING, name STRING, mapname STRING,
gameversion INT, match_date DATE, process_date DATE, heroname STRING, stats MAP<STRING, BIGINT>,
games BIGINT, gametype STRING, run_id STRING"""

# The published player-day facts table.
PLAYER_DAY_FACTS_TABLE = PLAYER_DAY_FACTS_BATCH.replace(", run_id STRING", "")

# Day sums of the player stats, from which the trailing windows are added up.
HERO_DAY_SUMS = "heroname STRING, mapname STRING, metric STRING, day DATE, value BIGINT, day_rows BIGINT"
WINRATE_DAY_SUMS = f"toonhandle STRING, gametype STRING, gameversion INT, {HERO_DAY_SUMS}"

# What each loaded day was made from, as arenastat.operators.day_inputs condenses it.
DAY_INPUTS = """
replayid STRING, stat_rows DECIMAL(38,0), match_rows DECIMAL(38,0), participant_rows DECIMAL(38,0),
process_date DATE, run_id STRING"""
