"""Reports on play activity: picks, active players, upload lag, match length, hero
pairings, map and mode mix, careers and renames.

Each report is a grouping over the raw or published tables.  Per-replay facts come
from the first parse of a replay, so a replay parsed again is counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arenastat.functions.json_text import parse_object
from arenastat.operators.enrich import PARTICIPANT_FACTS_SQL as _PARTICIPANTS
from arenastat.operators.enrich import REPLAY_FACTS_SQL as _REPLAYS
from arenastat.operators.enrich import (
    first_parse,
    json_integer,
    parse_participants,
    parse_replays,
    resolve_player_ids,
)

PICK = ["replayid", "team", "heroname"]


def _picks(generalstats: DataFrame) -> DataFrame:
    return generalstats.select(*PICK).distinct()


def hero_pick_counts_daily(generalstats: DataFrame, replayinfo: DataFrame) -> DataFrame:
    """Distinct hero appearances per match day and hero."""
    facts = first_parse(parse_replays(replayinfo)).select("replayid", "match_date")
    return (
        _picks(generalstats)
        .join(facts, "replayid")
        .filter(F.col("match_date").isNotNull())
        .groupBy(F.to_date("match_date").alias("match_day"), "heroname")
        .agg(F.count(F.lit(1)).alias("picks"))
    )


def daily_active_players(players: DataFrame, replayinfo: DataFrame, lookup: DataFrame) -> DataFrame:
    """Distinct persons, accounts and unresolved accounts per match day."""
    people = resolve_player_ids(parse_participants(players), lookup).select("replayid", "toonhandle", "player_id")
    days = parse_replays(replayinfo).filter(F.col("match_date").isNotNull()).select(
        "replayid", F.to_date("match_date").alias("match_day")
    ).distinct()
    return (
        people.join(days, "replayid")
        .groupBy("match_day")
        .agg(
            F.countDistinct(F.when(F.col("player_id") != -1, F.col("player_id"))).alias("persons"),
            F.countDistinct("toonhandle").alias("accounts"),
            F.countDistinct(F.when(F.col("player_id") == -1, F.col("toonhandle"))).alias("unresolved_accounts"),
        )
    )


LAG_BUCKETS = (
    ("under_1h", "INTERVAL 1 HOUR"),
    ("1h_1d", "INTERVAL 1 DAY"),
    ("1d_10d", "INTERVAL 10 DAYS"),
    ("10d_90d", "INTERVAL 90 DAYS"),
)


def upload_lag_distribution(generalstats: DataFrame, replayinfo: DataFrame) -> DataFrame:
    """Stat rows per upload day and lag bucket (upload stamp minus match start)."""
    facts = first_parse(parse_replays(replayinfo)).select("replayid", "match_date")
    up, start = F.col("updated_at"), F.col("match_date")
    bucket = F.when(start.isNull(), F.lit("unknown")).when(up < start, F.lit("negative"))
    for name, span in LAG_BUCKETS:
        bucket = bucket.when(up < start + F.expr(span), F.lit(name))
    bucket = bucket.otherwise(F.lit("over_90d"))
    return (
        generalstats.select("replayid", "updated_at")
        .join(facts, "replayid", "left")
        .groupBy(F.to_date("updated_at").alias("upload_day"), bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def hero_duration_averages(generalstats: DataFrame, replayinfo: DataFrame) -> DataFrame:
    """Mean match length in seconds per hero and map over distinct appearances."""
    facts = first_parse(parse_replays(replayinfo)).filter(
        F.col("mapname").isNotNull() & F.col("gameloops").isNotNull()
    ).select("replayid", "mapname", "gameloops")
    return (
        _picks(generalstats)
        .join(facts, "replayid")
        .groupBy("heroname", "mapname")
        .agg(
            F.count(F.lit(1)).alias("appearances"),
            F.avg(F.col("gameloops") / F.lit(16.0)).alias("avg_seconds"),
        )
    )


def decided_teams(generalstats: DataFrame, players: DataFrame) -> DataFrame:
    """Per decided team (replayid, team): its sorted distinct heroes and whether it won.

    A team won when some participant row has result 1, lost when some has 2 and none 1.
    A team holds at most one row per hero, so the hero array is bounded by the hero
    dimension.
    """
    results = (
        parse_participants(players)
        .groupBy("replayid", "team")
        .agg(
            F.max(F.col("gameresult") == 1).alias("_won"),
            F.max(F.col("gameresult") == 2).alias("_lost"),
        )
        .filter(F.col("_won") | F.col("_lost"))
        .select("replayid", "team", F.col("_won").alias("won"))
    )
    heroes = generalstats.groupBy("replayid", "team").agg(
        F.array_sort(F.collect_set("heroname")).alias("heroes")
    )
    return heroes.join(results, ["replayid", "team"])


def hero_pair_synergy(generalstats: DataFrame, players: DataFrame) -> DataFrame:
    """Games and wins of each unordered hero pair on one decided team."""
    teams = decided_teams(generalstats, players)
    pairs = F.flatten(
        F.transform(
            F.col("heroes"),
            lambda a, i: F.transform(
                F.slice(F.col("heroes"), i + 2, F.greatest(F.size("heroes"), F.lit(1))),
                lambda b: F.struct(a.alias("hero_a"), b.alias("hero_b")),
            ),
        )
    )
    return (
        teams.select("won", F.explode(pairs).alias("_p"))
        .groupBy("_p.hero_a", "_p.hero_b")
        .agg(F.count(F.lit(1)).alias("games"), F.count_if("won").alias("wins"))
        .withColumn("winrate", (F.col("wins") / F.col("games")).cast("double"))
    )


def hero_matchups(generalstats: DataFrame, players: DataFrame) -> DataFrame:
    """Games and wins of each hero on a decided team against each hero of the other team."""
    teams = decided_teams(generalstats, players)
    rosters = generalstats.groupBy("replayid", "team").agg(
        F.array_sort(F.collect_set("heroname")).alias("opponents")
    ).withColumnRenamed("team", "_other")
    faced = teams.join(rosters, "replayid").filter(F.col("team") != F.col("_other"))
    return (
        faced.select("won", F.explode("heroes").alias("hero"), "opponents")
        .select("won", "hero", F.explode("opponents").alias("opponent"))
        .groupBy("hero", "opponent")
        .agg(F.count(F.lit(1)).alias("games"), F.count_if("won").alias("wins"))
        .withColumn("winrate", (F.col("wins") / F.col("games")).cast("double"))
    )


def hero_map_winrate_by_version(players: DataFrame, replayinfo: DataFrame) -> DataFrame:
    """Win rate per lower-cased hero, map and game version over decided participants."""
    decided = (
        parse_participants(players)
        .filter(F.col("gameresult").isin(1, 2))
        .select("replayid", "team", F.lower("heroname").alias("heroname"), "gameresult")
        .distinct()
    )
    facts = (
        parse_replays(replayinfo)
        .filter(F.col("mapname").isNotNull() & F.col("gameversion").isNotNull())
        .select("replayid", "mapname", "gameversion")
        .distinct()
    )
    return (
        decided.join(facts, "replayid")
        .groupBy("heroname", "mapname", "gameversion")
        .agg(F.count(F.lit(1)).alias("games"), F.count_if(F.col("gameresult") == 1).alias("wins"))
        .withColumn("winrate", (F.col("wins") / F.col("games")).cast("double"))
    )


def hero_role_winrates(players: DataFrame, replayinfo: DataFrame, heroes: DataFrame) -> DataFrame:
    """Win rate per hero role, map and game type over decided participants.

    A decided participant (result 1 or 2) counts once per replay, team and lower-cased
    hero.  Heroes join the hero dimension by lower-cased name; a hero the dimension
    lacks counts under role ``unknown`` so that no decided game is lost.  The dimension
    side is a small aggregate, so adaptive execution broadcasts it from its measured size.
    """
    decided = (
        parse_participants(players)
        .filter(F.col("gameresult").isin(1, 2))
        .select("replayid", "team", F.lower("heroname").alias("_hero"), "gameresult")
        .distinct()
    )
    roles = heroes.groupBy(F.lower("name").alias("_hero")).agg(F.min("role").alias("role"))
    facts = (
        first_parse(parse_replays(replayinfo))
        .filter(F.col("mapname").isNotNull() & F.col("gametype").isNotNull())
        .select("replayid", "mapname", "gametype")
    )
    return (
        decided.join(facts, "replayid")
        .join(roles, "_hero", "left")
        .groupBy(F.coalesce("role", F.lit("unknown")).alias("role"), "mapname", "gametype")
        .agg(F.count(F.lit(1)).alias("games"), F.count_if(F.col("gameresult") == 1).alias("wins"))
        .withColumn("winrate", (F.col("wins") / F.col("games")).cast("double"))
    )


def team_level_outcomes(teamgeneralstats: DataFrame, players: DataFrame) -> DataFrame:
    """How often the team with the higher level, or more structure experience, wins.

    Per decided match with exactly one winning and one losing team and a level for both:
    the level gap between the teams.  Per gap: games, wins of the higher-level team (and
    its share, undefined at gap 0) and wins of the team with more structure experience.
    Copies of a team document keep the greatest value of each field.
    """
    fields = parse_object(F.col("doc"))
    levels = (
        teamgeneralstats.select("replayid", "team", "doc", fields.alias("_f"))
        .filter(F.col("_f").isNotNull())
        .groupBy("replayid", "team")
        .agg(
            F.max(json_integer(F.col("doc"), F.col("_f"), "teamLevel", "int")).alias("level"),
            F.max(json_integer(F.col("doc"), F.col("_f"), "structureXp", "bigint")).alias("xp"),
        )
        .filter(F.col("level").isNotNull())
    )
    results = (
        parse_participants(players)
        .groupBy("replayid", "team")
        .agg(
            F.max(F.col("gameresult") == 1).alias("_won"),
            F.max(F.col("gameresult") == 2).alias("_lost"),
        )
        .filter(F.col("_won") | F.col("_lost"))
        .select("replayid", "team", F.col("_won").alias("won"))
    )
    won = F.col("won")
    games = (
        levels.join(results, ["replayid", "team"])
        .groupBy("replayid")
        .agg(
            F.count(F.lit(1)).alias("_teams"),
            F.count_if(won).alias("_winners"),
            F.max(F.when(won, F.col("level"))).alias("winner_level"),
            F.max(F.when(~won, F.col("level"))).alias("loser_level"),
            F.max(F.when(won, F.col("xp"))).alias("winner_xp"),
            F.max(F.when(~won, F.col("xp"))).alias("loser_xp"),
        )
        .filter((F.col("_teams") == 2) & (F.col("_winners") == 1))
    )
    gap = F.abs(F.col("winner_level") - F.col("loser_level"))
    return (
        games.groupBy(gap.alias("level_gap"))
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.count_if(F.col("winner_level") > F.col("loser_level")).alias("higher_level_wins"),
            F.count_if(F.col("winner_xp") > F.col("loser_xp")).alias("more_xp_wins"),
        )
        .withColumn(
            "higher_level_win_rate",
            F.when(F.col("level_gap") > 0, (F.col("higher_level_wins") / F.col("games")).cast("double")),
        )
    )


def player_career_totals(table: DataFrame) -> DataFrame:
    """Lifetime metric totals per resolved person over the published player stats table."""
    return (
        table.filter(F.col("player_id") != -1)
        .groupBy("player_id", "metric")
        .agg(
            F.sum("value").cast("bigint").alias("total"),
            F.sum("games").cast("bigint").alias("games"),
            F.countDistinct("toonhandle").alias("accounts"),
        )
    )


def player_rename_history(players: DataFrame, replayinfo: DataFrame) -> DataFrame:
    """Accounts seen under several tags, with first and last match per tag."""
    seen = (
        parse_participants(players)
        .filter(F.col("toonhandle").isNotNull() & F.col("battletag").isNotNull())
        .select("replayid", "toonhandle", "battletag")
        .join(
            parse_replays(replayinfo).filter(F.col("match_date").isNotNull()).select("replayid", "match_date"),
            "replayid",
        )
    )
    per_tag = seen.groupBy("toonhandle", "battletag").agg(
        F.min("match_date").alias("first_seen"),
        F.max("match_date").alias("last_seen"),
        F.countDistinct("replayid").alias("n_games"),
    )
    tags = F.count(F.lit(1)).over(Window.partitionBy("toonhandle"))
    return per_tag.withColumn("_tags", tags).filter(F.col("_tags") >= 2).drop("_tags")


def map_gametype_mix(replayinfo: DataFrame) -> DataFrame:
    """Matches per month, map (surrounding white space removed) and game type."""
    facts = first_parse(parse_replays(replayinfo)).filter(F.col("match_date").isNotNull())
    return facts.groupBy(
        F.trunc("match_date", "month").alias("month"),
        F.regexp_replace("mapname", r"^\s+|\s+$", "").alias("mapname"),
        "gametype",
    ).agg(F.count(F.lit(1)).alias("n_matches"))


def late_data_touched_keys(batch: DataFrame, ds, key: list[str]) -> DataFrame:
    """Match days older than the day before ``ds`` that one day's batch writes to."""
    import datetime as dt

    from arenastat.functions.timeparse import as_date

    before = as_date(ds) - dt.timedelta(days=1)
    late = batch.filter(F.col("match_date").isNotNull() & (F.to_date("match_date") < F.lit(before)))
    per_key = late.groupBy(F.to_date("match_date").alias("match_day"), *key).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_key.groupBy("match_day").agg(
        F.count(F.lit(1)).alias("n_keys"), F.sum("_n").cast("bigint").alias("n_rows")
    )


# Reference SQL (DuckDB) for the reports, written independently of the DataFrame code.

HERO_PICK_COUNTS_DAILY_SQL = "WITH " + _REPLAYS + """,
picks AS (SELECT DISTINCT replayid, team, heroname FROM generalstats)
SELECT CAST(r.match_date AS DATE) AS match_day, p.heroname, count(*) AS picks
FROM picks p JOIN first_replay r USING (replayid)
WHERE r.match_date IS NOT NULL GROUP BY ALL"""

DAILY_ACTIVE_PLAYERS_SQL = "WITH " + _REPLAYS + ", " + _PARTICIPANTS + """,
resolved AS (
  SELECT p.replayid, p.toonhandle, coalesce(l.player_id, -1) AS player_id
  FROM participant_facts p
  LEFT JOIN battletag_toonhandle_lookup l ON l.battletag = p.battletag AND l.toonhandle = p.toonhandle
)
SELECT CAST(r.match_date AS DATE) AS match_day,
       count(DISTINCT CASE WHEN x.player_id <> -1 THEN x.player_id END) AS persons,
       count(DISTINCT x.toonhandle) AS accounts,
       count(DISTINCT CASE WHEN x.player_id = -1 THEN x.toonhandle END) AS unresolved_accounts
FROM resolved x JOIN replay_facts r USING (replayid)
WHERE r.match_date IS NOT NULL GROUP BY 1"""

UPLOAD_LAG_DISTRIBUTION_SQL = "WITH " + _REPLAYS + """
SELECT CAST(g.updated_at AS DATE) AS upload_day,
       CASE WHEN r.match_date IS NULL THEN 'unknown'
            WHEN g.updated_at < r.match_date THEN 'negative'
            WHEN g.updated_at < r.match_date + INTERVAL 1 HOUR THEN 'under_1h'
            WHEN g.updated_at < r.match_date + INTERVAL 1 DAY THEN '1h_1d'
            WHEN g.updated_at < r.match_date + INTERVAL 10 DAY THEN '1d_10d'
            WHEN g.updated_at < r.match_date + INTERVAL 90 DAY THEN '10d_90d'
            ELSE 'over_90d' END AS bucket,
       count(*) AS n_rows
FROM generalstats g LEFT JOIN first_replay r USING (replayid)
GROUP BY ALL"""

HERO_DURATION_AVERAGES_SQL = "WITH " + _REPLAYS + """,
picks AS (SELECT DISTINCT replayid, team, heroname FROM generalstats)
SELECT p.heroname, r.mapname, count(*) AS appearances, avg(r.gameloops / 16.0) AS avg_seconds
FROM picks p JOIN first_replay r USING (replayid)
WHERE r.mapname IS NOT NULL AND r.gameloops IS NOT NULL GROUP BY ALL"""

_DECIDED_TEAMS_SQL = _PARTICIPANTS + """,
results AS (
  SELECT replayid, team, bool_or(gameresult = 1) AS won, bool_or(gameresult = 2) AS lost
  FROM participant_facts GROUP BY ALL
),
team_heroes AS (SELECT DISTINCT replayid, team, heroname FROM generalstats),
decided AS (
  SELECT t.replayid, t.team, t.heroname, coalesce(r.won, false) AS won
  FROM team_heroes t JOIN results r USING (replayid, team)
  WHERE coalesce(r.won, false) OR coalesce(r.lost, false)
)"""

HERO_PAIR_SYNERGY_SQL = "WITH " + _DECIDED_TEAMS_SQL + """
SELECT a.heroname AS hero_a, b.heroname AS hero_b, count(*) AS games,
       count(*) FILTER (WHERE a.won) AS wins,
       (count(*) FILTER (WHERE a.won))::DOUBLE / count(*) AS winrate
FROM decided a JOIN decided b ON a.replayid = b.replayid AND a.team = b.team AND a.heroname < b.heroname
GROUP BY ALL"""

HERO_MATCHUPS_SQL = "WITH " + _DECIDED_TEAMS_SQL + """
SELECT a.heroname AS hero, b.heroname AS opponent, count(*) AS games,
       count(*) FILTER (WHERE a.won) AS wins,
       (count(*) FILTER (WHERE a.won))::DOUBLE / count(*) AS winrate
FROM decided a JOIN team_heroes b ON a.replayid = b.replayid AND a.team <> b.team
GROUP BY ALL"""

HERO_MAP_WINRATE_BY_VERSION_SQL = "WITH " + _REPLAYS + ", " + _PARTICIPANTS + """,
decided AS (SELECT DISTINCT replayid, team, lower(heroname) AS heroname, gameresult FROM participant_facts WHERE gameresult IN (1, 2)),
facts AS (SELECT DISTINCT replayid, mapname, gameversion FROM replay_facts WHERE mapname IS NOT NULL AND gameversion IS NOT NULL)
SELECT d.heroname, f.mapname, f.gameversion, count(*) AS games,
       count(*) FILTER (WHERE d.gameresult = 1) AS wins,
       (count(*) FILTER (WHERE d.gameresult = 1))::DOUBLE / count(*) AS winrate
FROM decided d JOIN facts f USING (replayid) GROUP BY ALL"""

PLAYER_RENAME_HISTORY_SQL = "WITH " + _REPLAYS + ", " + _PARTICIPANTS + """,
seen AS (
  SELECT p.replayid, p.toonhandle, p.battletag, r.match_date
  FROM participant_facts p JOIN replay_facts r USING (replayid)
  WHERE p.toonhandle IS NOT NULL AND p.battletag IS NOT NULL AND r.match_date IS NOT NULL
),
per_tag AS (
  SELECT toonhandle, battletag, min(match_date) AS first_seen, max(match_date) AS last_seen,
         count(DISTINCT replayid) AS n_games
  FROM seen GROUP BY ALL
)
SELECT * FROM per_tag
WHERE toonhandle IN (SELECT toonhandle FROM per_tag GROUP BY 1 HAVING count(*) >= 2)"""

MAP_GAMETYPE_MIX_SQL = "WITH " + _REPLAYS + """
SELECT CAST(date_trunc('month', match_date) AS DATE) AS month,
       regexp_replace(mapname, '^\\s+|\\s+$', '', 'g') AS mapname, gametype, count(*) AS n_matches
FROM first_replay WHERE match_date IS NOT NULL GROUP BY ALL"""

HERO_ROLE_WINRATES_SQL = "WITH " + _REPLAYS + ", " + _PARTICIPANTS + """,
decided AS (SELECT DISTINCT replayid, team, lower(heroname) AS hero, gameresult FROM participant_facts WHERE gameresult IN (1, 2)),
roles AS (SELECT lower(name) AS hero, min(role) AS role FROM heroes GROUP BY 1)
SELECT coalesce(r.role, 'unknown') AS role, f.mapname, f.gametype, count(*) AS games,
       count(*) FILTER (WHERE d.gameresult = 1) AS wins,
       (count(*) FILTER (WHERE d.gameresult = 1))::DOUBLE / count(*) AS winrate
FROM decided d JOIN first_replay f USING (replayid) LEFT JOIN roles r ON r.hero = d.hero
WHERE f.mapname IS NOT NULL AND f.gametype IS NOT NULL
GROUP BY ALL"""


def _team_integer_sql(key: str, type_name: str) -> str:
    path = f"'$.{key}'"
    return f"""CASE WHEN json_type(doc, {path}) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(doc, {path}) AS {type_name})
              WHEN json_type(doc, {path}) = 'VARCHAR' AND regexp_full_match(json_extract_string(doc, {path}), '[0-9]+')
                   THEN TRY_CAST(json_extract_string(doc, {path}) AS {type_name}) END"""


TEAM_LEVEL_OUTCOMES_SQL = "WITH " + _PARTICIPANTS + """,
results AS (
  SELECT replayid, team, bool_or(gameresult = 1) AS won, bool_or(gameresult = 2) AS lost
  FROM participant_facts GROUP BY ALL
),
levels AS (
  SELECT replayid, team, max(""" + _team_integer_sql("teamLevel", "INTEGER") + """) AS level,
         max(""" + _team_integer_sql("structureXp", "BIGINT") + """) AS xp
  FROM teamgeneralstats WHERE json_valid(doc) AND json_type(doc) = 'OBJECT' GROUP BY ALL
),
sides AS (
  SELECT l.replayid, l.level, l.xp, coalesce(r.won, false) AS won
  FROM levels l JOIN results r USING (replayid, team)
  WHERE l.level IS NOT NULL AND (coalesce(r.won, false) OR coalesce(r.lost, false))
),
games AS (
  SELECT replayid,
         max(level) FILTER (WHERE won) AS winner_level, max(level) FILTER (WHERE NOT won) AS loser_level,
         max(xp) FILTER (WHERE won) AS winner_xp, max(xp) FILTER (WHERE NOT won) AS loser_xp
  FROM sides GROUP BY replayid
  HAVING count(*) = 2 AND count(*) FILTER (WHERE won) = 1
)
SELECT abs(winner_level - loser_level) AS level_gap, count(*) AS games,
       count(*) FILTER (WHERE winner_level > loser_level) AS higher_level_wins,
       count(*) FILTER (WHERE winner_xp > loser_xp) AS more_xp_wins,
       CASE WHEN abs(winner_level - loser_level) > 0
            THEN (count(*) FILTER (WHERE winner_level > loser_level))::DOUBLE / count(*) END AS higher_level_win_rate
FROM games GROUP BY 1"""
