"""Jobs a user runs: each takes a session and the folder holding the raw tables.

Every job reads the raw tables with their declared schemas, builds its plan with
DataFrame operations and returns the result DataFrame without running it, so callers
choose the action (write, count, show).  Day parameters are dates or ISO text.

Ranges of upload days are computed in one Spark job: batches carry ``process_date``,
so grouping keeps days apart and the fold that the day-by-day upserts would produce is
one more aggregation, not a driver loop over days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenastat.functions.timeparse import as_date, as_timestamp
from arenastat.operators import (
    accounting,
    activity,
    bans,
    matches,
    parties,
    patches,
    percentiles,
    player_habits,
    quality,
    ratings,
    sketches,
    trailing,
)
from arenastat.operators.base import PLAYER_MATCH, enriched_documents, enriched_rows, person_documents
from arenastat.operators.enrich import (
    enrich_metric_rows,
    latest_replay_parse as _latest_replay_parse,
    parse_participants,
    parse_replays,
    replay_field_violations as _replay_field_violations,
    resolve_player_ids,
)
from arenastat.operators.outcomes import (
    match_duration as _match_duration,
    outcome_metrics as _outcome_metrics,
    participant_outcomes as _participant_outcomes,
)
from arenastat.operators.player_stats import (
    PLAYER_DAY_COLUMNS,
    PLAYER_STATS_COLUMNS,
    PLAYER_STATS_KEY,
    fold_player_day_facts,
    fold_player_stats,
    fold_player_stats_entries,
    key_complete,
    match_won_batches,
    player_day_entries,
    player_day_facts_batches,
    player_day_long as _player_day_long,
    player_stats_batches,
    player_stats_entries,
)
from arenastat.operators.unpivot import (
    day_slice,
    metric_key_case_collisions as _metric_key_case_collisions,
    metric_unpivot as _metric_unpivot,
    rejected_metric_values as _rejected_metric_values,
    unpivot_metrics,
    untracked_metric_keys as _untracked_metric_keys,
    upload_slice,
    uploads_in_no_day as _uploads_in_no_day,
)
from arenastat.session import checkpoint_root, configure, scratch_path
from arenastat.sinks.store import TableStore
from arenastat.sources.raw import load_raw, read_table

# Defaults of the report parameters: a busy upload day inside the season, the end of
# the season as the snapshot time, and the first week of March as a short range.
DEFAULT_DS = dt.date(2026, 3, 26)
DEFAULT_AS_OF = dt.datetime(2026, 7, 1)
DEFAULT_RANGE = (dt.date(2026, 3, 1), dt.date(2026, 3, 7))


def _raw(spark: SparkSession, base: str):
    return load_raw(configure(spark), base)


# -- upload-day slices and the unpivot ----------------------------------------------

def upload_day_slice(spark: SparkSession, base: str, ds=DEFAULT_DS) -> DataFrame:
    """Stat rows uploaded on ``ds``, all five columns, repeats kept."""
    return day_slice(_raw(spark, base).generalstats, ds)


def uploads_in_no_day(spark: SparkSession, base: str) -> DataFrame:
    """Per date, stat rows stamped after 23:59:59.999 that no daily run picks up."""
    return _uploads_in_no_day(_raw(spark, base).generalstats)


def metric_unpivot(spark: SparkSession, base: str, ds=DEFAULT_DS) -> DataFrame:
    """One row per valid tracked metric entry of the stat documents uploaded on ``ds``."""
    return _metric_unpivot(_raw(spark, base).generalstats, ds)


def rejected_metric_values(spark: SparkSession, base: str, ds=DEFAULT_DS) -> DataFrame:
    """Tracked entries of ``ds`` that the unpivot rejects, with the reason."""
    return _rejected_metric_values(_raw(spark, base).generalstats, ds)


def metric_key_case_collisions(spark: SparkSession, base: str, ds=DEFAULT_DS) -> DataFrame:
    """Stat documents of ``ds`` holding two case spellings of one tracked metric."""
    return _metric_key_case_collisions(_raw(spark, base).generalstats, ds)


def untracked_metric_keys(spark: SparkSession, base: str) -> DataFrame:
    """Profile of document keys outside the tracked list."""
    return _untracked_metric_keys(_raw(spark, base).generalstats)


# -- match and participant documents -----------------------------------------------

def replay_enrichment(spark: SparkSession, base: str) -> DataFrame:
    """Typed map, game type, loops, version and start time of each match document."""
    return parse_replays(_raw(spark, base).replayinfo)


def latest_replay_parse(spark: SparkSession, base: str) -> DataFrame:
    """The current parse of each replay."""
    return _latest_replay_parse(_raw(spark, base).replayinfo)


def replay_field_violations(spark: SparkSession, base: str) -> DataFrame:
    """Required match-document fields that are missing or of the wrong kind."""
    return _replay_field_violations(_raw(spark, base).replayinfo)


def participant_parse(spark: SparkSession, base: str) -> DataFrame:
    """Account handle, name, tag and result of each participant document."""
    return parse_participants(_raw(spark, base).players)


def player_id_resolution(spark: SparkSession, base: str) -> DataFrame:
    """Participants with their person id (-1 when the identity map has no entry)."""
    raw = _raw(spark, base)
    return resolve_player_ids(parse_participants(raw.players), raw.lookup).select(
        "replayid", "team", "heroname", "toonhandle", "battletag", "player_id"
    )


# -- one upload day of the player jobs ---------------------------------------------

def _day_base(spark: SparkSession, base: str, ds) -> DataFrame:
    raw = _raw(spark, base)
    return enriched_rows(raw, ds)


def metric_rows_enriched(spark: SparkSession, base: str, ds=DEFAULT_DS) -> DataFrame:
    """Valid metric rows of ``ds`` with their match and participant facts."""
    raw = _raw(spark, base)
    metrics = _metric_unpivot(raw.generalstats, ds).drop("updated_at")
    return enrich_metric_rows(metrics, parse_replays(raw.replayinfo), parse_participants(raw.players))


def outcome_metrics(spark: SparkSession, base: str, ds=DEFAULT_DS) -> DataFrame:
    """Won, lost and undecided rows of ``ds``, once per match across replay ids."""
    return _outcome_metrics(_day_base(spark, base, ds)).drop("process_date")


def match_duration(spark: SparkSession, base: str, ds=DEFAULT_DS) -> DataFrame:
    """Whole-second match length per appearance of ``ds``."""
    return _match_duration(_day_base(spark, base, ds)).drop("process_date")


def participant_outcomes(spark: SparkSession, base: str, ds=DEFAULT_DS) -> DataFrame:
    """Won, lost, undecided and duration values per replay participant of ``ds``."""
    return _participant_outcomes(_day_base(spark, base, ds)).drop("process_date")


def player_stats_batches_range(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    """Daily player stats batches of upload days start..end (every day when start is None)."""
    raw = _raw(spark, base)
    return player_stats_batches(person_documents(raw, start, end), raw.lookup)


def player_stats_entries_range(spark: SparkSession, base: str, start=None, end=None, dealt_by=PLAYER_MATCH) -> DataFrame:
    """``player_stats_batches_range`` with the metrics of a match in one row."""
    raw = _raw(spark, base)
    return player_stats_entries(person_documents(raw, start, end, dealt_by), raw.lookup)


def player_stats_day(spark: SparkSession, base: str, ds=DEFAULT_DS) -> DataFrame:
    """One upload day's player stats batch."""
    return player_stats_batches_range(spark, base, ds, ds)


def player_day_long(spark: SparkSession, base: str, ds=DEFAULT_DS) -> DataFrame:
    """Per match day, player, hero, map and metric: totals of upload day ``ds``."""
    raw = _raw(spark, base)
    return _player_day_long(enriched_documents(raw, ds), raw.lookup).drop("process_date")


def player_day_facts_batches_range(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    raw = _raw(spark, base)
    return player_day_facts_batches(player_day_entries(enriched_documents(raw, start, end), raw.lookup))


def player_day_facts_day(spark: SparkSession, base: str, ds=DEFAULT_DS) -> DataFrame:
    """One upload day's player-day facts with all metrics folded into one map."""
    return player_day_facts_batches_range(spark, base, ds, ds)


# -- published player tables -----------------------------------------------------

def player_stats_history(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    """Player stats table after upserting upload days start..end in order (all days by default)."""
    return fold_player_stats_entries(player_stats_entries_range(spark, base, start, end))


def _player_stats_dealt_by(spark: SparkSession, base: str, columns: list[str]) -> DataFrame:
    """Player stats table with equal values of ``columns`` in one task, for sums over them."""
    return fold_player_stats_entries(player_stats_entries_range(spark, base, dealt_by=columns))


def player_day_facts_history(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    """Player-day facts table after upserting upload days start..end in order."""
    return fold_player_day_facts(player_day_facts_batches_range(spark, base, start, end))


def player_day_facts_wide(spark: SparkSession, base: str, metrics=("takedowns", "deaths", "herodamage", "match_won", "match_duration")) -> DataFrame:
    """Player-day facts with chosen metrics of the stats map as columns."""
    facts = player_day_facts_history(spark, base)
    return facts.select(
        "match_date", "player_id", "toonhandle", "name", "mapname", "gameversion", "gametype",
        "heroname", "games", *[F.col("stats")[m].alias(m) for m in metrics],
    )


def key_violations(spark: SparkSession, base: str, ds=DEFAULT_DS) -> DataFrame:
    """Keys of one day's player stats batch that are null or written twice."""
    return quality.key_violations(player_stats_day(spark, base, ds))


def length_violations(spark: SparkSession, base: str) -> DataFrame:
    """Text values of the player stats table longer than the published widths."""
    table = fold_player_stats_entries(player_stats_entries_range(spark, base), null_keys=True)
    return quality.length_violations(table.select(*PLAYER_STATS_KEY, "battletag"))


def late_data_touched_keys(spark: SparkSession, base: str, ds=DEFAULT_DS) -> DataFrame:
    """Match days before ``ds`` - 1 that the late uploads of ``ds`` change."""
    return activity.late_data_touched_keys(player_stats_day(spark, base, ds), ds, PLAYER_STATS_KEY)


def player_career_totals(spark: SparkSession, base: str) -> DataFrame:
    """Lifetime metric totals per resolved person."""
    return activity.player_career_totals(_player_stats_dealt_by(spark, base, ["toonhandle"]))


def player_hero_percentiles(spark: SparkSession, base: str, min_games: int = 5) -> DataFrame:
    """Each account's standing on each hero and metric among accounts with ``min_games`` games."""
    checkpoint_root(spark)
    return percentiles.player_hero_percentiles(_player_stats_dealt_by(spark, base, ["toonhandle", "heroname"]), min_games)


# -- trailing snapshots ------------------------------------------------------------

def hero_trailing_stats(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per hero, map and metric: 30/60/90/180-day totals, row counts and averages."""
    return trailing.hero_trailing_stats(player_stats_history(spark, base), as_of)


def player_trailing_winrates(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per account, hero, map, game type and version: 30/60/90/180-day win rates."""
    raw = _raw(spark, base)
    won = match_won_batches(enriched_rows(raw, participants_only=True), raw.lookup)
    return trailing.player_trailing_winrates(fold_player_stats(won), as_of)


def player_hero_trailing_stats(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per account, hero and metric: 30- and 90-day totals and row counts."""
    return trailing.player_hero_trailing_stats(_player_stats_dealt_by(spark, base, ["toonhandle", "heroname"]), as_of)


def hero_trailing_winrates(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per hero and map: 30- and 90-day wins, games and win rates over all accounts."""
    return trailing.hero_trailing_winrates(player_trailing_winrates(spark, base, as_of))


def top_players_per_hero(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The ten best accounts per hero by 90-day win rate with at least 20 games."""
    return trailing.top_players_per_hero(player_trailing_winrates(spark, base, as_of))


def trailing_stats_snapshot_merge(
    spark: SparkSession,
    base: str,
    cut=dt.date(2026, 4, 1),
    as_of_old=dt.datetime(2026, 4, 1),
    as_of_new=DEFAULT_AS_OF,
) -> DataFrame:
    """New hero stats snapshot over the old one: new rows replace, vanished keys stay."""
    from arenastat.sinks.upsert import upsert_replace

    days = player_stats_entries_range(spark, base)
    old_table = fold_player_stats_entries(days.filter(F.col("process_date") < F.lit(as_date(cut))))
    old = trailing.hero_trailing_stats(old_table, as_of_old)
    new = trailing.hero_trailing_stats(fold_player_stats_entries(days), as_of_new)
    cols = [
        "heroname", "mapname", "metric", "mpg_l30", "games_l30", "metric_l30",
        "mpg_l180", "games_l180", "metric_l180",
    ]
    return upsert_replace(old.select(*cols), new.select(*cols), trailing.HERO_STATS_KEY)


def hero_trailing_stats_daily_series(spark: SparkSession, base: str, start=DEFAULT_RANGE[0], end=DEFAULT_RANGE[1]) -> DataFrame:
    """The 30-day hero stats snapshot at the end of each day start..end, in one job."""
    # Dealt by hero and map, so that all sums over them arise where the documents are.
    days = player_stats_entries_range(spark, base, None, end, dealt_by=["heroname", "mapname"])
    return trailing.daily_series_30(days, start, end)


# -- bans -----------------------------------------------------------------------

def ban_entries(spark: SparkSession, base: str) -> DataFrame:
    """One row per team ban-list element per parse of its replay."""
    raw = _raw(spark, base)
    return bans.ban_entries(raw.teamgeneralstats, parse_replays(raw.replayinfo))


def hero_bans(spark: SparkSession, base: str) -> DataFrame:
    """Full recount of ban entries per hero, map, game type and version."""
    raw = _raw(spark, base)
    return bans.hero_bans(raw.teamgeneralstats, raw.replayinfo, raw.heroes)


def unknown_ban_codes(spark: SparkSession, base: str) -> DataFrame:
    """Ban codes that match no hero."""
    raw = _raw(spark, base)
    return bans.unknown_ban_codes(raw.teamgeneralstats, raw.replayinfo, raw.heroes)


def hero_ban_rate(spark: SparkSession, base: str) -> DataFrame:
    """Share of draft matches per game type in which each hero was banned."""
    raw = _raw(spark, base)
    return bans.hero_ban_rate(raw.teamgeneralstats, raw.replayinfo, raw.heroes)


def ban_pick_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Per hero, game type and version: matches where it was banned, picked or either."""
    raw = _raw(spark, base)
    return bans.ban_pick_overlap(raw.teamgeneralstats, raw.generalstats, raw.replayinfo, raw.heroes)


# -- activity reports --------------------------------------------------------------

def hero_pick_counts_daily(spark: SparkSession, base: str) -> DataFrame:
    raw = _raw(spark, base)
    return activity.hero_pick_counts_daily(raw.generalstats, raw.replayinfo)


def daily_active_players(spark: SparkSession, base: str) -> DataFrame:
    raw = _raw(spark, base)
    return activity.daily_active_players(raw.players, raw.replayinfo, raw.lookup)


def upload_lag_distribution(spark: SparkSession, base: str) -> DataFrame:
    raw = _raw(spark, base)
    return activity.upload_lag_distribution(raw.generalstats, raw.replayinfo)


def hero_duration_averages(spark: SparkSession, base: str) -> DataFrame:
    raw = _raw(spark, base)
    return activity.hero_duration_averages(raw.generalstats, raw.replayinfo)


def hero_pair_synergy(spark: SparkSession, base: str) -> DataFrame:
    raw = _raw(spark, base)
    return activity.hero_pair_synergy(raw.generalstats, raw.players)


def hero_matchups(spark: SparkSession, base: str) -> DataFrame:
    raw = _raw(spark, base)
    return activity.hero_matchups(raw.generalstats, raw.players)


def hero_map_winrate_by_version(spark: SparkSession, base: str) -> DataFrame:
    raw = _raw(spark, base)
    return activity.hero_map_winrate_by_version(raw.players, raw.replayinfo)


def player_rename_history(spark: SparkSession, base: str) -> DataFrame:
    raw = _raw(spark, base)
    return activity.player_rename_history(raw.players, raw.replayinfo)


def play_sessions(spark: SparkSession, base: str, gap: int = 30) -> DataFrame:
    """Each account's sittings: matches with at most ``gap`` minutes between them."""
    raw = _raw(spark, base)
    return player_habits.play_sessions(raw.players, raw.replayinfo, gap)


def weekly_player_retention(spark: SparkSession, base: str) -> DataFrame:
    """Of the accounts first seen in a week, the share that plays in each later week."""
    raw = _raw(spark, base)
    return player_habits.weekly_player_retention(raw.players, raw.replayinfo)


def map_gametype_mix(spark: SparkSession, base: str) -> DataFrame:
    return activity.map_gametype_mix(_raw(spark, base).replayinfo)


def hero_role_winrates(spark: SparkSession, base: str) -> DataFrame:
    """Win rate per hero role, map and game type."""
    raw = _raw(spark, base)
    return activity.hero_role_winrates(raw.players, raw.replayinfo, raw.heroes)


def team_level_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """How often the higher-level team wins, per level gap between the two teams."""
    raw = _raw(spark, base)
    return activity.team_level_outcomes(raw.teamgeneralstats, raw.players)


# -- real matches --------------------------------------------------------------------

def match_participant_facts(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Write one fact row per participant of each real match to the store at ``root``; returns the table."""
    raw = _raw(spark, base)
    store = TableStore(spark, root or scratch_path(spark, "tables"))
    facts = matches.match_participant_facts(raw.generalstats, raw.replayinfo, raw.players, raw.lookup)
    store.publish({"match_participant_facts": store.write_version("match_participant_facts", facts)})
    return store.read_current("match_participant_facts")


def player_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Skill rating of every account from all decided matches."""
    raw = _raw(spark, base)
    return ratings.player_ratings(raw.replayinfo, raw.players)


def player_parties(spark: SparkSession, base: str, min_matches: int = 3) -> DataFrame:
    """Groups of accounts that played on one team at least ``min_matches`` times."""
    raw = _raw(spark, base)
    return parties.player_parties(raw.replayinfo, raw.players, min_matches)


def hero_patch_shifts(spark: SparkSession, base: str, alpha: float = 0.05) -> DataFrame:
    """Heroes whose popularity or win rate moved with a game update by more than chance explains."""
    raw = _raw(spark, base)
    return patches.hero_patch_shifts(raw.replayinfo, raw.players, alpha)


# -- data quality ------------------------------------------------------------------

def load_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Per upload day, how many valid metric values are stored, lost, multiplied or without a key."""
    return accounting.load_reconciliation(_raw(spark, base))


def metric_coverage_by_version(spark: SparkSession, base: str) -> DataFrame:
    """Per game version, how many participants carry each tracked metric."""
    raw = _raw(spark, base)
    return accounting.metric_coverage_by_version(raw.generalstats, raw.replayinfo)


def lookup_misses(spark: SparkSession, base: str) -> DataFrame:
    raw = _raw(spark, base)
    return quality.lookup_misses(raw.players, raw.lookup)


def lookup_duplicate_pairs(spark: SparkSession, base: str) -> DataFrame:
    return quality.lookup_duplicate_pairs(_raw(spark, base).lookup)


def repeated_stat_uploads(spark: SparkSession, base: str) -> DataFrame:
    return quality.repeated_stat_uploads(_raw(spark, base).generalstats)


def duplicate_match_uploads(spark: SparkSession, base: str) -> DataFrame:
    raw = _raw(spark, base)
    return quality.duplicate_match_uploads(raw.replayinfo, raw.players)


def raw_document_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Raw rows whose JSON document is null, malformed or not an object."""
    raw = _raw(spark, base)
    return quality.raw_document_quarantine(
        {
            "generalstats": raw.generalstats,
            "replayinfo": raw.replayinfo,
            "players": raw.players,
            "teamgeneralstats": raw.teamgeneralstats,
        }
    )


# -- sketches and graphs -------------------------------------------------------------

def distinct_players_per_hero_approx(spark: SparkSession, base: str) -> DataFrame:
    raw = _raw(spark, base)
    return sketches.distinct_players_per_hero_approx(raw.players, raw.replayinfo)


def match_duration_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    return sketches.match_duration_quantiles_approx(_raw(spark, base).replayinfo)


def metric_quantiles_by_hero_approx(spark: SparkSession, base: str) -> DataFrame:
    rows = unpivot_metrics(upload_slice(_raw(spark, base).generalstats))
    return sketches.metric_quantiles_by_hero(rows)


def identity_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Accounts grouped into identities through shared handles, tags and person ids."""
    from arenastat.operators.identity import identity_clusters as _clusters

    checkpoint_root(spark)
    raw = _raw(spark, base)
    return _clusters(raw.players, raw.lookup)
