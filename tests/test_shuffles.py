"""Metric rows of single matches arise where they are summed and aren't sent between tasks.

A stat document has up to 64 metric rows, which together take many times its room.
"""

import re

import pytest

from arenastat.operators.base import enriched_documents
from arenastat.operators.matches import match_participant_facts
from arenastat.operators.player_stats import player_day_entries, player_day_facts_batches
from arenastat.operators.ratings import numbered
from arenastat.plans import jobs
from arenastat.plans.export import stored_about
from arenastat.plans.outcome_model import outcome_examples
from arenastat.session import checkpoint_root
from arenastat.sinks.store import TableStore
from arenastat.sources.raw import load_raw
from tests.helpers import write_raw


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write_raw(spark, str(tmp_path_factory.mktemp("empty")))


@pytest.mark.parametrize(
    "name",
    [
        "player_stats_history",
        "hero_trailing_stats",
        "player_career_totals",
        "player_day_facts_history",
        "player_day_facts_wide",
        "player_hero_trailing_stats",
        "trailing_stats_snapshot_merge",
        "length_violations",
        "player_hero_percentiles",
        "hero_trailing_stats_daily_series",
    ],
)
def test_metric_rows_of_matches_stay_in_their_task(spark, empty, name):
    plan = getattr(jobs, name)(spark, empty)._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    assert keys
    assert not [k for k in keys if "metric#" in k and re.search("match_da(te|y)#", k)]


@pytest.mark.parametrize("name", [
        "player_stats_history",
        "hero_trailing_stats",
        "player_career_totals",
        "player_day_facts_history",
        "player_day_facts_wide",
        "player_hero_trailing_stats",
        "trailing_stats_snapshot_merge",
        "length_violations",
        "player_hero_percentiles",
        "hero_trailing_stats_daily_series",
    ])
def test_metrics_of_a_match_are_grouped_in_one_row(spark, empty, name):
    plan = getattr(jobs, name)(spark, empty)._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"Aggregate\(keys=\[(.*?)\]", plan)
    assert keys
    assert not [k for k in keys if "metric#" in k and re.search("match_da(te|y)#", k)]


def _facts(raw):
    return match_participant_facts(raw.generalstats, raw.replayinfo, raw.players, raw.lookup)


@pytest.mark.parametrize("rows", [_facts, outcome_examples])
def test_metrics_of_a_participant_never_become_rows(spark, empty, rows):
    plan = rows(load_raw(spark, empty))._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"Aggregate\(keys=\[(.*?)\]", plan)
    assert keys
    assert not [k for k in keys if "metric#" in k]


def test_tasks_get_small_shares_of_stat_documents(spark, empty):
    spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    load_raw(spark, empty)
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "16m"


def _dealt_by(rows):
    """Keys of each exchange."""
    return re.findall(r"Exchange hashpartitioning\((.*?)\)", rows._jdf.queryExecution().executedPlan().toString())


def test_player_days_are_summed_where_their_documents_are(spark, empty):
    raw = load_raw(spark, empty)
    keys = _dealt_by(player_day_facts_batches(player_day_entries(enriched_documents(raw), raw.lookup)))
    assert [k for k in keys if "process_date#" in k and "heroname#" in k]
    assert not [k for k in keys if "match_da" in k]


def test_an_export_does_not_move_the_tables(spark, empty, tmp_path):
    store, raw = TableStore(spark, str(tmp_path)), load_raw(spark, empty)
    winrates = store.write_version("player_trailing_winrates", spark.createDataFrame([("a",)], "toonhandle string"))
    store.publish({"player_trailing_winrates": winrates})
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all tables were large
    try:
        plan = stored_about(store, raw, [1])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_ratings_move_numbers_for_accounts_and_matches(spark):
    checkpoint_root(spark)
    rows = [("r1", "a", 1, 1), ("r1", "b", -1, -1), ("r1", "c", 0, 1), ("r2", "a", -1, -1), ("r2", "b", 1, 1)]
    names, teams = numbered(spark.createDataFrame(rows, "replayid string, toonhandle string, side bigint, best int"))
    found = {r.toonhandle: (r.matches, r.wins, r.slope, r.scale) for r in names.collect()}
    assert found == {"a": (2, 1, 0.0, 1.5), "b": (2, 1, 0.0, 1.5), "c": (1, 1, 0.0, 1.0)}
    assert len({r.account for r in names.collect()}) == 3 and len({r.match for r in teams.collect()}) == 2
    assert sorted(sorted(map(tuple, r.members)) for r in teams.collect()) == [[("a", -1), ("b", 1)], [("a", 1), ("b", -1)]]
