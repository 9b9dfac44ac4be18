"""Data-quality checks, approximate reports and the upload monitor, on rows made up for the test."""

import datetime as dt
import json

import pytest

from arenastat.operators import trailing
from arenastat.plans import jobs
from tests.helpers import spark_rows, ts, write_raw

DS = "2026-03-26"
NOON = ts(f"{DS} 12:00:00")


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    """Ten one-minute-apart lengths of one match, twice uploaded, and one faulty match document."""
    match = lambda i: json.dumps(
        {"mapName": "Mine", "gameType": "Ranked", "gameLoops": 960 * i, "gameVersion": 1, "startTime": f"2026-03-20 10:{i:02}:00"}
    )
    faulty = '{"mapName": " Mine", "gameType": null, "gameLoops": "1600", "gameVersion": 1.5, "startTime": "unknown"}'
    person = lambda handle: json.dumps({"toonHandle": handle, "name": "n", "battleTag": "t#1", "gameResult": 1})
    stats = [(f"r{i}", 0, "Hero", NOON, json.dumps({"Takedowns": i})) for i in range(1, 11)]
    return write_raw(
        spark,
        str(tmp_path_factory.mktemp("checks") / "raw"),
        generalstats=[
            *stats,
            ("x", 0, "Odd", ts(f"{DS} 13:59:59.999"), '{"Deaths": 1, "deaths": "many", "Role": 5, "ROLE": "x", "Role": 6}'),
            ("x", 0, "Odd", ts(f"{DS} 14:00:00"), '{"role": 7}'),
            ("y", 0, "Odd", ts(f"{DS} 14:10:00"), None),
        ],
        replayinfo=[*((f"r{i}", NOON, match(i)) for i in range(1, 11)), ("again", NOON, match(3)), ("x", NOON, faulty)],
        players=[*((f"r{i}", 0, "Hero", person(f"h{i % 4}")) for i in range(1, 11)), ("again", 1, "HERO", person("h3"))],
    )


def test_keys_that_differ_in_case_only(spark, base):
    found = jobs.metric_key_case_collisions(spark, base, DS).collect()
    assert [(r.replayid, r.metric, r.raw_keys, r.n_valid) for r in found] == [("x", "deaths", ["Deaths", "deaths"], 1)]


def test_untracked_keys(spark, base):
    found = {r.key_lower: (r.n_docs, r.n_spellings) for r in jobs.untracked_metric_keys(spark, base).collect()}
    assert found == {"role": (2, 3)}


def test_faulty_match_fields(spark, base):
    found = {(r.replayid, r.field): r.problem for r in jobs.replay_field_violations(spark, base).collect()}
    assert found == {
        ("x", "mapName"): "padded",
        ("x", "gameType"): "missing",
        ("x", "gameLoops"): "string_integer",
        ("x", "gameVersion"): "not_integer",
        ("x", "startTime"): "bad_time",
    }


def test_matches_under_several_replay_ids(spark, base):
    found = jobs.duplicate_match_uploads(spark, base).collect()
    assert [tuple(r) for r in found] == [(ts("2026-03-20 10:03:00"), "Mine", 2, ["again", "r3"])]


def test_approximate_reports_of_small_groups(spark, base):
    assert [tuple(r) for r in jobs.distinct_players_per_hero_approx(spark, base).collect()] == [("hero", dt.date(2026, 3, 1), 4)]
    lengths = jobs.match_duration_quantiles_approx(spark, base).collect()
    assert [tuple(r) for r in lengths] == [("Mine", "Ranked", 11, 300.0, 540.0, 600.0)]
    values = {(r.heroname, r.metric): (r.n_values, r.p50, r.p90) for r in jobs.metric_quantiles_by_hero_approx(spark, base).collect()}
    assert values["Hero", "takedowns"] == (10, 5, 9)


def test_a_new_snapshot_replaces_rows(spark, base):
    merged = jobs.trailing_stats_snapshot_merge(spark, base, "2026-04-01", "2026-04-01 00:00:00", "2026-06-01 00:00:00")
    new = jobs.hero_trailing_stats(spark, base, "2026-06-01 00:00:00")
    assert merged.count() > 0 and spark_rows(merged) == spark_rows(new.select(*merged.columns))


def test_best_players_per_hero(spark):
    rows = [("A", "p", 12, 6), ("A", "p", 8, 4), ("A", "q", 40, 20), ("A", "b", 20, 10), ("A", "few", 19, 19), ("A", "r", 20, 15)]
    rates = spark.createDataFrame(rows, "heroname string, toonhandle string, games_l90 long, wins_l90 long")
    best = trailing.top_players_per_hero(rates, top=3).orderBy("rank").collect()
    assert [(r.rank, r.toonhandle, r.winrate) for r in best] == [(1, "r", 0.75), (2, "q", 0.5), (3, "b", 0.5)]
