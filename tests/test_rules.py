"""Hand-computed cases for the rules that are easy to get wrong.

All rows here are made up for the tests; documents are deliberately dirty.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from arenastat.functions.rounding import ratio_half_up_2, seconds_from_loops
from arenastat.operators.trailing import window_day_bounds
from arenastat.plans import jobs
from tests.helpers import ts, write_raw

DS = "2026-03-26"


def _replay(replayid, start="2026-03-26 10:00:00", loops=1600, version=90000, mapname="Mine", gametype="Ranked"):
    doc = {"mapName": mapname, "gameType": gametype, "gameLoops": loops, "gameVersion": version, "startTime": start}
    return (replayid, ts("2026-03-26 10:30:00"), json.dumps(doc))


def _player(replayid, team, hero, handle, tag, result, name="Ann"):
    doc = {"toonHandle": handle, "name": name, "battleTag": tag, "gameResult": result}
    return (replayid, team, hero, json.dumps(doc))


@pytest.fixture()
def folder(tmp_path):
    return str(tmp_path / "raw")


def test_unpivot_value_rules(spark, folder):
    doc = (
        '{"Kills": 1, "Deaths": "12\\n", "Takedowns": " 12", "Healing": "007", "HeroDamage": 12.5,'
        ' "SiegeDamage": -5, "Level": 1e3, "GameScore": true, "SelfHealing": null, "TownKills": [1],'
        ' "SoloKill": "2147483647", "Solokill": 2147483646, "DamageTaken": "99999999999999999999",'
        ' "MinionDamage": -0, "Escapesperformed": 3, "EscapesPerformed": 4, "killcount": 5, "killcount": 6,'
        ' "Role": 7}'
    )
    write_raw(
        spark,
        folder,
        generalstats=[
            ("r1", 0, "Hero", ts("2026-03-26 12:00:00"), doc),
            ("r1", 0, "Hero", ts("2026-03-26 23:59:59.999500"), '{"Deaths": 1}'),
            ("r1", 0, "Hero", ts("2026-03-26 23:59:59.999000"), '{"Deaths": 2}'),
            ("r1", 0, "Hero", ts("2026-03-26 13:00:00"), '{"Deaths": 3'),
            ("r1", 0, "Hero", ts("2026-03-26 14:00:00"), None),
        ],
    )
    got = sorted((r.metric, r.value) for r in jobs.metric_unpivot(spark, folder, DS).collect())
    assert got == sorted(
        [
            ("healing", 7),
            ("solokill", 2147483646),
            ("escapesperformed", 3),
            ("escapesperformed", 4),
            ("killcount", 6),
            ("deaths", 2),
        ]
    )
    reasons = {(r.raw_key, r.reason) for r in jobs.rejected_metric_values(spark, folder, DS).collect()}
    assert ("Deaths", "not_digits") in reasons
    assert ("SoloKill", "too_large") in reasons
    assert ("DamageTaken", "too_large") in reasons
    assert ("MinionDamage", "not_digits") in reasons
    lost = jobs.uploads_in_no_day(spark, folder).collect()
    assert [(r.upload_day, r.lost_rows) for r in lost] == [(dt.date(2026, 3, 26), 1)]


def test_outcomes_once_per_match_raw_metrics_twice(spark, folder):
    stamp = ts("2026-03-26 12:00:00")
    write_raw(
        spark,
        folder,
        generalstats=[("a", 0, "Hero", stamp, '{"Takedowns": 3}'), ("b", 0, "Hero", stamp, '{"Takedowns": 3}')],
        replayinfo=[_replay("a"), _replay("b")],
        players=[_player("a", 0, "Hero", "h1", "Ann#1", 1), _player("b", 0, "Hero", "h1", "Ann#1", 1)],
        battletag_toonhandle_lookup=[("Ann#1", "h1", 7)],
    )
    rows = {r.metric: (r.value, r.games) for r in jobs.player_stats_day(spark, folder, DS).collect()}
    assert rows["takedowns"] == (6, 2)
    assert rows["match_won"] == (1, 1)
    assert rows["match_lost"] == (0, 1)
    assert rows["match_duration"] == (100, 1)
    assert {r.player_id for r in jobs.player_stats_day(spark, folder, DS).collect()} == {7}


def test_duration_rounding_half_up_twice(spark):
    df = spark.createDataFrame([(1968, 2), (1967, 2), (984, 1)], "s long, n long")
    got = [r[0] for r in df.select(seconds_from_loops(F.col("s"), F.col("n"))).collect()]
    # 1968/2/16 = 61.5 -> 62; 1967/2/16 = 61.46875 -> 61.47 -> 61; 984/16 = 61.5 -> 62
    assert got == [62, 61, 62]


def test_ratio_half_up_and_zero_guard(spark):
    df = spark.createDataFrame([(29, 200), (1, 3), (2, 3), (5, 0)], "m long, g long")
    got = [float(r[0]) for r in df.select(ratio_half_up_2(F.col("m"), F.col("g"))).collect()]
    assert got == [0.15, 0.33, 0.67, 5.0]


def test_trailing_window_bounds():
    # as_of 2026-07-01 00:00 gives bounds 06-01 07:00 .. 07-01 07:00, so the midnights
    # 06-02 .. 07-01 are inside; at 17:00 the bounds are exact midnights, both included.
    assert window_day_bounds(dt.datetime(2026, 7, 1), 30) == (dt.date(2026, 6, 2), dt.date(2026, 7, 1))
    assert window_day_bounds(dt.datetime(2026, 7, 1, 17, 0), 30) == (dt.date(2026, 6, 2), dt.date(2026, 7, 2))


def test_player_day_facts_later_upload_replaces_stats_keeps_games(spark, folder):
    write_raw(
        spark,
        folder,
        generalstats=[
            ("a", 0, "Hero", ts("2026-03-26 12:00:00"), '{"Takedowns": 3}'),
            ("a", 0, "Hero", ts("2026-04-02 12:00:00"), '{"Takedowns": 5, "Deaths": 1}'),
        ],
        replayinfo=[_replay("a")],
        players=[_player("a", 0, "Hero", "h1", "Ann#1", 2)],
    )
    facts = jobs.player_day_facts_history(spark, folder).collect()
    assert len(facts) == 1
    row = facts[0]
    assert row.stats["takedowns"] == 5 and row.stats["deaths"] == 1 and row.stats["match_lost"] == 1
    assert row.process_date == dt.date(2026, 3, 26)
    assert row.games == 1
    history = {r.metric: (r.value, r.games) for r in jobs.player_stats_history(spark, folder).collect()}
    assert history["takedowns"] == (8, 2)
    assert history["match_lost"] == (2, 2)


def test_key_violations_report_null_keys_and_duplicates(spark, folder):
    stamp = ts("2026-03-26 12:00:00")
    write_raw(
        spark,
        folder,
        generalstats=[("a", 0, "Hero", stamp, '{"Takedowns": 3}'), ("a", 1, "Other", stamp, '{"Takedowns": 1}')],
        replayinfo=[_replay("a", gametype=None)],
        players=[_player("a", 0, "Hero", "h1", "Ann#1", 1), _player("a", 1, "Other", "h2", None, 2, name=None)],
    )
    rows = jobs.key_violations(spark, folder, DS).collect()
    assert rows and all(r.reason == "null_key" for r in rows)
    assert {tuple(r.null_columns) for r in rows} == {("gametype",), ("gametype", "name")}


def test_bans_count_entries_and_skip_unknown(spark, folder):
    write_raw(
        spark,
        folder,
        teamgeneralstats=[
            ("a", 0, '{"banned": ["BRIG", " BRIG", "Aure"]}'),
            ("a", 1, '{"banned": ["brig", null]}'),
            ("a", 1, '{"banned": "BRIG"}'),
            ("b", 0, '{"banned": []}'),
        ],
        replayinfo=[_replay("a")],
        heroes=[("Brightmane", "brig", "Assassin"), ("Aurelis", "aure", "Warrior"), ("Nobody", None, "Support")],
    )
    counts = {r.heroname: r.banned_games for r in jobs.hero_bans(spark, folder).collect()}
    assert counts == {"Brightmane": 2, "Aurelis": 1}
    unknown = {r.code: r.n_entries for r in jobs.unknown_ban_codes(spark, folder).collect()}
    assert unknown == {" BRIG": 1, "null": 1}


def test_identity_clusters_link_through_tags_and_ids(spark, folder):
    write_raw(
        spark,
        folder,
        players=[_player("a", 0, "Hero", "h1", "Ann#1", 1), _player("b", 0, "Hero", "h2", "Ann#1", 1)],
        battletag_toonhandle_lookup=[("Bob#2", "h3", 9), ("Cat#3", "h4", 9), ("Dan#4", "h5", 10)],
    )
    rows = {r.toonhandle: (r.cluster_id, r.cluster_size, r.n_player_ids) for r in jobs.identity_clusters(spark, folder).collect()}
    assert rows == {
        "h1": ("h1", 2, 0),
        "h2": ("h1", 2, 0),
        "h3": ("h3", 2, 1),
        "h4": ("h3", 2, 1),
        "h5": ("h5", 1, 1),
    }
