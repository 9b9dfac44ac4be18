"""Reports over the published player tables, on a match made up for the test."""

import datetime as dt
import json

from arenastat.operators import trailing
from arenastat.plans import jobs
from tests.helpers import spark_rows, ts, write_raw

DS = "2026-03-26"


def test_reports_of_one_late_match(spark, tmp_path):
    replay = {"mapName": "Mine", "gameType": "Ranked", "gameLoops": 1600, "gameVersion": 1, "startTime": "2026-03-20 10:00:00"}
    person = lambda handle, tag, result, name: json.dumps({"toonHandle": handle, "name": name, "battleTag": tag, "gameResult": result})
    base = write_raw(
        spark,
        str(tmp_path / "raw"),
        generalstats=[
            ("a", 0, "Hero", ts(f"{DS} 12:00:00"), '{"Takedowns": 3}'),
            ("a", 1, "Other", ts(f"{DS} 12:00:00"), '{"Takedowns": 4}'),
        ],
        replayinfo=[("a", ts(f"{DS} 12:00:00"), json.dumps(replay))],
        players=[("a", 0, "Hero", person("h1", "Ann#1", 1, "Ann")), ("a", 1, "Other", person("h2", "Bob#2", 2, "B" * 300))],
        battletag_toonhandle_lookup=[("Ann#1", "h1", 7), ("Bob#2", "h2", 7)],
    )
    career = {r.metric: (r.total, r.games, r.accounts) for r in jobs.player_career_totals(spark, base).collect()}
    assert career["takedowns"] == (7, 2, 2) and career["match_won"] == (1, 2, 2)
    late = jobs.late_data_touched_keys(spark, base, DS).collect()
    assert [tuple(r) for r in late] == [(dt.date(2026, 3, 20), 10, 10)]
    long = jobs.length_violations(spark, base).collect()
    assert [(r.column_name, r.chars, r.n_rows) for r in long] == [("name", 300, 5)]
    rates = {r.heroname: (r.wins_l30, r.games_l30) for r in jobs.hero_trailing_winrates(spark, base, "2026-04-01 00:00:00").collect()}
    assert rates == {"Hero": (1, 1), "Other": (0, 1)}
    wide = {r.heroname: (r.takedowns, r.deaths, r.match_won) for r in jobs.player_day_facts_wide(spark, base).collect()}
    assert wide == {"Hero": (3, None, 1), "Other": (4, None, 0)}
    sessions = {r.toonhandle: (r.session_end, r.matches, r.wins) for r in jobs.play_sessions(spark, base).collect()}
    assert sessions == {"h1": (ts("2026-03-20 10:01:40"), 1, 1), "h2": (ts("2026-03-20 10:01:40"), 1, 0)}


def test_daily_series_equals_single_snapshots(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    series = jobs.hero_trailing_stats_daily_series(spark, base, "2026-03-01", "2026-03-02")
    for day in (1, 2):
        table = jobs.player_stats_history(spark, base, "2025-12-01", dt.date(2026, 3, day))
        want = trailing.hero_trailing_stats(table, dt.datetime(2026, 3, day + 1))
        got = series.filter(series.as_of_day == dt.date(2026, 3, day)).drop("as_of_day")
        assert spark_rows(got) == spark_rows(want.select(*got.columns))
