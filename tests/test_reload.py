"""Loading days again, ranges of days, empty days and streams in several runs."""

import datetime as dt
import json
from dataclasses import replace

from tests.helpers import ts, write_raw
from arenastat.operators.unpivot import metric_unpivot, rejected_metric_values, upload_slice
from arenastat.operators.quality import document_problem
from arenastat.plans import jobs
from arenastat.session import scratch_path
from arenastat.sources.raw import load_raw

MATCH = ("r1", ts("2026-03-01 10:00:00"), json.dumps({"mapName": "m", "gameType": "g", "gameLoops": 160, "gameVersion": 1, "startTime": "2026-03-01 09:00:00"}))
PLAYER = ("r1", 0, "h", json.dumps({"toonHandle": "t", "name": "n", "battleTag": "b#1", "gameResult": 1}))
FIRST, SECOND = dt.date(2026, 3, 1), dt.date(2026, 3, 2)


def stat(stamp, deaths):
    return ("r1", 0, "h", ts(stamp), json.dumps({"Deaths": deaths}))


def folder(spark, *stats, replayinfo=(MATCH,), players=(PLAYER,)):
    return write_raw(spark, scratch_path(spark, "raw"), generalstats=list(stats), replayinfo=list(replayinfo), players=list(players))


def deaths(table):
    return [r.value for r in table.filter("metric = 'deaths'").collect()]


def test_stray_stamps_stay_out_of_ranges(spark):
    base = folder(spark, stat("2026-03-01 12:00:00", 1), stat("2026-03-01 23:59:59.999500", 100), stat("2026-03-02 12:00:00", 5))
    assert upload_slice(load_raw(spark, base).generalstats, FIRST, SECOND).count() == 2
    assert deaths(jobs.player_stats_history(spark, base, FIRST, SECOND)) == [6]


def test_numbers_count_as_written(spark):
    docs = ['{"Deaths": -0, "Deaths": 0, "Level": 1e3, "Healing": 12.50, "KillCount": -0}', '{"Deaths": 1} x', "{'Deaths': 1}", '{"Deaths": NaN}']
    base = folder(spark, *(("r1", 0, "h", ts("2026-03-01 12:00:00"), d) for d in docs))
    stats = load_raw(spark, base).generalstats
    assert [(r.metric, r.value) for r in metric_unpivot(stats, FIRST).collect()] == [("deaths", 0)]
    assert sorted(r.raw_value for r in rejected_metric_values(stats, FIRST).collect()) == ["-0", "12.50", "1e3"]
    indented = "{" + ",".join(f'\n{" " * 20}"{k}" : {v}' for k, v in (("Deaths", "-0"), ("Level", "1e3"), ("Healing", "7"))) + "\n}"
    spaced = load_raw(spark, folder(spark, ("r1", 0, "h", ts("2026-03-01 12:00:00"), indented))).generalstats
    assert [(r.metric, r.value) for r in metric_unpivot(spaced, FIRST).collect()] == [("healing", 7)]
    assert sorted(r.raw_value for r in rejected_metric_values(spaced, FIRST).collect()) == ["-0", "1e3"]
    assert sorted(str(r[0]) for r in stats.select(document_problem(stats.doc)).collect()) == ["None"] + ["malformed"] * 3


def rows_of(table):
    return sorted(map(str, table.collect()))
