"""Parties, return chances, data exports and match assembly, against plain Python."""

import datetime as dt
import json
import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from tests.helpers import ts, write_raw

from arenastat.operators.enrich import parse_participants
from arenastat.operators.parties import player_parties
from arenastat.operators.quality import duplicate_match_uploads
from arenastat.plans import return_model
from arenastat.session import scratch_path
from arenastat.sinks.store import TableStore
from arenastat.sources.raw import load_raw
from arenastat.streaming import assembly


def player(replay, team, hero, handle, result=1):
    return replay, team, hero, json.dumps({"toonHandle": handle, "name": "n", "battleTag": f"{handle}#1", "gameResult": result})


def start(replay, when):
    doc = {"mapName": "m", "gameType": "g", "gameLoops": 160, "gameVersion": 1, "startTime": str(when)}
    return replay, ts("2026-06-01 10:00:00"), json.dumps(doc)


def parties_by_subsets(raw, least):
    """Every subset of every team, without those that a greater set equals in number."""
    gone = {r for row in duplicate_match_uploads(raw.replayinfo, raw.players).collect() for r in row.replayids[1:]}
    teams = defaultdict(lambda: (set(), set()))
    for r in parse_participants(raw.players).collect():
        if r.replayid not in gone:
            teams[r.replayid, r.team][0].update({r.toonhandle} - {None})
            teams[r.replayid, r.team][1].add(r.gameresult)
    count, wins, losses = Counter(), Counter(), Counter()
    for members, results in teams.values():
        for size in range(2, len(members) + 1):
            for party in combinations(sorted(members), size):
                count[party] += 1
                wins[party] += 1 in results
                losses[party] += 2 in results and 1 not in results
    regular = {p for p, n in count.items() if n >= least}
    covered = {smaller for p in regular for smaller in combinations(p, len(p) - 1) if count.get(smaller) == count[p]}
    return {p: (count[p], wins[p], losses[p]) for p in regular - covered}


@pytest.mark.parametrize("least", [2, 4])
def test_parties_equal_all_subsets(spark, sf001, odd_dir, least):
    for base in (sf001, odd_dir):
        raw = load_raw(spark, base)
        rows = player_parties(raw.replayinfo, raw.players, least).collect()
        assert all(r.size == len(r.accounts) for r in rows)
        got = {tuple(r.accounts): (r.matches, r.wins, r.losses) for r in rows}
        assert len(got) == len(rows) and got == parties_by_subsets(raw, least)


def test_a_large_regular_party_is_one_row(spark):
    """Forty made-up accounts, one with an empty handle, share three teams; its subsets are no parties."""
    handles = ["", *(f"t{i:02}" for i in range(39))]
    rows = [player(f"r{m}", 0, f"h{i}", h, m) for m in range(3) for i, h in enumerate(handles)]
    rows += [player("r3", 0, f"h{i}", h) for i, h in enumerate(handles[:2])]
    base = write_raw(spark, scratch_path(spark, "raw"), players=rows + rows[:5])
    raw = load_raw(spark, base)
    got = {tuple(r.accounts): (r.matches, r.wins, r.losses) for r in player_parties(raw.replayinfo, raw.players, 2).collect()}
    assert got == {tuple(handles): (3, 1, 1), ("", "t00"): (4, 2, 1)}
    assert player_parties(raw.replayinfo, raw.players.limit(0)).count() == 0


def test_return_chances_beat_the_constant_and_ignore_the_future(spark, data_dir):
    base, cut, horizon = f"{data_dir}/sf0.1", dt.date(2026, 5, 1), 14
    raw = load_raw(spark, base)
    rows = return_model.player_return_model(spark, base, cut, horizon).collect()
    matches = defaultdict(set)
    for r in return_model.account_matches(raw.replayinfo, raw.players).collect():
        matches[r.toonhandle].add(r.match_date)
    low, high = (dt.datetime.combine(cut + dt.timedelta(days=d), dt.time()) for d in (0, horizon))
    past = {a: [m for m in dates if m < low] for a, dates in matches.items()}
    assert {r.toonhandle: (r.matches, r.last_match) for r in rows} == {a: (len(m), max(m)) for a, m in past.items() if m}
    back = [any(low <= m < high for m in matches[r.toonhandle]) for r in rows]
    share = sum(back) / len(back)
    constant = -share * math.log(share) - (1 - share) * math.log(1 - share)
    loss = -sum(math.log(r.p_return if b else 1 - r.p_return) for r, b in zip(rows, back)) / len(rows)
    assert loss < 0.98 * constant


def test_return_chances_of_few_accounts(spark):
    known = [start("r1", "2026-04-01 10:00:00"), start("r2", "2026-04-30 23:59:59")]
    people = [player("r1", 0, "a", "ta"), player("r2", 0, "a", "ta"), player("r2", 0, "b", "tb"), player("r3", 0, "c", "tc")]
    later = [start("r3", "2026-05-01 00:00:00")]
    results = []
    for matches in (known, known + later + known):
        base = write_raw(spark, scratch_path(spark, "raw"), replayinfo=matches, players=people)
        results.append(sorted(return_model.player_return_model(spark, base).collect()))
    assert [(r.toonhandle, r.matches) for r in results[0]] == [("ta", 2), ("tb", 1)]
    assert all(0 < r.p_return < 1 for r in results[0])
    assert [r[:3] for r in results[0]] == [r[:3] for r in results[1]]
    assert all(abs(a.p_return - b.p_return) < 1e-9 for a, b in zip(*results))
    empty = write_raw(spark, scratch_path(spark, "raw"))
    assert return_model.player_return_model(spark, empty).count() == 0


def statuses(raw):
    """The assembly of all rows at once."""
    readable = F.get_json_object("doc", "$").startswith("{")
    found = defaultdict(lambda: {"match": set(), "team": set(), "stats": set(), "result": set()})
    for kind, table, part in (
        ("match", raw.replayinfo, ()), ("team", raw.teamgeneralstats, ("team",)),
        ("stats", raw.generalstats, ("team", "heroname")), ("result", raw.players, ("team", "heroname")),
    ):
        for r in table.withColumn("readable", readable).collect():
            parts = found[r.replayid][kind]
            if r.readable:
                parts.add(tuple(r[c] for c in part))
    out = {}
    for replay, parts in found.items():
        both = parts["stats"] & parts["result"]
        teams = [t for (t,) in parts["team"] if sum(who[0] == t for who in both) >= 5]
        only = len(parts["stats"] - both), len(parts["result"] - both)
        out[replay] = (bool(parts["match"]), len(parts["team"]), len(both), *only, bool(parts["match"]) and len(teams) >= 2)
    return out


def test_matches_assemble_in_any_order(spark, odd_dir):
    """Uploads arrive in three parts, each table's in another order, with a restart between them."""
    raw = load_raw(spark, odd_dir)
    base, root = scratch_path(spark, "raw"), scratch_path(spark, "assembly")
    want = statuses(raw)
    for part in range(3):
        for shift, name in enumerate(("generalstats", "replayinfo", "players", "teamgeneralstats")):
            rows = getattr(raw, name)
            some = rows.filter(F.pmod(F.hash("replayid") + F.length(F.coalesce("doc", F.lit(""))), F.lit(3)) == (part + shift) % 3)
            some.repartition(2).write.mode("append").parquet(f"{base}/{name}.parquet")
        got = assembly.match_assembly_stream(spark, base, root, max_files=1)
    assert {r.replayid: tuple(r)[1:] for r in got.collect()} == want
    handed_on = [r.replayid for r in assembly.complete_matches(TableStore(spark, root)).collect()]
    assert sorted(handed_on) == sorted(r for r, status in want.items() if status[-1]) and handed_on
