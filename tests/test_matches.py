"""Ratings, match facts, effects of game updates and erasure, against plain Python."""

import datetime as dt
import json
import math
from collections import defaultdict

import numpy as np
from tests.helpers import ts, write_raw

from arenastat.operators.enrich import parse_participants
from arenastat.operators.quality import duplicate_match_uploads
from arenastat.plans import erasure, jobs
from arenastat.session import scratch_path
from arenastat.sources.raw import load_raw


def surplus(raw):
    return {r for row in duplicate_match_uploads(raw.replayinfo, raw.players).collect() for r in row.replayids[1:]}


def dense_ratings(matches, accounts):
    """Newton's method on the whole matrix."""
    place = {a: i for i, a in enumerate(sorted(accounts))}
    x = np.zeros((len(matches), len(place)))
    for row, (won, lost) in zip(x, matches):
        for a in won:
            row[place[a]] += 1
        for a in lost:
            row[place[a]] -= 1
    s = np.zeros(len(place))
    for _ in range(50):
        p = 1 / (1 + np.exp(x @ s))
        s += np.linalg.solve(np.eye(len(s)) + (x * (p * (1 - p))[:, None]).T @ x, x.T @ p - s)
    return {a: 1500 + 400 * s[i] / math.log(10) for a, i in place.items()}


def test_ratings_match_a_dense_solution(spark, sf001, odd_dir):
    for base in (odd_dir, sf001):
        raw = load_raw(spark, base)
        gone, teams = surplus(raw), defaultdict(lambda: defaultdict(lambda: (set(), set())))
        for r in parse_participants(raw.players).collect():
            if r.replayid not in gone:
                results, handles = teams[r.replayid][r.team]
                results.add(r.gameresult)
                handles.update({r.toonhandle} - {None})
        matches = []
        for sides in teams.values():
            won = [h for results, h in sides.values() if 1 in results]
            lost = [h for results, h in sides.values() if 2 in results and 1 not in results]
            if len(sides) == 2 and len(won) == len(lost) == 1:
                matches.append((won[0], lost[0]))
        played, wins = defaultdict(int), defaultdict(int)
        for won, lost in matches:
            for a in won | lost:
                played[a] += 1
                wins[a] += a in won
        got = {r.toonhandle: r for r in jobs.player_ratings(spark, base).collect()}
        assert {a: (r.matches, r.wins) for a, r in got.items()} == {a: (played[a], wins[a]) for a in played}
        if len(played) < 4000:
            want = dense_ratings(matches, played)
            assert all(abs(got[a].rating - want[a]) < 1e-3 for a in want)


def match(replay, minute, version=1, stamp="2026-03-01 10:00:00", **more):
    doc = {"mapName": "m", "gameType": "g", "gameLoops": 168, "gameVersion": version, "startTime": f"2026-03-01 09:{minute:02}:00"} | more
    return replay, ts(stamp), json.dumps(doc)


def player(replay, team, hero, handle, result):
    return replay, team, hero, json.dumps({"toonHandle": handle, "name": "n", "battleTag": f"{handle}#1", "gameResult": result})


def test_match_facts_of_repeated_uploads(spark):
    """Made-up uploads: r1 and r2 are one match, r1 was parsed and uploaded twice, r3 is broken."""
    base = write_raw(
        spark, scratch_path(spark, "raw"),
        replayinfo=[match("r1", 1, mapName="m"), match("r1", 1, 2, "2026-03-01 11:00:00"), match("r2", 1), ("r3", ts("2026-03-01 10:00:00"), "{"), match("r4", 4)],
        players=[player(r, 0, "Ann", "t", 1) for r in ("r1", "r1", "r2", "r3")] + [("r4", 0, "Bo", "[]")],
        generalstats=[
            ("r1", 0, "ann", ts("2026-03-01 12:00:00"), '{"Deaths": 1}'),
            ("r1", 0, "Ann", ts("2026-03-02 12:00:00"), '{"Deaths": 2, "deaths": 5, "DEATHS": 3, "Other": 1}'),
            ("r1", 1, "Cy", ts("2026-03-02 12:00:00"), None),
        ],
        battletag_toonhandle_lookup=[("t#1", "t", 9), ("t#1", "t", 7)],
    )
    rows = {(r.replayid, r.team, r.heroname): r for r in jobs.match_participant_facts(spark, base).collect()}
    assert set(rows) == {("r1", 0, "ann"), ("r1", 1, "cy"), ("r4", 0, "bo")}
    ann, cy = rows["r1", 0, "ann"], rows["r1", 1, "cy"]
    assert (ann.uploads, ann.gameversion, ann.seconds, ann.player_id, ann.stats) == (2, 2, 10.5, 7, {"deaths": 5})
    assert (cy.toonhandle, cy.player_id, cy.stats, rows["r4", 0, "bo"].uploads) == (None, -1, {}, 1)


def test_shifts_stand_out_from_chance(spark, sf001):
    rows = jobs.hero_patch_shifts(spark, sf001, 0.3).collect()
    assert rows and len({(r.gameversion, r.heroname, r.measure) for r in rows}) == len(rows)
    by_version = defaultdict(list)
    for r in rows:
        if r.z is not None:
            a, b, n, m = r.hits, r.prev_hits, r.trials, r.prev_trials
            pooled = (a + b) / (n + m)
            z = 0 if a * m == b * n else (a / n - b / m) / math.sqrt(pooled * (1 - pooled) * (1 / n + 1 / m))
            assert abs(z - r.z) < 1e-9
            by_version[r.gameversion].append((math.erfc(abs(z) / math.sqrt(2)), r.moved))
    for found in by_version.values():
        found.sort()
        last = max((i for i, (p, _) in enumerate(found, 1) if p <= 0.3 * i / len(found)), default=0)
        assert [moved for _, moved in found] == [i < last for i in range(len(found))]


def test_a_clear_shift_moves(spark):
    plays = [(f"r{v}-{i}", v, "Ann" if i % 10 < (2 if v == 1 else 8) else "Bo") for v in (1, 2) for i in range(100)]
    base = write_raw(
        spark, scratch_path(spark, "raw"),
        replayinfo=[match(r, int(r.split("-")[1]) % 60, v) for r, v, _ in plays], players=[player(r, 0, hero, r, 1) for r, _, hero in plays],
    )
    got = {(r.heroname, r.measure): (r.hits, r.prev_hits, r.moved) for r in jobs.hero_patch_shifts(spark, base).collect()}
    assert got == {("ann", "pick"): (80, 20, True), ("bo", "pick"): (20, 80, True), ("ann", "win"): (80, 20, False), ("bo", "win"): (20, 80, False)}
