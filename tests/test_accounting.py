"""Accounting of loaded values, metric coverage and exact standings, against plain Python."""

from collections import defaultdict
from fractions import Fraction

from arenastat.functions.json_text import parse_object
from arenastat.operators.accounting import stored_differences
from arenastat.operators.percentiles import player_hero_percentiles
from arenastat.operators.unpivot import unpivot_metrics
from arenastat.plans import jobs
from arenastat.schemas import TRACKED_METRICS
from arenastat.session import checkpoint_root
from arenastat.sources.raw import load_raw


def test_every_value_is_accounted_for(spark, odd_dir):
    rows = jobs.load_reconciliation(spark, odd_dir)
    days = rows.collect()
    assert days and any(r.no_match for r in days) | any(r.no_participant for r in days)
    for r in days:
        assert r.valid_rows == r.no_match + r.no_participant + r.matched
        assert r.person_rows == r.null_key_rows + r.stored_rows
        one = jobs.metric_rows_enriched(spark, odd_dir, r.upload_day).count() if r == days[0] else r.joined_rows
        assert r.joined_rows == one
    batches = jobs.player_stats_batches_range(spark, odd_dir)
    assert stored_differences(rows, batches).count() == 0
    assert stored_differences(rows, batches.filter("metric != 'deaths'")).count() > 0


def test_coverage_counts_each_participant_once(spark, odd_dir):
    raw = load_raw(spark, odd_dir)
    versions = defaultdict(set)
    for r in jobs.replay_enrichment(spark, odd_dir).collect():
        if r.gameversion is not None:
            versions[r.replayid].add(r.gameversion)
    people, having = defaultdict(set), defaultdict(set)
    for r in raw.generalstats.filter(parse_object(raw.generalstats.doc).isNotNull()).collect():
        for v in versions[r.replayid]:
            people[v].add((r.replayid, r.team, r.heroname))
    for r in unpivot_metrics(raw.generalstats).collect():
        for v in versions[r.replayid]:
            having[v, r.metric].add((r.replayid, r.team, r.heroname))
    rows = {(r.gameversion, r.metric): r for r in jobs.metric_coverage_by_version(spark, odd_dir).collect()}
    assert set(rows) == {(v, m) for v in people for m in TRACKED_METRICS}
    order = sorted(people)
    for (v, m), r in rows.items():
        assert (r.participants, r.with_metric) == (len(people[v]), len(having[v, m]))
        before = order.index(v) - 1
        assert r.previous_coverage == (rows[order[before], m].coverage if before >= 0 else None)


def test_standings_compare_exact_fractions(spark):
    checkpoint_root(spark)
    figures = {f"t{i}": (i % 7 * 10**9 + i % 3, 3 + i % 4) for i in range(40)} | {"few": (1, 1), "third": (10**15, 3 * 10**6), "more": (10**15 + 1, 3 * 10**6)}
    rows = [(h, m, t, v, g) for h in ("hot", "x") for m in ("deaths", "match_won") for t, (v, g) in figures.items() if h == "hot" or t == "t1"]
    columns = "heroname string, metric string, toonhandle string, value long, games long"
    got = {(r.heroname, r.toonhandle): r for r in player_hero_percentiles(spark.createDataFrame(rows, columns), 2).collect()}
    averages = {t: Fraction(v, g) for t, (v, g) in figures.items() if g >= 2}
    assert set(got) == {("hot", t) for t in averages} | {("x", "t1")}
    for t, a in averages.items():
        assert got["hot", t].percentile == sum(b < a for b in averages.values()) / (len(averages) - 1)
    assert got["x", "t1"].percentile == 0 and got["x", "t1"].accounts == 1
