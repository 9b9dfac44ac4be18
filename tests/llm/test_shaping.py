import hashlib
import math
import random
import uuid
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from arenastat.llm.chat_format import format_chats
from arenastat.llm.mixing import alternating_targets, mix_sources, word_count
from arenastat.llm.nearest import nearest_vectors
from arenastat.llm.warc import read_warc, write_warc
from arenastat.session import scratch_path


def test_mix_comes_near_its_targets_and_repeats(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "b", "c", None]), rng.choice([0, 3, 40, 200, 900])) for i in range(3000)]
    sized = spark.createDataFrame([*rows, rows[0]], "id long, source string, size long")
    got = [tuple(r) for r in mix_sources(sized, alternating_targets(sized)).collect()]
    taken, target = defaultdict(int), {}
    for _, source, size, source_size, wanted, copies in got:
        assert 0 <= copies <= 2
        taken[source] += copies * size
        target[source] = wanted
        assert wanted <= 2 * source_size + 1e-6
    assert len(got) == 3001
    assert abs(sum(target.values()) - 1.5 * sum(r[2] for r in [*rows, rows[0]])) < 1e-3
    assert all(abs(taken[s] - target[s]) <= 5 for s in target)
    assert Counter(got) == Counter(tuple(r) for r in mix_sources(sized, alternating_targets(sized)).collect())
    none = sized.limit(0)
    assert mix_sources(none, alternating_targets(none)).count() == 0


def test_word_count(spark):
    rows = spark.createDataFrame([(None,), ("",), (" a\tb\n",), ("é x y",)], "t string")
    assert [r[0] for r in rows.select(word_count("t")).collect()] == [0, 0, 2, 2]


def test_snapshots_collapse(spark):
    turns = ["hi", "hello", "how?", "so"]  # invented chat turns
    rows = [(1, t, "user", turns[t]) for t in range(2)] + [(2, t, "user", turns[t]) for t in range(4)]
    rows += [(3, t, "user", turns[t]) for t in range(4)] + [(4, 0, "user", "other"), (5, 0, None, None), (None, 0, "user", "hi")]
    rows += [(6, None, "user", "last"), (6, 300, "user", "late"), (6, 0, "user", "first"), rows[0]]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.part): r.chat for r in format_chats(table).collect()}
    assert set(got) == {(2, 0), (4, 0), (5, 0), (6, 0)}
    assert got[2, 0] == "".join(f"<|im_start|>user\n{t}<|im_end|>\n" for t in turns)
    assert got[5, 0] == "<|im_start|>unknown\n<|im_end|>\n" and got[6, 0].index("first") < got[6, 0].index("late") < got[6, 0].index("last")
    assert format_chats(table, turns_per_row=256).filter("conv_id = 6").count() == 3
    assert format_chats(table.limit(0)).count() == 0


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, rng.normal(size=8).tolist()) for i in range(600)] + [(i, [0.5] * 8) for i in range(600, 900)]
    odd = [(1000, None), (1001, [None] * 8), (1002, [float("nan")] * 8), (1003, [float("inf")] * 8), (1004, [1.0]), (1005, [])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in nearest_vectors(table, F.col("id") % 50 == 0, k=7).collect()}
    whole = np.floor(1024 * np.array([v for _, v in vectors], np.float32).astype(float)).astype(int)
    want = {}
    for q in range(0, 900, 50):
        scores = whole @ whole[q]
        best = sorted((-s, i) for i, s in enumerate(scores.tolist()) if i != q)[:7]
        want |= {(q, k + 1): (i, -s) for k, (s, i) in enumerate(best)}
    assert got == want
    large = [(i, [float(rng.uniform(-1.2e6, 1.2e6)) for _ in range(6)]) for i in range(40)] + [(i, [float(i), 1.0]) for i in range(40, 44)]
    scores = {(r.query_id, r.vec_id): r.score for r in nearest_vectors(spark.createDataFrame(large, "vec_id long, embedding array<double>"), F.lit(True)).collect()}
    exact = dict((i, [math.floor(1024 * x) for x in v]) for i, v in large)
    for q, query in exact.items():
        best = sorted((-sum(map(int.__mul__, query, v)), i) for i, v in exact.items() if i != q and len(v) == len(query))[:10]
        assert {(i, -s) for s, i in best} == {(i, s) for (of, i), s in scores.items() if of == q}
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0
    assert nearest_vectors(table.filter("vec_id < 3"), F.lit(True)).count() == 6


def test_archives_round_trip_and_are_the_same_every_time(spark):
    long, other = "x" * 1500, "é" * 600
    rows = [(1, "http://a/ b", long), (2, None, long), (5, "u", long), (3, "u", other), (9, "v\n", other), (9, "w", other)]
    rows += [(4, "w", "y" * 999), (6, "w", "y" * 999), (7, "q", None), (8, "q", ""), (None, "n", "z")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    digests = []
    for _ in range(2):
        folder = scratch_path(spark, f"warc-{uuid.uuid4().hex[:6]}")
        write_warc(pages, folder, shard_bytes=2000, file_bytes=200)
        files = spark.read.format("binaryFile").load(f"{folder}/*.warc.gz")
        digests.append({r.path.rsplit("/", 1)[1]: hashlib.sha1(r.content).digest() for r in files.collect()})
    assert digests[0] == digests[1] and len(digests[0]) > 3
    last = {long: 5, other: 9}
    want = Counter()
    for page, _, html in rows:
        refers = last.get(html) if last.get(html) != page else None
        raw = (html or "").encode()
        want[page, "revisit" if refers else "response", refers, len(raw), hashlib.sha1(raw).hexdigest(), None if refers else html or ""] += 1
    got = read_warc(spark, folder).collect()
    assert Counter((r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, r.html) for r in got) == want
    many = spark.range(2000).select(F.when(F.col("id") == 7, 2**50).otherwise(F.col("id")).alias("page_id"), F.lit("u").alias("url"), F.lit("z" * 500).alias("html"))
    folder = scratch_path(spark, "warc-outlier")
    write_warc(many, folder, shard_bytes=100_000)
    files = spark.read.parquet(f"{folder}/manifest").collect()
    assert len(files) == 20 and max(f.records for f in files) <= 101
    assert read_warc(spark, folder).select(F.spark_partition_id()).distinct().count() > 3
    folder = scratch_path(spark, "warc-none")
    write_warc(pages.limit(0), folder)
    assert read_warc(spark, folder).count() == 0
