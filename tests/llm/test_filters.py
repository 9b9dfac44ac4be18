import random
import time

from arenastat.llm.decontamination import banded_alignment, benchmark_leaks, edit_budget
from arenastat.llm.toxicity import fit_toxicity, maximal_segments, score_toxicity
from arenastat.llm.url_filter import ALLOW, BLOCK, Rule, judge_urls
from tests.llm.rows import documents, odd_texts, sentence


def test_leaks_within_the_edit_budget(spark):
    rng = random.Random(7)
    items = [(i, sentence(rng, 40)) for i in range(5)] + [(5, None), (6, ""), (7, "too short")]
    edited = list(items[1][1])
    for p in range(20, 180, 50):
        edited[p] = "#"
    broken = list(items[2][1])
    for p in range(0, len(broken), 6):
        broken[p] = "#"
    texts = [
        (1, sentence(rng, 900) + " " + items[0][1].upper().replace("SS", "ß").replace("É", "é") + " end"),
        (2, "".join(edited)),
        (3, "".join(broken)),
        (4, items[3][1][60:] + items[3][1][:20]),
        (5, "too short"),
        (6, None),
        (7, ""),
    ]
    table = spark.createDataFrame(items + items[:1], "item_id long, text string")
    found = {(r.id, r.item): r.edits for r in benchmark_leaks(documents(spark, texts), table).collect()}
    assert set(found) >= {(1, 0), (2, 1)} and {i for i, _ in found} <= {1, 2, 4, 5}
    assert found[1, 0] == 0 and 0 < found[2, 1] <= edit_budget(200)
    assert benchmark_leaks(documents(spark, []), table).count() == 0
    assert benchmark_leaks(documents(spark, texts), table.limit(0)).count() == 0


def test_short_items_match_as_whole_words(spark):
    table = spark.createDataFrame([(1, "What is the capital of Peru?"), (2, "the capital"), (3, "Lima"), (4, " ")], "item_id long, text string")
    texts = [
        (1, "x " * 500 + "so: what is the capital of peru? Ask"),
        (2, "What is the capitol of Peru?"),
        (3, "all the capitals, but the capital"),
        (4, "all the capitals"),
        (5, " lima\n"),
        (6, "Lima is large"),
        (7, " "),
    ]
    found = {(r.id, r.item, r.start, r.end, r.edits) for r in benchmark_leaks(documents(spark, texts), table).collect()}
    assert {f[:2] for f in found} == {(1, 1), (1, 2), (3, 2), (5, 3)}
    assert (1, 1, 1004, 1032, 0) in found and (5, 3, 1, 5, 0) in found


def test_texts_that_repeat_themselves(spark):
    table = spark.createDataFrame([(1, "ab" * 300), (2, "na " * 100)], "item_id long, text string")
    texts = [(1, "ab" * 100_000), (2, "x" * 50_000), (3, "so " + "na " * 5000)]
    found = {(r.id, r.item, r.edits) for r in benchmark_leaks(documents(spark, texts), table).collect()}
    assert found == {(1, 1, 0), (3, 2, 0)}


def test_alignment_counts_all_kinds_of_edits():
    import numpy as np

    piece = np.frombuffer(b"the quick brown fox", np.uint8)
    for text, edits in ((b"xx the quick brown fox", 0), (b"xx the quik brown fox", 1), (b"the quick brrown fix", 2)):
        assert banded_alignment(piece, np.frombuffer(text, np.uint8), -20)[0] == edits


def test_maximal_segments():
    assert maximal_segments([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5]) == [(0, 0, 4), (2, 2, 3), (4, 10, 7)]
    assert maximal_segments([-1, -2]) == []


def test_segments_of_a_very_long_text_take_linear_time():
    falling = [x for i in range(100_000) for x in (1.0, -1.5)]
    began = time.perf_counter()
    assert len(maximal_segments(falling)) == 100_000
    rising = [x for i in range(100_000) for x in (1.5, -1.0)]
    assert [s[:2] for s in maximal_segments(rising)] == [(0, 199_998)]
    assert time.perf_counter() - began < 5


def test_segments_match_the_definition():
    """Recursively: the best segment, then the same to its left and right."""

    def plain(scores, at=0):
        spans = [(sum(scores[i:j]), i - j, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
        best, _, i, j = max(spans, default=(0, 0, 0, 0))
        if best <= 0:
            return []
        return plain(scores[:i], at) + [(at + i, at + j - 1, best)] + plain(scores[j:], at + j)

    rng = random.Random(3)
    for _ in range(200):
        scores = [rng.uniform(-1, 1) for _ in range(rng.randint(0, 25))]
        got, want = maximal_segments(scores), plain(scores)
        assert [g[:2] for g in got] == [w[:2] for w in want]


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(5)  # invented insults stand for toxic words
    insult = ["blorfhead", "snarfwit", "grumblet"]
    make = lambda i: sentence(rng, 60) + (" " + " ".join(rng.choices(insult, k=4)) if i % 4 == 0 else "")
    texts = [(i, make(i)) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (301, None)], "doc_id long, toxic int")
    table = documents(spark, texts + odd_texts()[:4])
    model = fit_toxicity(table, labels)
    out = score_toxicity(table, model)
    rows = out.collect()
    held_out = [r for r in rows if r.doc_id >= 300]
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in held_out) >= 0.97 * len(held_out)
    assert all(0 <= r.score <= 1 for r in rows) and all(r.passages for r in held_out if r.predicted)
    assert out.columns.count("score") == 1
    nothing = fit_toxicity(table, labels.limit(0))
    assert {r.predicted for r in score_toxicity(table, nothing).collect()} == {0}
    assert score_toxicity(documents(spark, []), model).count() == 0


def test_rules_and_learned_verdicts(spark):
    rules = [Rule(ALLOW, "org"), Rule(BLOCK, "example.org", "/es/"), Rule(BLOCK, "com", "/de/")]
    urls = [
        ("http://A.Example.ORG/es/1?x", "a.example.org", "/es/1", "example.org/es/", BLOCK),
        ("https://myexample.org/es/", "myexample.org", "/es/", "org/", ALLOW),
        ("http://x.com/de/#a", "x.com", "/de/", "com/de/", BLOCK),
        ("http://x.org", "x.org", "", None, None),
        ("nothing", "", "", None, None),
        (None, "", "", None, None),
        ("http://casino-win.net/spin/77", "casino-win.net", "/spin/77", None, BLOCK),
        ("http://library.net/books/77", "library.net", "/books/77", None, ALLOW),
    ]
    pages = spark.createDataFrame([(u[0], "x") for u in urls], "url string, host string")
    labelled = spark.createDataFrame(
        [(f"http://casino-{i}.net/spin/{i}", BLOCK) for i in range(20)] + [(f"http://library{i}.net/books/{i}", ALLOW) for i in range(20)] + [(None, BLOCK)],
        "url string, verdict string",
    )
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules, labelled).collect()}
    for url, host, path, rule, verdict in urls:
        assert got[url][:3] == (host, path, rule)
        assert verdict is None or got[url][3] == verdict
    assert {r.verdict for r in judge_urls(pages, [], labelled.limit(0)).collect()} == {ALLOW}
    assert judge_urls(pages.limit(0), rules, labelled).count() == 0
