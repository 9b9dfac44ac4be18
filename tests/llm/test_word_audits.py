"""Spelling variants and vocabulary divergence against brute force, on small made-up words."""

import random
import zlib
from collections import Counter
import re

import duckdb

from arenastat.llm.source_divergence import SOURCE_DIVERGENCE_SQL, source_divergence
from arenastat.llm.spelling_variants import count_words, near_words, spelling_variants
from tests.llm.rows import documents, odd_texts, sentence


def edits(a: str, b: str) -> bool:
    """Whether one code point inserted, deleted or replaced turns a into b."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = 0
    while i < min(len(a), len(b)) and a[i] == b[i]:
        i += 1
    return a[i + (len(a) >= len(b)) :] == b[i + (len(b) >= len(a)) :]


def test_near_words_equal_brute_force(spark):
    rng = random.Random(4)
    words = {"".join(rng.choices("abé𝒳", k=rng.randint(1, 7))) for _ in range(300)} | {"", "x" * 3000, "x" * 3001}
    table = spark.createDataFrame([(w, i + 1) for i, w in enumerate(sorted(words))] + [(None, 5)], "word string, n long")
    got = [(r.word, r.near) for r in near_words(table).collect()]
    assert len(got) == len(set(got))
    assert set(got) == {(a, b) for a in words for b in words if edits(a, b)}


def test_forms_lead_to_the_most_frequent_word(spark):
    counts = {"separate": 5000, "seperate": 400, "seperatte": 9, "seperrate": 9, "other": 3, "others": 29, "mothers": 400}
    rows = {r.word: r for r in spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert rows["seperate"].form == "separate" and rows["seperatte"].form == "seperate"
    assert rows["seperatte"].root == "separate" and rows["seperatte"].form_n == 400
    assert rows["other"].form is None and rows["other"].root == "other" and rows["other"].n_near == 1
    assert rows["separate"].form_n is None and len(rows) == len(counts)
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_counted_words(spark):
    texts = [(i, f"Übermäßig {'Gardening' * (i % 2)} {i} short ÉCOLIERS-gardening x×yzabcd") for i in range(90)] + [(None, "gardening"), (7, None)]
    want = Counter()
    for i, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            want[run if h % 31 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    got = {r.word: r.n for r in count_words(documents(spark, texts)).collect()}
    assert got == {w: n for w, n in want.items() if len(w) >= 7 and n >= 2}


def test_divergence_equals_its_definition(spark, tmp_path):
    rng = random.Random(2)
    rows = [(rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", "é", None]), t) for _, t in odd_texts() + odd_texts(3)]
    rows += [("fr", s, sentence(rng, 5)) for s in "ab"] + [("xx", "alone", "one Two two 3"), ("en", "mute", None)]
    table = spark.createDataFrame(rows, "lang string, source string, text string")
    table.write.parquet(str(tmp_path / "documents"))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{tmp_path}/documents/*.parquet')")
    got = [tuple(r) for r in source_divergence(table).collect()]
    assert sorted(got) == sorted(con.sql(SOURCE_DIVERGENCE_SQL).fetchall())
    assert {(r[0], r[4]) for r in got if r[0] == "fr"} == {("fr", 0)}
    assert source_divergence(table.limit(0)).count() == 0


def test_blocks_of_a_wide_one_hot_matrix():
    import numpy as np

    from arenastat.llm.source_divergence import _multiply

    rng = np.random.default_rng(1)
    row, column = np.nonzero(rng.random((6, 5000)) < 0.5)
    got = Counter()
    for i, j, n in _multiply(row, column):
        for key, count in zip(zip(i.tolist(), j.tolist()), n.tolist()):
            got[key] += count
    dense = np.zeros((6, 5000), np.int64)
    dense[row, column] = 1
    product = np.triu(dense.T @ dense, 1)
    assert len(got) == np.count_nonzero(product) and all(product[k] == n for k, n in got.items())
