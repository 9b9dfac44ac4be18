from collections import Counter

from arenastat.llm.repeated_passages import remove_repeated_passages
from arenastat.llm.repeated_strings import remove_repeated_strings
from tests.llm.rows import WORD, documents, odd_texts


def test_passages_match_brute_force(spark):
    texts, size = odd_texts(), 13
    order = lambda i: 2**63 if i is None else i
    first = {}
    for i, text in texts:
        words = WORD.findall(text or "")
        for p in range(len(words) - size + 1):
            key = tuple(words[p : p + size])
            first[key] = min(first.get(key, 2**64), order(i))
    want = Counter()
    for i, text in texts:
        words = WORD.findall(text or "")
        gone = set()
        for p in range(len(words) - size + 1):
            if first[tuple(words[p : p + size])] < order(i):
                gone.update(range(p, p + size))
        want[i, len(words), len(gone), tuple(w for p, w in enumerate(words) if p not in gone)] += 1
    out = remove_repeated_passages(documents(spark, texts))
    got = Counter((r.doc_id, r.n_words, r.n_removed, tuple(WORD.findall(r.text or ""))) for r in out.collect())
    assert got == want
    assert any(k[2] for k in got)
    assert {r.score for r in out.collect()} == {"x"}


def test_untouched_texts_keep_their_white_space_and_nulls(spark):
    texts = [(1, " one\n two  "), (2, None), (3, "")]
    assert [(r.doc_id, r.text) for r in remove_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()] == texts


def test_strings_match_brute_force(spark):
    texts, size = odd_texts(2), 50
    raw = [(i, (t or "").encode()) for i, t in texts]
    times = Counter(b[p : p + size] for _, b in raw for p in range(len(b) - size + 1))
    want = Counter()
    for i, b in raw:
        spans = []
        for p in range(len(b) - size + 1):
            if times[b[p : p + size]] > 1:
                if spans and p <= spans[-1][1]:
                    spans[-1][1] = p + size
                else:
                    spans.append([p, p + size])
        gone = {p for a, e in spans for p in range(a, e)}
        want[i, len(b), tuple(map(tuple, spans)), bytes(x for p, x in enumerate(b) if p not in gone)] += 1
    out = remove_repeated_strings(documents(spark, texts), length=size).collect()
    assert Counter((r.doc_id, r.n_bytes, tuple((s.start, s.end) for s in r.spans), bytes(r.kept)) for r in out) == want


def alternating(size: int, swap: bool) -> str:
    """The Thue-Morse sequence, whose halves many polynomial hashes can't tell apart."""
    return "".join("ab"[(i.bit_count() + swap) % 2] for i in range(size))


def test_patterned_words_are_told_apart(spark):
    one, other = (" ".join([alternating(1024, swap)] * 13) for swap in (False, True))
    texts = [(1, one), (2, other), (3, one)]
    got = {r.doc_id: r.n_removed for r in remove_repeated_passages(documents(spark, texts)).collect()}
    assert got == {1: 0, 2: 0, 3: 13}
    texts = [(1, alternating(1024, False)), (2, alternating(1024, True))]
    assert all(not r.spans for r in remove_repeated_strings(documents(spark, texts), length=1024).collect())


def test_longer_and_shorter_windows(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    texts = [(1, passage), (2, f"a {passage} b"), (3, passage.replace("w30", "x"))]
    for window, removed in ((50, {1: 0, 2: 60, 3: 0}), (5, {1: 0, 2: 60, 3: 59}), (1, {1: 0, 2: 60, 3: 59})):
        out = remove_repeated_passages(documents(spark, texts), window=window).collect()
        assert {r.doc_id: r.n_removed for r in out} == removed


def test_empty_tables(spark):
    none = documents(spark, [])
    assert remove_repeated_passages(none).count() == 0
    assert remove_repeated_strings(none).count() == 0
