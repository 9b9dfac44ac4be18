import random

from arenastat.llm.near_duplicates import near_duplicate_groups
from tests.llm.rows import WORD, documents, odd_texts, sentence


def groups(texts, size, percent):
    sets = {}
    for i, text in texts:
        words = WORD.findall((text or "").lower())
        grams = {tuple(words[p : p + size]) for p in range(len(words) - size + 1)}
        sets[i] = grams or ({tuple(words)} if words else set())
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    return {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def test_groups_match_brute_force(spark):
    rng = random.Random(4)
    texts = [(i, t) for i, t in odd_texts(3) if i is not None]
    base = sentence(rng, 120).split(" ")
    for i in range(100, 140):  # copies of one text with more and more words changed
        words = list(base)
        for _ in range((i - 100) // 4):
            words[rng.randrange(len(words))] = sentence(rng, 1)
        texts.append((i, " ".join(words).upper() if i % 2 and "ß" not in base else " ".join(words)))
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(documents(spark, texts)).collect()}
    assert got == groups(texts, 5, 80)


def test_rows_without_id_are_kept_and_empty_tables_work(spark):
    rows = near_duplicate_groups(documents(spark, [(None, "a b c d e f"), (1, "a b c d e f")])).collect()
    assert [(r.doc_id, r.kept) for r in sorted(rows, key=str)] == [(1, True), (None, True)]
    assert near_duplicate_groups(documents(spark, [])).count() == 0
