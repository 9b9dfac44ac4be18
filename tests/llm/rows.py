"""Small invented documents with odd rows, for the tests of this folder."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, source string, n_words string, score string, size string, id string, chunk string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(n))


def documents(spark, texts):
    """A table with columns whose names also occur inside the operators."""
    rows = [(i, t, "s", "x", "x", "x", "x", "x") for i, t in texts]
    return spark.createDataFrame(rows, COLUMNS)


def odd_texts(seed: int = 1) -> list:
    """Shared passages, copies, blanks, nulls, one long text and a repeated row."""
    rng = random.Random(seed)
    pool = [sentence(rng, 40) for _ in range(4)]
    out = [(0, None), (1, ""), (2, " \n\t "), (3, "a"), (4, "a " * 300), (5, "ab" * 400)]
    for i in range(6, 60):
        parts = [sentence(rng, rng.randint(1, 20))]
        for _ in range(rng.randint(0, 3)):
            words = rng.choice(pool).split(" ")
            at = rng.randint(0, 20)
            parts += [" ".join(words[at : at + rng.randint(5, 40)]), sentence(rng, 2)]
        out.append((i, "\n".join(parts)))
    out.append((60, " ".join(pool) * 50))
    return [*out, out[20], (None, pool[0])]
