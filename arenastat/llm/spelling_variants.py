"""Group spelling variants: rare words that are one letter away from a much more frequent word.

Reduced-alphabet generation: every letter is hashed to one of a few symbols, so words shrink to
far fewer reduced words.  Each reduced word's whole one-edit neighbourhood is generated and
looked up among the reduced words that occur; words behind neighbouring reduced words are then
compared letter by letter.  No edit can move a word further than one edit in the reduced
alphabet, so no pair is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenastat.llm.hashing import U, Powers, mix, seeds
from arenastat.session import checkpoint_root

SYMBOLS = 6
_CELLS = 1 << 20  # neighbours generated at a time
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _reduced(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(indexes, symbols) of the words of each length; symbols has a row for each word."""
    texts = words.to_pylist()
    length = np.fromiter(map(len, texts), np.int64, len(texts))
    for n in np.unique(length).tolist():
        at = np.flatnonzero(length == n)
        step = max(_CELLS // max(n, 1), 1)
        for part in np.split(at, range(step, len(at), step)):
            points = np.frombuffer("".join(texts[i] for i in part).encode("utf-32-le"), np.uint32)
            yield part, (mix(points.astype(U)) % U(SYMBOLS)).astype(np.uint8).reshape(len(part), n)


def _totals(symbols: np.ndarray) -> np.ndarray:
    """Hashes of all beginnings of each reduced word; the last column is that of the whole."""
    up, _ = Powers.upto(symbols.shape[1] + 2)
    out = np.zeros((len(symbols), symbols.shape[1] + 1), U)
    np.cumsum(seeds(SYMBOLS)[symbols] * up[: symbols.shape[1]], axis=1, out=out[:, 1:])
    return out


def _neighbours(symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, hash) of every reduced word one edit away, each once, a stretch of places at a time.

    Of equal results only one is made: a symbol is deleted at the end of its run, and inserted
    before a different one.
    """
    sums, code = _totals(symbols), seeds(SYMBOLS)
    n = symbols.shape[1]
    up, down = Powers.upto(n + 2)
    whole = sums[:, -1:]
    step = max(_CELLS // (len(symbols) * 2 * SYMBOLS), 1)
    for a in range(0, n + 1, step):
        inner = np.arange(a, min(a + step, n))
        here = symbols[:, inner]
        last = np.ones(here.shape, bool)
        if len(inner):
            following = symbols[:, a + 1 : a + 1 + len(inner)]
            last[:, : following.shape[1]] = here[:, : following.shape[1]] != following
            without = sums[:, inner] + (whole - sums[:, inner + 1]) * down[1]
            yield np.nonzero(last)[0], without[last]
        places = np.arange(a, min(a + step, n + 1))
        for c in range(SYMBOLS):
            other = here != c
            yield np.nonzero(other)[0], (whole + (code[c] - code[here]) * up[inner])[other]
            longer = sums[:, places] + code[c] * up[places] + (whole - sums[:, places]) * up[1]
            fits = np.ones(longer.shape, bool)
            fits[:, : here.shape[1]] = other
            yield np.nonzero(fits)[0], longer[fits]


def _with_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word with the hash of its reduced word and the reduced word itself."""
    for batch in batches:
        code, reduced = np.zeros(len(batch), U), np.empty(len(batch), object)
        for at, symbols in _reduced(batch["word"]):
            code[at] = mix(_totals(symbols)[:, -1])
            reduced[at] = [row.tobytes() for row in symbols]
        columns = [*batch.columns, pa.array(code.view(np.int64)), pa.array(reduced, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "code", "reduced"])


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(code, other) for each reduced word and neighbour; of two neighbours the lesser looks up the greater."""
    for batch in batches:
        by_length: dict[int, list[bytes]] = {}
        for word in batch["reduced"].to_pylist():
            by_length.setdefault(len(word), []).append(word)
        for n, same in by_length.items():
            step = max(_CELLS // (2 * SYMBOLS * (n + 1)), 1)
            for first in range(0, len(same), step):
                part = same[first : first + step]
                symbols = np.frombuffer(b"".join(part), np.uint8).reshape(len(part), n)
                own = mix(_totals(symbols)[:, -1]).view(np.int64)
                for row, hashed in _neighbours(symbols):
                    other = mix(hashed).view(np.int64)
                    up = other > own[row]
                    yield pa.RecordBatch.from_arrays([pa.array(own[row][up]), pa.array(other[up])], names=["code", "other"])


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): every ordered pair of words that one code point inserted, deleted or
    replaced turns into each other.  ``words`` has distinct words with their counts n."""
    checkpoint_root(words.sparkSession)
    kept = words.select("word", "n").filter("word IS NOT NULL")
    coded = kept.mapInArrow(_with_codes, "word string, n long, code long, reduced binary").checkpoint()
    codes = coded.select(F.col("code").alias("other")).distinct()
    links = coded.select("reduced").distinct().mapInArrow(_links, "code long, other long").join(codes, "other")
    left = coded.select("code", F.col("word").alias("a"), F.col("n").alias("a_n"))
    right = coded.select(F.col("code").alias("other"), F.col("word").alias("b"), F.col("n").alias("b_n"))
    one_edit = F.levenshtein("a", "b", 1) == 1
    across = links.repartition("code").dropDuplicates(["code", "other"]).join(left, "code").join(right, "other")
    within = left.join(right, (F.col("code") == F.col("other")) & (F.col("a") < F.col("b")))
    pairs = across.filter(one_edit).select("a", "a_n", "b", "b_n").unionByName(within.filter(one_edit).select("a", "a_n", "b", "b_n"))
    both = F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")),
    )
    return pairs.select(F.inline(both))


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Each word with its more frequent form, if any: word, form, root, n, n_near, form_n.

    words: distinct words (word) with their counts (n); null words are left out.  The form is the
    most frequent of the near words, the smallest of equally frequent ones, if it occurs at least
    ``ratio`` (2 or more) times as often as the word; else null.  root follows forms to the last,
    and is the word itself where there is none.  n_near counts the near words.
    """
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    frequent = -F.col("best.less") >= ratio * F.col("n")
    rows = (
        words.select("word", "n").filter("word IS NOT NULL").join(near, "word", "left")
        .select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(frequent, F.col("best.form")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n"),
        )
        .checkpoint()
    )
    forms = rows.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    # Counts grow by the ratio at each step, which bounds the steps; each round doubles those taken.
    steps = math.log(max(rows.agg(F.max("n")).first()[0] or 1, 2), ratio) + 1
    for _ in range(math.ceil(math.log2(steps))):
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        forms = forms.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return rows.join(forms, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def count_words(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_length: int = 7, least_count: int = 2) -> DataFrame:
    """Distinct words (word) of all whole texts with their counts (n).

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with only A-Z lower-cased.  To
    try grouping on known slips, one occurrence in 31, chosen by a checksum of document and word,
    loses a letter.  Null texts have no words, and a null id counts as an empty one.  Words
    shorter than ``least_length`` or rarer than ``least_count`` are left out.
    """
    runs = F.regexp_extract_all(F.col(f"`{text_col}`"), F.lit(f"[A-Za-zÀ-ÿ]{{{least_length},}}"), F.lit(0))
    found = documents.select(F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit("")).alias("id"), F.explode(runs).alias("run"))
    found = found.select("id", F.translate("run", _UPPER, _LOWER).alias("run"))
    checksum = found.select("run", F.crc32(F.concat("id", F.lit(":"), "run")).alias("h"))
    place = (F.col("h") % F.length("run")).cast("int")
    slipped = F.concat(F.substring("run", F.lit(1), place), F.substring("run", place + 2, F.length("run")))
    words = checksum.select(F.when(F.col("h") % 31 == 0, slipped).otherwise(F.col("run")).alias("word"))
    return words.filter(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least_count)


def spelling_variant_report(spark: SparkSession, base: str) -> DataFrame:
    """Every longer word of the documents, with the form that it is a variant of."""
    words = count_words(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text"))
    checkpoint_root(spark)
    return spelling_variants(words.checkpoint())
