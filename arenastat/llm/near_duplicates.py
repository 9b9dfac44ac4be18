"""Groups of documents that share most of their word shingles.

MinHash with odd sketches.  Every document gets MinHash samples; bands of them find
candidates, and all of them are folded into a small bitmap of parities.  The population count
of two bitmaps' XOR tells how many samples differ, which is precise for high similarities, so
most candidates below the threshold go without a look at their texts.  A larger bitmap folds
the whole set the same way and bounds the number of shingles that differ.  Candidates that
pass are confirmed on their full shingle sets.

A group of n copies doesn't cost n * n pairs.  Documents with equal sets count as one.  In
each band bucket, all members are first compared with its most connected one.  Only members
that this leaves outside the bucket's main group are then compared with the other members.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenastat.llm.hashing import U, mix, seeds, slices, text_buffers, words
from arenastat.operators.components import connected_components
from arenastat.session import checkpoint_root

SAMPLES, ROWS_PER_BAND, SKETCH_BITS, SET_BITS = 128, 4, 256, 2048
_SKETCH = [f"sketch{i}" for i in range(SKETCH_BITS // 64)]
_FACTORS = seeds(SAMPLES, 1) | U(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of the distinct shingles of each text, in this order.

    A text with fewer than ``size`` words has one shingle, all its words.
    """
    w = words(data, offsets, folded=True)
    grams, whole = w.grams(size)
    text, found = [w.text[: len(grams)][whole]], [grams[whole]]
    counts = np.bincount(w.text, minlength=len(offsets) - 1)
    first = np.searchsorted(w.text, np.arange(len(counts)))
    for n in range(1, size):
        few = np.flatnonzero(counts == n)
        if len(few):
            text.append(few)
            found.append(mix(w.grams(n)[0][first[few]] + U(n)))
    text, found = np.concatenate(text), np.concatenate(found)
    order = np.lexsort((found, text))
    text, found = text[order], found[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (found[1:] != found[:-1])
    return text[new], found[new]


def _signatures(ids: pa.Array, text: pa.Array, size: int) -> Iterator[pa.RecordBatch]:
    data, offsets = text_buffers(text)
    for a, b in slices(offsets, texts=400):  # each takes SET_BITS counters for a moment
        owner, found = shingle_sets(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], size)
        count = np.bincount(owner, minlength=b - a).astype(np.int64)
        some = np.flatnonzero(count)
        start = np.searchsorted(owner, some)
        least = np.zeros((b - a, SAMPLES), U)
        sums = np.zeros((2, b - a), U)
        if len(some):
            for i, factor in enumerate(_FACTORS):
                least[some, i] = np.minimum.reduceat(found * factor, start)
            for i in (0, 1):
                sums[i, some] = np.add.reduceat(mix(found ^ seeds(2, 2)[i]), start)
        bands = np.repeat(seeds(SAMPLES // ROWS_PER_BAND, 3)[None], b - a, 0)
        for i in range(ROWS_PER_BAND):
            bands = mix(bands ^ least[:, i::ROWS_PER_BAND])
        place = mix(least + seeds(SAMPLES, 4)) % U(SKETCH_BITS)
        bit = U(1) << (place & U(63))
        sketch = [np.bitwise_xor.reduce(np.where(place >> U(6) == i, bit, U(0)), axis=1) for i in range(len(_SKETCH))]
        folded = np.bincount(owner * SET_BITS + (found % U(SET_BITS)).astype(np.int64), minlength=(b - a) * SET_BITS)
        parity = np.packbits((folded & 1).astype(np.uint8)).view(np.int64)
        lists = lambda flat: pa.ListArray.from_arrays(
            pa.array(np.arange(b - a + 1, dtype=np.int32) * (len(flat) // (b - a))), pa.array(flat)
        )
        yield pa.RecordBatch.from_arrays(
            [
                ids[a:b],
                pa.array(count),
                *(pa.array(x.view(np.int64)) for x in sums),
                lists(bands.ravel().view(np.int64)),
                lists(parity),
                *(pa.array(x.view(np.int64)) for x in sketch),
            ],
            names=["id", "n_shingles", "set1", "set2", "bands", "parity", *_SKETCH],
        )


def differing_bits(percent: int, loss: float = 1e-7) -> int:
    """The most sketch bits that differ at ``percent`` similarity, but for a share ``loss`` of pairs."""
    differ, left = SAMPLES, loss
    p = 1 - percent / 100
    while differ > 0:
        left -= math.comb(SAMPLES, differ) * p**differ * (1 - p) ** (SAMPLES - differ)
        if left < 0:
            break
        differ -= 1
    mean = SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** (2 * differ))
    return math.ceil(mean + 3 * math.sqrt(mean / 2))


def _sets_may_match(percent: int) -> Column:
    """False where the bitmaps of whole sets x and y show that too many shingles differ.

    Shingles that differ flip one bit each, so there are never fewer of them than bits that
    differ.  The second bound allows for those that cancel out, with 5.5 standard deviations.
    """
    most = (F.col("x.n_shingles") + F.col("y.n_shingles")) * ((100 - percent) / (100 + percent))
    expected = SET_BITS / 2 * (1 - F.exp(most * (-2 / SET_BITS)))
    load = most * (4 / SET_BITS)
    spread = F.sqrt(SET_BITS / 4 * (1 - F.exp(-load) * (1 + load)))
    differ = F.zip_with("x.parity", "y.parity", lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    return F.aggregate(differ, F.lit(0), lambda total, n: total + n) <= F.least(most, expected + 5.5 * spread + 1)


def _similar(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [text_buffers(batch[name]) for name in ("text_a", "text_b")]
            for i, j in slices(sides[0][1] + sides[1][1]):
                sets = [shingle_sets(data[at[i] : at[j]], at[i : j + 1] - at[i], size) for data, at in sides]
                row, found = (np.concatenate(x) for x in zip(*sets))
                order = np.lexsort((found, row))
                row, found = row[order], found[order]
                shared = np.bincount(row[1:][(row[1:] == row[:-1]) & (found[1:] == found[:-1])], minlength=j - i)
                union = np.bincount(row, minlength=j - i) - shared
                linked = pa.array((100 * shared >= percent * union) & (union > 0))
                yield batch.slice(i, j - i).select(["a", "b"]).filter(linked)

    side = lambda name: texts.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(confirm, "a long, b long")


def near_duplicate_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """Per document: id, n_shingles, component_id and kept.

    Documents are linked when their sets of ``shingle``-word shingles, with A-Z as a-z, have a
    Jaccard similarity of ``percent`` or more.  component_id is the smallest id that links
    lead to; kept marks the document that has it.

    A text with fewer words has one shingle, all its words.  Null, empty and blank texts have
    none, are linked with nothing and are kept.  Rows that share an id count as one document.
    Rows without an id are kept with a null component.  Extra columns are ignored.
    """
    checkpoint_root(documents.sparkSession)
    rows = documents.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _signatures(batch["id"], batch["text"], shingle)

    columns = "id long, n_shingles long, set1 long, set2 long, bands array<long>, parity array<long>"
    signed = rows.mapInArrow(sign, ", ".join([columns, *(f"{x} long" for x in _SKETCH)])).checkpoint()
    same_set = ["n_shingles", "set1", "set2"]
    sets = signed.filter("n_shingles > 0 AND id IS NOT NULL").groupBy(*same_set).agg(F.min("id").alias("first"))

    firsts = signed.join(sets.select(F.col("first").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    keyed = firsts.select("id", F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1")
    members = keyed.join(shared, "band").checkpoint()
    reach = members.groupBy("id").agg(F.sum("size").alias("reach"))
    centres = members.join(reach, "id").groupBy("band").agg(F.max_by("id", F.struct("reach", -F.col("id"))).alias("centre"))
    texts = rows.join(reach.select("id"), "id", "left_semi").checkpoint()
    sketches = signed.select("id", "n_shingles", "parity", *_SKETCH).join(reach.select("id"), "id", "left_semi")

    pair = [F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")]
    differ = [F.bit_count(F.col(f"x.{s}").bitwiseXOR(F.col(f"y.{s}"))) for s in _SKETCH]
    may_match = (sum(differ[1:], differ[0]) <= differing_bits(percent)) & _sets_may_match(percent)
    spokes = members.join(centres, "band").filter("id <> centre").select("id", F.col("centre").alias("other")).distinct()
    near = (
        spokes.join(sketches.alias("x"), "id")
        .join(sketches.withColumnRenamed("id", "other").alias("y"), "other")
        .filter(may_match)
        .select(*pair)
    )
    links = _similar(near.distinct(), texts, shingle, percent).checkpoint()

    group = connected_components(links, "a", "b").withColumnRenamed("node", "id").checkpoint()
    placed = members.join(group, "id", "left").withColumn("component", F.coalesce("component", "id"))
    main = placed.join(centres.withColumnRenamed("centre", "id"), ["band", "id"]).select("band", F.col("component").alias("main"))
    strays = placed.join(main, "band").filter("component <> main").select("band", "id", "component")
    others = placed.select("band", "id", "component").join(strays.select("band").distinct(), "band", "left_semi")
    apart = (F.col("x.band") == F.col("y.band")) & (F.col("x.component") != F.col("y.component"))
    across = (
        strays.join(sketches, "id").alias("x")
        .join(others.join(sketches, "id").alias("y"), apart & may_match)
        .select(F.col("x.id").alias("id"), F.col("y.id").alias("other"))
        .select(*pair)
    )
    more = _similar(across.distinct(), texts, shingle, percent)
    group = connected_components(links.unionByName(more), "a", "b")

    known = signed.select("id", *same_set).join(sets, same_set, "left")
    return known.join(group.withColumnRenamed("node", "first"), "first", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.coalesce("component", "first", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component", "first", "id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_report(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of all documents by four-word shingles."""
    return near_duplicate_groups(spark.read.parquet(f"{base}/documents.parquet"), shingle=4)
