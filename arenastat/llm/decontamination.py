"""Find documents that contain passages of a benchmark, give or take a few edits.

Q-gram lemma filtering.  Edits destroy few of a passage's q-grams (strings of q bytes), so a
document that holds the passage shares at least a known number of them, all near one diagonal
of the two texts.  Shared q-grams are counted in overlapping bands of diagonals; regions that
reach the number are verified by an alignment that stays within the band.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenastat.llm.hashing import U, prefix_sums, slices, substring_hash, text_buffers

Q = 10
PIECE = 200  # bytes that are compared at once; longer items are cut into overlapping pieces
SHORT = 40  # shorter items must stand in a document unchanged, as whole words
BAND = 64
BLOCK_BYTES = 2 << 20  # benchmark text that is compared in one pass over the documents
PAIRS = 1 << 22  # shared q-grams that are held before they are counted
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def edit_budget(length: int) -> int:
    """Edits allowed in a passage: one for every 20 bytes, none in a short one."""
    return length // 20 if length >= SHORT else 0


def _folded(text: str) -> bytes:
    return _FOLD[np.frombuffer(text.encode(), np.uint8)].tobytes()


@dataclass
class Index:
    """The q-grams of a block of benchmark pieces, sorted by hash."""

    pieces: list[tuple[int, np.ndarray]]  # item id and bytes
    needed: np.ndarray  # shared q-grams that each piece needs
    grams: np.ndarray
    first: np.ndarray  # of each distinct gram's entries
    piece: np.ndarray
    at: np.ndarray
    known: np.ndarray  # bitmap over 22 bits of the hash, to pass over most bytes quickly


def index_items(items: list[tuple[int, str]]) -> Index:
    pieces = []
    for item, text in items:
        data = _FOLD[np.frombuffer(text.encode(), np.uint8)]
        last = max(0, len(data) - PIECE)
        for start in sorted({*range(0, last, PIECE // 2), last}) if len(data) >= Q else []:
            pieces.append((item, data[start : start + PIECE]))
    hashes = [substring_hash(prefix_sums(p), i := np.arange(len(p) - Q + 1), i + Q) for _, p in pieces]
    grams = np.concatenate([*hashes, np.zeros(0, U)])
    order = np.argsort(grams, kind="stable")
    distinct, first = np.unique(grams[order], return_index=True)
    known = np.zeros(1 << 22, bool)
    known[distinct >> U(42)] = True
    return Index(
        pieces,
        np.array([len(p) + 1 - Q * (edit_budget(len(p)) + 1) for _, p in pieces], np.int64),
        distinct,
        np.append(first, len(grams)),
        np.repeat(np.arange(len(pieces)), [len(h) for h in hashes])[order],
        np.concatenate([np.arange(len(h)) for h in hashes] + [np.zeros(0, np.int64)])[order].astype(np.int64),
        known,
    )


def banded_alignment(piece: np.ndarray, text: np.ndarray, low: int) -> tuple[int, int]:
    """Fewest edits that turn ``piece`` into some part of ``text``, and where that part ends.

    Only the BAND diagonals from ``low`` on are filled in.  Bytes beyond the text's ends match
    nothing, which costs as much as leaving out a byte of the piece.
    """
    region = np.full(len(piece) + BAND, 256, np.int16)
    part = text[max(0, low) : max(0, low + len(region))]
    region[max(0, -low) : max(0, -low) + len(part)] = part
    steps = np.arange(BAND)
    cost = np.zeros(BAND, np.int64)
    for i, byte in enumerate(piece):
        step = cost + (region[i : i + BAND] != byte)
        step[:-1] = np.minimum(step[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(step - steps) + steps
    best = int(cost.argmin())
    return int(cost[best]), min(len(text), len(piece) + low + best)


def _whole_words(piece: np.ndarray, text: np.ndarray, low: int) -> tuple[int, int]:
    """No edits, and where ``piece`` ends in the band from ``low`` on; an edit if no such words stand there."""
    begin, before = max(0, low), max(0, low - 1)
    words = re.compile(rb"(?<![a-z0-9\x80-\xff])%b(?![a-z0-9\x80-\xff])" % re.escape(piece.tobytes()))
    found = words.search(text[before : max(0, low + BAND + len(piece) + 1)].tobytes(), begin - before)
    return (0, before + found.end()) if found else (1, 0)


def _count_bands(start: np.ndarray, text: np.ndarray, place: np.ndarray, index: Index, bands: int) -> tuple[np.ndarray, np.ndarray]:
    """(key, count): shared q-grams by text, piece and band of diagonals.

    A text that repeats itself may share very many with a piece that does too, so they are
    listed and counted PAIRS at a time.
    """
    times = index.first[place + 1] - index.first[place]
    total = np.cumsum(times)
    keys, counts = [], []
    for part in np.split(np.arange(len(start)), np.searchsorted(total, np.arange(PAIRS, total[-1], PAIRS))):
        n = times[part]
        entry = np.repeat(index.first[place[part]] - np.cumsum(n) + n, n) + np.arange(n.sum())
        half = (np.repeat(start[part], n) - index.at[entry] + PIECE) // (BAND // 2)
        key = (np.repeat(text[part], n) * len(index.pieces) + index.piece[entry]) * bands + half
        key, count = np.unique(np.concatenate((key, key + 1)), return_counts=True)  # band b has halves b - 1 and b
        keys.append(key)
        counts.append(count)
    key, at = np.unique(np.concatenate(keys), return_inverse=True)
    return key, np.bincount(at, weights=np.concatenate(counts))


def _leaks(data: np.ndarray, offsets: np.ndarray, index: Index) -> Iterator[tuple[int, int, int, int, int]]:
    """(text, item, start, end, edits) of each piece found in a few texts."""
    if len(data) < Q or not len(index.grams):
        return
    data = _FOLD[data]
    start = np.arange(len(data) - Q + 1)
    hashes = substring_hash(prefix_sums(data), start, start + Q)
    start = np.flatnonzero(index.known[hashes >> U(42)])
    place = np.minimum(np.searchsorted(index.grams, hashes[start]), len(index.grams) - 1)
    text = np.searchsorted(offsets, start, "right") - 1
    real = (index.grams[place] == hashes[start]) & (start + Q <= offsets[text + 1])
    start, place, text = start[real], place[real], text[real]
    if not len(start):
        return
    bands = (int(np.diff(offsets).max()) + PIECE) // (BAND // 2) + 2
    key, count = _count_bands(start - offsets[text], text, place, index, bands)
    which = key // bands % len(index.pieces)
    enough = count >= index.needed[which]
    exact = set()
    for k, piece in zip(key[enough].tolist(), which[enough].tolist()):
        doc, low = k // bands // len(index.pieces), (k % bands - 1) * (BAND // 2) - PIECE
        item, wanted = index.pieces[piece]
        if (doc, item) in exact:
            continue
        body = data[offsets[doc] : offsets[doc + 1]]
        edits, end = _whole_words(wanted, body, low) if len(wanted) < SHORT else banded_alignment(wanted, body, low)
        if edits <= edit_budget(len(wanted)):
            yield doc, item, max(0, end - len(wanted)), end, edits
        if edits == 0:
            exact.add((doc, item))


def _blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in blocks of about BLOCK_BYTES, one in the driver at a time."""
    items = benchmark.select(F.col(f"`{item_col}`").cast("long").alias("item"), F.col(f"`{text_col}`").alias("text")).dropna()
    count = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    for i in range(count):
        block = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == i)
        yield [(r["item"], r["text"]) for r in block.distinct().toLocalIterator()]


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(id, item, start, end, edits) for each document and benchmark item that it contains.

    A document contains an item when a piece of up to PIECE bytes of it stands in the
    document with at most one edit for every 20 bytes, A-Z counting as a-z.  Items under SHORT
    bytes must stand there unchanged, as whole words; those under Q bytes, which any text may hold
    by chance, must be all of its text but white space at the ends.  start and end are
    bytes of the document around the best such piece, or the first one without edits.
    Documents without a leak have no row.

    Null and blank texts contain nothing; null and blank items are in no document.  Repeated documents have a row each, repeated items one.  Extra columns are
    ignored.  The benchmark is compared in blocks, each in one pass over the documents.
    """
    rows = documents.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    names = ["id", "item", "start", "end", "edits"]
    schema = ", ".join(f"`{n}` long" for n in names)

    def against(items: list[tuple[int, str]]) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = index_items(items)
            tiny = {}
            for item, text in items:
                if 0 < len(text.strip().encode()) < Q:
                    tiny.setdefault(_folded(text.strip()), []).append(item)
            for batch in batches:
                data, offsets = text_buffers(batch["text"])
                ids = batch["id"].to_pylist()
                best = {}
                for a, b in slices(offsets):
                    for doc, item, *found in _leaks(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], index):
                        key = (a + doc, item)
                        best[key] = min(best.get(key, found), found, key=lambda x: (x[2], x[0]))
                for doc in np.flatnonzero(np.diff(offsets) < SHORT).tolist() if tiny else []:
                    text = data[offsets[doc] : offsets[doc + 1]].tobytes().decode()
                    start = len(text[: len(text) - len(text.lstrip())].encode())
                    for item in tiny.get(_folded(text.strip()), []):
                        best[doc, item] = (start, start + len(text.strip().encode()), 0)
                out = [(ids[doc], item, *found) for (doc, item), found in best.items()]
                yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in out], pa.int64()) for i in range(5)], names=names)

        return rows.mapInArrow(search, schema)

    found = None
    for items in _blocks(benchmark, item_col, item_text_col):
        found = against(items) if found is None else found.unionByName(against(items))
    return found


def benchmark_leak_report(spark: SparkSession, base: str) -> DataFrame:
    """All documents that contain benchmark passages, with the passages."""
    documents, benchmark = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("documents", "benchmark"))
    return benchmark_leaks(documents, benchmark).withColumnsRenamed({"id": "doc_id", "item": "item_id"})
