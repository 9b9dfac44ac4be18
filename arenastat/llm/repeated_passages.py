"""Remove passages of words that an earlier document already has.

Level-wise doubling: windows are first looked up by a short stretch of their words, and only
those whose stretch occurs in several documents are looked up again at twice that length, up
to the full window, while any are left.  At each length a window stands for itself through the stretch inside it
with the least hash, so neighbouring windows share one key and few keys travel.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenastat.llm import chunks
from arenastat.llm.hashing import Words, mix, sliding_min, slices, text_buffers, words


def lengths(window: int, shortest: int = 4) -> list[int]:
    """Ascending stretch lengths from about ``shortest``, each at most twice the one before, up to the window."""
    out = [window]
    while out[0] > shortest:
        out.insert(0, (out[0] + 1) // 2)
    return out


def chunk_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of a whole chunk, hashed about a megabyte at a time."""
    parts = []
    for a, b in slices(offsets):
        w = words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        parts.append((w.text + a, w.start + offsets[a], w.end + offsets[a], w.hash))
    return Words(*(np.concatenate(x) for x in zip(*parts))) if parts else words(data, offsets)


def _walk(documents: pa.Table, found: pa.Table | None, stretches: list[int]):
    """Go through the levels that have answers.

    Returns the words and either (keys, least ids) of the first level without an answer, or
    the index of every window that starts in an earlier document as well.
    """
    data, offsets = text_buffers(documents["text"])
    w = chunk_words(data, offsets)
    ids = chunks.order_ids(documents["id"])[w.text]
    window = stretches[-1]
    _, whole = w.grams(window)
    at = np.flatnonzero(whole)
    for level, length in enumerate(stretches):
        grams, _ = w.grams(length)
        keys, own = mix(sliding_min(grams, window - length + 1)[at]) if len(at) else grams[:0], ids[at]
        distinct, least, index = chunks.least_per_key(keys, own)
        answer = chunks.answers(found.filter(pa.compute.equal(found["level"], level))) if found is not None else []
        if not len(answer):
            return w, distinct, least
        if length == window:
            return w, at[(answer[index] > 0) | (least[index] < own)], None
        several = answer > 0
        several[index[own > least[index]]] = True
        at = at[several[index]]
    return w, at, None


def _sender(stretches: list[int], last: bool, count: int):
    """Sends the keys of the next level; at the last one, with the least id that has each."""

    def send(documents: pa.Table, found: pa.Table | None = None) -> pa.Table:
        _, keys, least = _walk(documents, found, stretches)
        if least is None:
            keys, least = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        chunk = documents["chunk"][0].as_py() if len(documents) else 0
        return chunks.send(chunk, keys, least if last else np.zeros(len(keys), np.uint8), count)

    return send


def _in_several(keys: np.ndarray, _: np.ndarray) -> np.ndarray:
    _, index, times = np.unique(keys, return_inverse=True, return_counts=True)
    return times[index] > 1


def _seen_earlier(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    _, least, index = chunks.least_per_key(keys, ids)
    return least[index] < ids


def _cut(documents: pa.Table, found: pa.Table, stretches: list[int]) -> pa.Table:
    w, hits, rest = _walk(documents, found, stretches)
    data, offsets = text_buffers(documents["text"])
    covered = np.zeros(len(w.hash) + 1, np.int32)
    if rest is None:
        np.add.at(covered, hits, 1)
        np.add.at(covered, hits + stretches[-1], -1)
    gone = np.cumsum(covered[:-1]) > 0
    following = np.append(w.start[1:], len(data))
    until = np.minimum(following, offsets[w.text + 1]) if len(w.text) else following[:0]
    edge = np.zeros(len(data) + 1, np.int32)
    np.add.at(edge, w.start[gone], 1)
    np.add.at(edge, until[gone], -1)
    keep = np.cumsum(edge[:-1], dtype=np.int32) == 0
    kept = np.concatenate((np.zeros(1, np.int32), np.cumsum(keep, dtype=np.int32)))[offsets]
    text = pa.StringArray.from_buffers(len(documents), pa.py_buffer(kept), pa.py_buffer(data[keep].tobytes()))
    count = len(documents)
    return pa.table(
        {
            "id": documents["id"],
            "text": pa.compute.if_else(pa.compute.is_null(documents["text"]).combine_chunks(), pa.scalar(None, pa.string()), text),
            "rest": documents["rest"],
            "n_words": np.bincount(w.text, minlength=count).astype(np.int64),
            "n_removed": np.bincount(w.text[gone], minlength=count).astype(np.int64),
        }
    )


def remove_repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 13) -> DataFrame:
    """``documents`` with repeated passages cut from the text, plus n_words and n_removed.

    A word goes when a run of ``window`` words that covers it also starts in a document with
    a smaller id.  Windows are judged on the texts as given, so the first document that has a
    passage keeps it whole.  A removed word takes the white space after it along.

    Null and empty texts stay as they are, with no words.  Documents without an id come after
    all others; rows that share an id never remove each other's words.  Input columns named
    n_words or n_removed are replaced.  An empty table gives an empty table.
    """
    stretches = lengths(window)
    rows, count = chunks.in_chunks(documents, id_col, text_col)
    found = None
    for level, length in enumerate(stretches):
        last = length == window
        sent = chunks.per_chunk(rows, _sender(stretches, last, count), chunks.SENT, found)
        judged = chunks.compare(sent, _seen_earlier if last else _in_several, np.int64 if last else np.uint8)
        judged = judged.withColumn("level", F.lit(level))
        found = judged if found is None else found.unionByName(judged)
    schema = T.StructType([rows.schema[c] for c in ("id", "text", "rest")]).add("n_words", "long").add("n_removed", "long")
    cut = chunks.per_chunk(rows, lambda docs, back: _cut(docs, back, stretches), schema, found)
    columns = [c for c in documents.columns if c not in ("n_words", "n_removed")]
    return cut.select(*chunks.with_rest(columns, id_col, text_col), "n_words", "n_removed")


def repeated_passage_report(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its words, how many of them repeat earlier documents, and a digest of the rest."""
    documents = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeated_passages(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256")
    )
