"""Remove byte strings that stand anywhere else in the corpus too.

Prefix doubling over a sampled suffix array.  Positions are first ranked by a short string
from each on; Spark sorts these ranks by hash range.  Of neighbouring positions only one, that
with the least rank in reach, is compared for all, and positions whose rank is unique drop
out.  The rest are ranked again by the full threshold length, first as whole stretches of
neighbours, which settles copied text at once, and then one by one where copies begin or end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenastat.llm import chunks
from arenastat.llm.hashing import mix, prefix_sums, sliding_min, slices, substring_hash, text_buffers

_PAIR = np.dtype([("stretch", np.uint64), ("times", np.uint8)])
_REPEATED, _ONE_BY_ONE = 1, 2


def _stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring positions that share the least rank among their short strings.

    first, last: the run's positions; rank: the shared rank; hash: of all bytes that strings
    of ``length`` from these positions cover; looped: a string may repeat inside the run.
    """
    short = max(1, length // 3)
    width = length - short + 1
    found = []
    for a, b in slices(offsets):
        part = data[offsets[a] : offsets[b]]
        if len(part) < length:
            continue
        at = offsets[a : b + 1] - offsets[a]
        sums = prefix_sums(part)
        start = np.arange(len(part) - short + 1)
        ranks = substring_hash(sums, start, start + short)
        least = sliding_min(ranks, width)
        text = np.repeat(np.arange(b - a), np.diff(at))
        whole = text[: len(least)] == text[length - 1 :]
        begins = whole.copy()
        begins[1:] &= ~(whole[:-1] & (least[1:] == least[:-1]) & (text[1 : len(least)] == text[: len(least) - 1]))
        first = np.flatnonzero(begins)
        if not len(first):
            continue
        run = np.cumsum(begins) - 1
        last = np.flatnonzero(whole & np.append(begins[1:] | ~whole[1:], True))
        again = whole & (ranks[: len(least)] == least) & ~np.append(begins[1:] | ~whole[1:], True)
        looped = np.bincount(run[again], minlength=len(first)) > 0
        found.append((first + offsets[a], last + offsets[a], mix(least[first]), substring_hash(sums, first, last + length), looped))
    names = ("first", "last", "rank", "hash", "looped")
    kinds = (np.int64, np.int64, np.uint64, np.uint64, bool)
    return {n: np.concatenate([x[i] for x in found]) if found else np.zeros(0, k) for i, (n, k) in enumerate(zip(names, kinds))}


def _distinct_stretches(runs: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct (rank, hash) pairs, how often each comes (2 at most), and each run's index."""
    order = np.lexsort((runs["hash"], runs["rank"]))
    rank, whole = runs["rank"][order], runs["hash"][order]
    new = np.ones(len(order), bool)
    new[1:] = (rank[1:] != rank[:-1]) | (whole[1:] != whole[:-1])
    index = np.empty(len(order), np.int64)
    index[order] = np.cumsum(new) - 1
    entries = np.zeros(int(new.sum()), _PAIR)
    entries["stretch"] = whole[new]
    entries["times"] = np.minimum(np.bincount(index, minlength=len(entries)), 2)
    entries["times"][index[runs["looped"]]] |= 4
    return rank[new], entries, index


def _judge_stretches(ranks: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Which stretches stand elsewhere whole, and which need a look at each position.

    A rank with several different stretches needs that look, since strings may be shared
    between them; of equal stretches only the first then takes part.
    """
    order = np.lexsort((entries["stretch"], ranks))
    rank, whole, times = ranks[order], entries["stretch"][order], entries["times"][order]
    new_rank = np.ones(len(order), bool)
    new_rank[1:] = rank[1:] != rank[:-1]
    new = new_rank.copy()
    new[1:] |= whole[1:] != whole[:-1]
    group, kind = np.cumsum(new) - 1, np.cumsum(new_rank) - 1
    total = np.bincount(group, weights=times & 3)
    several = np.bincount(kind, weights=new) > 1
    several |= np.bincount(kind, weights=times & 4) > 0
    out = np.zeros(len(order), np.uint8)
    out[order] = np.where(total[group] > 1, _REPEATED, 0) | np.where(several[kind] & new, _ONE_BY_ONE, 0)
    return out


def _strings(data: np.ndarray, offsets: np.ndarray, first: np.ndarray, last: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """All positions of the given runs, and the hashes of the strings from them on."""
    sizes = last - first + 1
    at = np.repeat(first - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes) + np.arange(sizes.sum()) if len(first) else first
    out = np.zeros(len(at), np.uint64)
    for a, b in slices(offsets):
        i, j = np.searchsorted(at, [offsets[a], offsets[b]])
        if j > i:
            start = at[i:j] - offsets[a]
            out[i:j] = substring_hash(prefix_sums(data[offsets[a] : offsets[b]]), start, start + length)
    return at, out


def _answers(back: pa.Table, level: int) -> np.ndarray:
    return chunks.answers(back.filter(pa.compute.equal(back["level"], level)))


def _second_look(documents: pa.Table, back: pa.Table, length: int):
    """Runs that are repeated whole, and the strings that are compared one by one."""
    data, offsets = text_buffers(documents["text"])
    runs = _stretches(data, offsets, length)
    _, entries, index = _distinct_stretches(runs)
    answer = _answers(back, 0)[index] if len(index) else np.zeros(0, np.uint8)
    whole = (answer & _REPEATED) > 0
    _, leader = np.unique(index, return_index=True)
    leads = np.zeros(len(index), bool)
    leads[leader] = True
    looked = ((answer & _ONE_BY_ONE) > 0) & leads
    at, strings = _strings(data, offsets, runs["first"][looked], runs["last"][looked], length)
    known = np.repeat(whole[looked], (runs["last"] - runs["first"] + 1)[looked])
    keys, index = np.unique(strings, return_inverse=True)
    times = np.minimum(np.bincount(index, minlength=len(keys)), 2).astype(np.uint8)
    times[index[known]] = 2
    return data, offsets, runs["first"][whole], runs["last"][whole], at, keys, times, index


def _several(keys: np.ndarray, times: np.ndarray) -> np.ndarray:
    _, index = np.unique(keys, return_inverse=True)
    return np.bincount(index, weights=times)[index] > 1


def _cut(documents: pa.Table, back: pa.Table, length: int) -> pa.Table:
    data, offsets, first, last, at, keys, times, index = _second_look(documents, back, length)
    if len(keys):
        at = at[(times[index] > 1) | (_answers(back, 1)[index] > 0)]
    edge = np.zeros(len(data) + 1, np.int32)
    np.add.at(edge, np.concatenate((first, at)), 1)
    np.add.at(edge, np.concatenate((last, at)) + length, -1)
    gone = np.cumsum(edge[:-1], dtype=np.int32) > 0
    starts = gone.copy()
    starts[1:] &= ~gone[:-1]
    starts[offsets[:-1][offsets[:-1] < len(data)]] |= gone[offsets[:-1][offsets[:-1] < len(data)]]
    count = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets]).astype(np.int64)
    begin = np.flatnonzero(starts)
    end = np.flatnonzero(gone & np.append(starts[1:] | ~gone[1:], True)) + 1 if len(gone) else begin
    text = np.searchsorted(offsets, begin, "right") - 1
    spans = pa.StructArray.from_arrays([pa.array(begin - offsets[text]), pa.array(end - offsets[text])], ["start", "end"])
    bounds = np.concatenate(([0], np.cumsum(count(starts)))).astype(np.int32)
    kept = np.concatenate((np.zeros(1, np.int32), np.cumsum(~gone, dtype=np.int32)))[offsets]
    return pa.table(
        {
            "id": documents["id"],
            "rest": documents["rest"],
            "n_bytes": np.diff(offsets),
            "spans": pa.ListArray.from_arrays(pa.array(bounds), spans),
            "kept": pa.Array.from_buffers(
                pa.binary(), len(documents), [None, pa.py_buffer(kept), pa.py_buffer(data[~gone].tobytes())]
            ),
        }
    )


def remove_repeated_strings(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """Per document: the byte ranges that repeat, and the bytes that remain.

    A byte is in a range when a string of ``length`` bytes that covers it also starts at any
    other position, in this document or another.  Strings never reach over the end of a
    text, may overlap, and are judged on the texts as given, so no copy is spared.

    Columns: the input's other columns, then n_bytes, spans (array of start and end, in
    order, apart from each other) and kept (binary, since a cut may split a character).
    Null and empty texts have no bytes and no spans.  Rows that share an id are compared like
    any others.  Input columns named n_bytes, spans or kept are replaced.
    """
    rows, count = chunks.in_chunks(documents, id_col, text_col)

    def send_stretches(documents: pa.Table) -> pa.Table:
        ranks, entries, _ = _distinct_stretches(_stretches(*text_buffers(documents["text"]), length))
        return chunks.send(documents["chunk"][0].as_py(), ranks, entries, count)

    def send_strings(documents: pa.Table, back: pa.Table) -> pa.Table:
        if not len(documents):
            return chunks.send(0, np.zeros(0, np.uint64), np.zeros(0, np.uint8), count)
        *_, keys, times, _ = _second_look(documents, back, length)
        return chunks.send(documents["chunk"][0].as_py(), keys, times, count)

    found = chunks.compare(chunks.per_chunk(rows, send_stretches, chunks.SENT, None), _judge_stretches, _PAIR)
    found = found.withColumn("level", F.lit(0))
    strings = chunks.compare(chunks.per_chunk(rows, send_strings, chunks.SENT, found), _several, np.uint8)
    found = found.unionByName(strings.withColumn("level", F.lit(1)))
    schema = (
        T.StructType([rows.schema["id"], rows.schema["rest"]])
        .add("n_bytes", "long")
        .add("spans", T.ArrayType(T.StructType().add("start", "long").add("end", "long")))
        .add("kept", "binary")
    )
    cut = chunks.per_chunk(rows, lambda docs, back: _cut(docs, back, length), schema, found)
    columns = [c for c in documents.columns if c not in (text_col, "n_bytes", "spans", "kept")]
    return cut.select(*chunks.with_rest(columns, id_col, text_col), "n_bytes", "spans", "kept")


def repeated_string_report(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its bytes, how many stand elsewhere too, in how many ranges, and a digest of the rest."""
    documents = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return remove_repeated_strings(documents).select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
