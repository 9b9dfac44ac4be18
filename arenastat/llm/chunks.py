"""Finding equal hashes across a corpus without a row per position.

Documents are dealt into chunks of a few megabytes of text.  A chunk sends the distinct
hashes of its windows, packed and cut by hash range; one task per range compares what all
chunks sent and returns one byte for each hash.  A hash that fills a third of the corpus is
sent once per chunk, so no key is hot, and a chunk's size doesn't depend on the data's skew.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 4 << 20
SENT = "bucket int, chunk int, keys binary, extra binary"
FOUND = "chunk int, bucket int, found binary"
_SENT = pa.schema([("bucket", pa.int32()), ("chunk", pa.int32()), ("keys", pa.binary()), ("extra", pa.binary())])
_FOUND = pa.schema([("chunk", pa.int32()), ("bucket", pa.int32()), ("found", pa.binary())])


def in_chunks(documents: DataFrame, id_col: str, text_col: str, chunk_bytes: int = CHUNK_BYTES) -> tuple[DataFrame, int]:
    """(chunk, id, text, rest) rows and the number of chunks; rest holds all other columns.

    The number of chunks follows the bytes of text, which one column scan adds up.  Rows are
    dealt by id and text, so that rows without an id don't gather in one chunk.
    """
    total = documents.agg(F.sum(F.octet_length(F.col(f"`{text_col}`")))).first()[0] or 0
    count = total // chunk_bytes + 1
    others = [F.col(f"`{c}`") for c in documents.columns if c not in (id_col, text_col)]
    rows = documents.select(
        F.pmod(F.xxhash64(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")), F.lit(count)).cast("int").alias("chunk"),
        F.col(f"`{id_col}`").cast("long").alias("id"),
        F.col(f"`{text_col}`").alias("text"),
        F.struct(F.lit(1).alias("_"), *others).alias("rest"),
    )
    return rows, count


def order_ids(column: pa.ChunkedArray) -> np.ndarray:
    """Document ids as numbers to compare; a missing id comes after all others."""
    return column.fill_null(np.iinfo(np.int64).max).to_numpy().astype(np.int64)


def send(chunk: int, keys: np.ndarray, extra: np.ndarray, buckets: int) -> pa.Table:
    """One row for each range of ``keys``, which are sorted and distinct."""
    at = (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    cuts = np.flatnonzero(np.diff(at)) + 1
    edges = [0, *cuts.tolist(), len(keys)] if len(keys) else [0]
    spans = list(zip(edges, edges[1:]))
    return pa.table(
        [
            pa.array([int(at[a]) for a, _ in spans], pa.int32()),
            pa.array([chunk] * len(spans), pa.int32()),
            pa.array([keys[a:b].tobytes() for a, b in spans], pa.binary()),
            pa.array([extra[a:b].tobytes() for a, b in spans], pa.binary()),
        ],
        schema=_SENT,
    )


def compare(sent: DataFrame, judge: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: np.dtype) -> DataFrame:
    """Apply judge(keys, extra) to all entries of each hash range; it returns a byte for each."""

    def one_range(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")  # rows come in any order, and judge may go by it
        keys = [np.frombuffer(x, np.uint64) for x in table["keys"].to_pylist()]
        extra = np.concatenate([np.frombuffer(x, kind) for x in table["extra"].to_pylist()])
        found = judge(np.concatenate(keys), extra).astype(np.uint8)
        parts = np.split(found, np.cumsum([len(x) for x in keys])[:-1])
        return pa.table(
            [table["chunk"], table["bucket"], pa.array([x.tobytes() for x in parts], pa.binary())], schema=_FOUND
        )

    return sent.groupBy("bucket").applyInArrow(one_range, FOUND)


def answers(table: pa.Table) -> np.ndarray:
    """The bytes returned to a chunk, in the order of the keys it sent."""
    rows = sorted(zip(table["bucket"].to_pylist(), table["found"].to_pylist()))
    return np.frombuffer(b"".join(x for _, x in rows), np.uint8)


def per_chunk(rows: DataFrame, function: Callable, schema, found: DataFrame | None) -> DataFrame:
    """Run a function over each chunk's documents, with the answers that came back to it, if any."""
    if found is None:
        return rows.groupBy("chunk").applyInArrow(lambda documents: function(documents), schema)
    return rows.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(
        lambda documents, back: function(documents, back), schema
    )


def least_per_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct sorted keys, the least value of each, and each entry's index among them."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    first = np.ones(len(keys), bool)
    first[1:] = ranked[1:] != ranked[:-1]
    starts = np.flatnonzero(first)
    least = np.minimum.reduceat(values[order], starts) if len(keys) else values[:0]
    index = np.empty(len(keys), np.int64)
    index[order] = np.cumsum(first) - 1
    return ranked[starts], least, index


def with_rest(columns: list[str], id_col: str, text_col: str) -> list:
    """The input's columns again, after a chunk function returned (id, text, rest)."""
    name = {id_col: F.col("id").alias(id_col), text_col: F.col("text").alias(text_col)}
    return [name.get(c, F.col(f"rest.`{c}`")) for c in columns]
