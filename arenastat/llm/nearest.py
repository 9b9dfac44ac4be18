"""Exact top-k search by inner product over a pivot-distance index.

Inner products become distances when every vector gets one more component that brings all to
the same length.  The index keys each vector by its nearest pivot and its distance from it and
sorts by both, so that a stretch of the index is a ring around a pivot.  By the triangle
inequality, a query's distance from the pivot bounds its distance from all vectors of a ring;
rings are taken nearest first, and a query passes over those that can't improve its results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from arenastat.session import checkpoint_root

PIVOTS = 64
SAMPLE = 4096  # vectors that pivots and first bounds are taken from
QUERIES = 2048  # queries that are compared in one pass over the index
RING = 1024  # most vectors in a ring
PAIRS = 1 << 16  # pairs that are scored exactly at once


def whole_numbers(column: pa.Array) -> np.ndarray:
    """A list column as a matrix of floor(1024 * x)."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(1024 * flat).reshape(len(column), -1)


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) rows without missing or infinite components."""
    rows = vectors.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{vector_col}`").alias("vector"))
    broken = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.filter(F.col("id").isNotNull() & (F.size("vector") > 0) & ~broken)


def _matrix(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = rows.toArrow()
    if not table.num_rows:
        return np.zeros(0, np.int64), np.zeros((0, 0))
    return table["id"].to_numpy(), whole_numbers(table["vector"].combine_chunks())


def _lift(vectors: np.ndarray, top: float) -> np.ndarray:
    """Vectors with the component that brings all to the squared length ``top``."""
    return np.column_stack((vectors, np.sqrt(np.maximum(top - (vectors**2).sum(1), 0))))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1)[None] - 2 * a @ b.T, 0))


def _centres(sample: np.ndarray) -> np.ndarray:
    """Pivots from a few rounds of k-means."""
    centres = sample[:PIVOTS].copy()
    for _ in range(5):
        nearest = _distances(sample, centres).argmin(1)
        for i in np.unique(nearest):
            centres[i] = sample[nearest == i].mean(0)
    return centres


def _exact_scores(queries: np.ndarray, vectors: np.ndarray, row: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Inner products of the given pairs in 64-bit integers; floating point rounds large ones."""
    queries, vectors = queries.astype(np.int64), vectors.astype(np.int64)
    blocks = [slice(i, i + PAIRS) for i in range(0, len(row), PAIRS)]
    return np.concatenate([np.einsum("ij,ij->i", queries[row[b]], vectors[column[b]]) for b in blocks])


def _best(query: np.ndarray, vec: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Index of the k highest scores of each query, ties to the smaller id, by query and rank."""
    order = np.lexsort((vec, -score, query))
    ranked = query[order]
    begin = np.searchsorted(ranked, ranked)
    return order[np.arange(len(order)) - begin < k]


def build_index(rows: DataFrame) -> tuple[DataFrame, np.ndarray, float, tuple[np.ndarray, np.ndarray]]:
    """The index (pivot, distance, id, vector) in order, the pivots, the common length and the sample."""
    spark = rows.sparkSession
    checkpoint_root(spark)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch([pa.array([(whole_numbers(batch["vector"]) ** 2).sum(1).max()])], names=["top"])

    top = rows.select("vector").mapInArrow(measure, "top double").agg(F.max("top")).first()[0] or 0.0
    sample = _matrix(rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE))
    pivots = _centres(_lift(sample[1], top)) if len(sample[0]) else np.zeros((0, 0))

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                apart = _distances(_lift(whole_numbers(batch["vector"]), top), pivots)
                near = apart.argmin(1)
                columns = [pa.array(near.astype(np.int32)), pa.array(apart[np.arange(len(near)), near]), batch["id"], batch["vector"]]
                yield pa.record_batch(columns, names=["pivot", "distance", "id", "vector"])

    kind = rows.schema["vector"].dataType.simpleString()
    keyed = rows.mapInArrow(key, f"pivot int, distance double, id long, vector {kind}")
    ordered = keyed.repartitionByRange("pivot", "distance", "id").sortWithinPartitions("pivot", "distance", "id")
    return ordered.checkpoint(), pivots, top, sample


def _search(ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray, top: float, sample: tuple, k: int):
    """Scans a part of the index for the best vectors of some queries."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A query's k-th best score within the sample can only rise over all vectors.
        known = queries @ sample[1].T
        known[ids[:, None] == sample[0][None]] = -np.inf
        floor = np.sort(known, axis=1)[:, -k] if known.shape[1] >= k else np.full(len(ids), -np.inf)
        length = (queries**2).sum(1)
        rounding = 1e-15 * (queries.shape[1] + 2) * np.sqrt(length * top)  # most that a floating-point score is off
        floor -= rounding
        own = _distances(np.column_stack((queries, np.zeros(len(queries)))), pivots)
        held = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            vectors, vec = whole_numbers(batch["vector"]), batch["id"].to_numpy()
            pivot, distance = batch["pivot"].to_numpy(), batch["distance"].to_numpy()
            begin = np.flatnonzero(np.append(True, pivot[1:] != pivot[:-1])) if len(pivot) else []
            rings = [(i, min(i + RING, b)) for a, b in zip(begin, [*begin[1:], len(pivot)]) for i in range(a, b, RING)]
            gap = [np.maximum(0, np.maximum(distance[a] - own[:, pivot[a]], own[:, pivot[a]] - distance[b - 1])) for a, b in rings]
            for i in np.argsort([g.mean() for g in gap]):
                a, b = rings[i]
                reach = (length + top - gap[i] ** 2) / 2  # no vector of the ring scores higher
                active = np.flatnonzero(reach + 1e-6 * (length + top) >= floor)
                scores = queries[active] @ vectors[a:b].T
                scores[ids[active][:, None] == vec[a:b][None]] = -np.inf
                row, column = np.nonzero((scores >= (floor - rounding)[active][:, None]) & (scores > -np.inf))
                if not len(row):
                    continue
                found = (active[row], vec[a:b][column], _exact_scores(queries[active], vectors[a:b], row, column))
                held = [np.concatenate(x) for x in zip(held, found)]
                held = [x[best] for best in [_best(*held, k)] for x in held]
                query, count = np.unique(held[0], return_counts=True)
                last = np.cumsum(count)[count == k] - 1
                floor[query[count == k]] = np.maximum(floor[query[count == k]], held[2][last])
        yield pa.record_batch([pa.array(ids[held[0]]), pa.array(held[1]), pa.array(held[2])], names=["query_id", "vec_id", "score"])

    return search


def nearest_vectors(vectors: DataFrame, is_query, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors with the highest inner product per query.

    Components count as floor(1024 * x).  ``is_query`` is a condition on the column ``id``.  All
    vectors but those with the query's id are candidates; equal scores go to the smaller id.
    Vectors that are null or empty, or that hold null or non-finite components, take no part.
    Vectors are compared with those of their own length; each length has an index of its own.
    With fewer candidates, a query has fewer rows.  Queries are compared in blocks, each in one
    pass over the index.
    """
    rows = _usable(vectors, id_col, vector_col)
    found = None
    for length in sorted(r[0] for r in rows.select(F.size("vector")).distinct().collect()):
        index, pivots, top, sample = build_index(rows.filter(F.size("vector") == length))
        queries = index.filter(is_query).select("id", "vector").dropDuplicates(["id"])
        blocks = queries.count() // QUERIES + 1
        for i in range(blocks):
            ids, matrix = _matrix(queries.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == i))
            if len(ids):
                part = index.mapInArrow(_search(ids, matrix, pivots, top, sample, k), "query_id long, vec_id long, score long")
                found = part if found is None else found.unionByName(part)
    if found is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vector_report(spark: SparkSession, base: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all vectors."""
    return nearest_vectors(spark.read.parquet(f"{base}/embeddings.parquet"), F.col("id") % 100 == 0)
