"""Toxic passages and a toxicity score for every document.

Each token scores its log-odds of standing in a toxic rather than a clean text, counted once
a text, under a Dirichlet prior in proportion to the token's overall frequency.  A word is
judged by itself and by its first letters, so that unseen inflections of a slur count too.  A linear scan finds all
maximal-scoring segments of a document's tokens.  How high segments score by chance follows an
extreme-value distribution, so a segment counts by how far it exceeds what a clean text of that
length would show; a logistic curve turns the sum into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenastat.llm.hashing import U, Words, mix, prefix_sums, slices, substring_hash, text_buffers, words
from arenastat.session import checkpoint_root

PASSAGE = T.StructType().add("first_word", "long").add("last_word", "long").add("score", "double")
STEMS = (4, 5, 6)
ADDED = ("score", "predicted", "passages")


@dataclass
class ToxicityModel:
    """tokens: sorted hashes of telling tokens; weights: their log-odds; drift: that of all others.

    decay and scale are the extreme-value parameters; slope and intercept make probabilities.
    """

    tokens: np.ndarray
    weights: np.ndarray
    drift: float
    decay: float
    scale: float
    slope: float = 1.0
    intercept: float = -1.0

    def probability(self, evidence):
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.intercept, -500, 500)))


def maximal_segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (first, last, score) of a sequence, in linear time.

    Each open segment keeps the running total before and after it, and where the last segment
    with a lower total before it stands, so that those in between are passed over at once.  A new
    positive score joins earlier segments for as long as that makes a higher total.
    """
    total, open_segments = 0.0, []
    for i, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        first, left, right = i, before, total
        lower = len(open_segments) - 1
        while True:
            while lower >= 0 and open_segments[lower][2] >= left:
                lower = open_segments[lower][4]
            if lower < 0 or open_segments[lower][3] >= right:
                break
            first, _, left, _, before_it = open_segments[lower]
            del open_segments[lower:]
            lower = before_it
        open_segments.append((first, i, left, right, lower))
    return [(first, last, right - left) for first, last, left, right, _ in open_segments]


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, list[np.ndarray]]:
    """The words of some texts, and their tokens: each word and its beginnings of STEMS bytes."""
    w = words(data, offsets, folded=True, letters=True)
    sums = prefix_sums(data, folded=True)
    stems = [mix(substring_hash(sums, w.start, np.minimum(w.start + n, w.end)) ^ U(n)) for n in STEMS]
    return w, [w.hash, *stems]


def _read(text: pa.Array, model: ToxicityModel) -> tuple[np.ndarray, list[list[dict]]]:
    """Evidence (the log of one plus what all passages exceed chance by) and passages of each text."""
    data, offsets = text_buffers(text)
    evidence, passages = np.zeros(len(text)), [[] for _ in range(len(text))]
    for a, b in slices(offsets):
        if not len(model.tokens):
            continue
        w, tokens = _tokens(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        weight = np.zeros(len(w.hash))
        for token in tokens:
            place = np.minimum(np.searchsorted(model.tokens, token), len(model.tokens) - 1)
            weight = np.maximum(weight, np.where(model.tokens[place] == token, model.weights[place], 0))
        telling = np.flatnonzero(weight)
        count = np.bincount(w.text, minlength=b - a)
        begin = np.concatenate(([0], np.cumsum(count)))
        for hits in np.split(telling, np.flatnonzero(np.diff(w.text[telling])) + 1) if len(telling) else []:
            doc = int(w.text[hits[0]])
            scores = np.empty(2 * len(hits) - 1)
            scores[::2] = weight[hits]
            scores[1::2] = (np.diff(hits) - 1) * model.drift  # the tokens in between, as one
            chance = math.log(max(model.scale * count[doc], 1))
            for first, last, score in maximal_segments(scores.tolist()):
                excess = model.decay * score - chance
                if excess > 0:
                    evidence[a + doc] += excess
                    span = (int(hits[first // 2] - begin[doc]), int(hits[last // 2] - begin[doc]))
                    passages[a + doc].append({"first_word": span[0], "last_word": span[1], "score": excess})
    return np.log1p(evidence), passages


def fit_toxicity(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_documents: int = 20_000) -> ToxicityModel:
    """Learn from labelled documents; label 1 is toxic, 0 clean, null none.

    At most ``max_documents`` labelled rows are used, those with the least hash of their id,
    so the tokens that tell toxic from clean texts are bounded too.  Equal texts count once.
    Without any toxic or any clean text, the model finds nothing.
    """
    chosen = (
        labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").cast("int").alias("toxic"))
        .filter("id IS NOT NULL AND toxic IN (0, 1)")
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_documents)
    )
    texts = documents.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).dropna()
    train = texts.join(F.broadcast(chosen), "id").groupBy("text").agg(F.max("toxic").alias("toxic"))
    checkpoint_root(documents.sparkSession)
    train = train.checkpoint()  # max_documents texts at most

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch["text"])
            labels = batch["toxic"].to_numpy(zero_copy_only=False)
            for a, b in slices(offsets, 2 << 20):
                w, found = _tokens(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                text, token = np.tile(w.text, len(found)), np.concatenate(found)
                order = np.lexsort((text, token))
                text, token = text[order], token[order]
                new = np.ones(len(order), bool)
                new[1:] = (text[1:] != text[:-1]) | (token[1:] != token[:-1])
                toxic = labels[a:b][text[new]].astype(np.int64)
                tokens, index = np.unique(token[new], return_inverse=True)
                bad = np.bincount(index, weights=toxic, minlength=len(tokens)).astype(np.int64)
                fine = np.bincount(index, minlength=len(tokens)) - bad
                columns = [pa.array(tokens.view(np.int64)), pa.array(bad), pa.array(fine)]
                yield pa.RecordBatch.from_arrays(columns, names=["token", "bad", "fine"])

    counts = train.mapInArrow(count, "token long, bad long, fine long").groupBy("token").agg(F.sum("bad").alias("bad"), F.sum("fine").alias("fine"))
    bad_total, fine_total = counts.agg(F.sum("bad"), F.sum("fine")).first()
    drift = math.log(1 - 0.1)  # one token in ten of a toxic passage is a telling one
    if not bad_total or not fine_total:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), drift, 1.0, 1.0)
    prior = (F.col("bad") + F.col("fine")) * 0.05
    weight = F.log((F.col("bad") + prior) / (1.05 * bad_total)) - F.log((F.col("fine") + prior) / (1.05 * fine_total))
    certainty = weight / F.sqrt(1 / (F.col("bad") + prior) + 1 / (F.col("fine") + prior))
    rows = (
        counts.select("token", weight.alias("weight"), certainty.alias("certainty"), ((F.col("fine") + prior) / (1.05 * fine_total)).alias("share"))
        .filter("certainty > 3.5 AND weight > 1")
        .toPandas()
    )
    tokens = rows["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(tokens)
    weights, share = rows["weight"].to_numpy(float)[order], rows["share"].to_numpy(float)[order]
    # The decay solves: the mean of exp(decay * score) over a clean text's tokens is 1.
    low, high = 0.0, 50.0
    for _ in range(60):
        decay = (low + high) / 2
        mean = (share * np.exp(decay * weights)).sum() + (1 - share.sum()) * math.exp(decay * drift)
        low, high = (decay, high) if mean < 1 else (low, decay)
    model = ToxicityModel(tokens[order], weights, drift, max(low, 1e-3), 0.1)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_read(batch["text"], model)[0]), batch["toxic"]], names=["evidence", "toxic"])

    seen = train.mapInArrow(weigh, "evidence double, toxic int").toPandas()  # max_documents rows at most
    model.slope, model.intercept = _logistic(seen["evidence"].to_numpy(float), seen["toxic"].to_numpy(float))
    return model


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a lightly regularised logistic curve, by Newton's method."""
    spread = x.std() or 1.0
    features = np.column_stack((x / spread, np.ones(len(x))))
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ beta, -30, 30)))
        gradient = features.T @ (y - p) - 1e-2 * beta
        curvature = (features * (p * (1 - p))[:, None]).T @ features + 1e-2 * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return max(float(beta[0]) / spread, 0.0), float(beta[1])


def score_toxicity(documents: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``documents`` with score (0 to 1), predicted (1 from 0.5 on) and passages.

    passages: every significant toxic passage, by its first and last word, counted from 0, and
    by how far it exceeds chance.  Null and empty texts get the score of a text without any
    telling token.  Input columns with these names are replaced.
    """
    kept = documents.select(*(F.col(f"`{c}`") for c in documents.columns if c not in ADDED))
    schema = T.StructType(list(kept.schema.fields)).add("score", "double").add("predicted", "integer").add("passages", T.ArrayType(PASSAGE))
    kind = pa.list_(pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("score", pa.float64())]))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            evidence, passages = _read(batch[text_col], model)
            score = model.probability(evidence)
            added = [pa.array(score), pa.array((score >= 0.5).astype(np.int32)), pa.array(passages, kind)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, *ADDED])

    return kept.mapInArrow(judge, schema)


def toxicity_report(spark: SparkSession, base: str) -> DataFrame:
    """Score all documents with a model that never saw a fifth of the labels, marked held_out."""
    held_out = lambda c: F.crc32(F.col(c).cast("string")) % 5 == 0
    documents = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{base}/labels.parquet").filter(~held_out("doc_id"))
    scored = score_toxicity(documents, fit_toxicity(documents, labels))
    return scored.select("doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "score", "predicted")
