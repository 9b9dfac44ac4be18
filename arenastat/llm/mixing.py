"""Mix sources of documents to target sizes by repeating or leaving out whole documents.

Entropy balancing.  Of all document rates that give each source its target number of words, the
ones that stray least from one copy each, in entropy, are an exponential tilt: the odds of a
rate against its upper limit are exp(tilt * size), with one tilt per source.  The tilts solve a
convex dual problem, which Newton steps do for all sources at once, each step one aggregation.
The rates are then rounded into whole copies, carrying each rounding error on to the next
document.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from arenastat.session import checkpoint_root

BLOCK = 2_000  # documents that are rounded in one go
ADDED = ("size", "source_size", "target", "copies")


def word_count(text: str) -> Column:
    """Number of runs of characters other than space and the controls 9 to 13; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(f"`{text}`"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_out(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add target to (source, source_size, weight) rows.

    The targets add up to ``share`` times all sizes, in proportion to the weights, but none is
    above ``most`` times its source's size; what that cuts off goes to the others by weight.
    """
    limit = F.col("source_size") * most
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * min(share, most)
    level = None
    while True:
        full = F.lit(False) if level is None else F.col("weight") * level >= limit
        taken, weight = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        after = (total - (taken or 0)) / weight if weight else None
        if after is None or (level is not None and after <= level * (1 + 1e-12)):
            break
        level = after
    wanted = limit if level is None else F.least(F.col("weight") * level, limit)
    return sources.withColumn("target", wanted.cast("double"))


def _tilts(sizes: DataFrame, targets: DataFrame, most: float) -> DataFrame:
    """(source, source_size, target, number, mean, tilt) with the number of documents and their mean size.

    The tilt is null where every document is taken fully.
    """
    rate = most / (1 + F.exp(-F.col("tilt") * F.col("size") / F.col("mean")))
    words = F.col("documents") * F.col("size")
    mean = sizes.groupBy("source").agg((F.sum(words) / F.sum("documents")).alias("mean"), F.sum("documents").alias("number"))
    state = targets.join(mean.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    open_ = (F.col("target") < F.col("source_size") * most * (1 - 1e-12)) & (F.col("mean") > 0)
    state = state.select(
        "source", "source_size", "target", "number", "mean",
        F.when(open_, F.lit(0.0)).alias("tilt"), F.lit(-1e3).alias("low"), F.lit(1e3).alias("high"),
    ).checkpoint()
    while True:
        seen = sizes.withColumnRenamed("source", "s").join(state.filter("tilt IS NOT NULL"), F.col("source").eqNullSafe(F.col("s")))
        sums = seen.groupBy("s").agg(
            F.sum(words * rate).alias("got"),
            F.sum(words * rate * (1 - rate / most) * F.col("size") / F.col("mean")).alias("slope"),
        )
        state = state.join(sums, F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
        short = F.col("got") < F.col("target")
        low, high = F.when(short, F.col("tilt")).otherwise(F.col("low")), F.when(short, F.col("high")).otherwise(F.col("tilt"))
        step = F.col("tilt") + F.try_divide(F.col("target") - F.col("got"), F.col("slope"))
        state = state.select("*", low.alias("from"), high.alias("to"), step.alias("step"))
        inside = (F.col("step") > F.col("from")) & (F.col("step") < F.col("to"))
        done = F.abs(F.col("got") - F.col("target")) <= 1e-6 * F.col("target") + 1e-6
        tilt = F.when(done | F.col("tilt").isNull(), F.col("tilt")).when(inside, F.col("step")).otherwise((F.col("from") + F.col("to")) / 2)
        state = state.select(
            "source", "source_size", "target", "number", "mean", tilt.alias("tilt"),
            F.col("from").alias("low"), F.col("to").alias("high"),
            (done | F.col("tilt").isNull() | (F.col("to") - F.col("from") < 1e-9)).alias("done"),
        ).checkpoint()
        if not state.filter("NOT done").head(1):
            return state.select("source", "source_size", "target", "number", "mean", F.round("tilt", 6).alias("tilt"))
        state = state.drop("done")


def _round_block(most: float):
    def round_block(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "id"], ascending=[False, True], kind="stable", na_position="last")
        copies, owed = np.zeros(len(rows), np.int64), 0.0
        for i, (size, rate) in enumerate(zip(rows["size"].tolist(), rows["rate"].tolist())):
            if size == 0:
                copies[i] = 1
                continue
            owed += size * rate
            copies[i] = min(max(round(owed / size), 0), int(most))
            owed -= copies[i] * size
        return rows.assign(copies=copies).drop(columns=["rate", "block"])

    return round_block


def mix_sources(sized: DataFrame, targets: DataFrame, most: int = 2) -> DataFrame:
    """How many copies of each document bring each source to its target.

    sized: (id, source, size) rows.  targets: (source, source_size, target) with a row for each
    source, null included.  Returns id, source, size, source_size, target and copies, from 0 to
    ``most``.  A source misses its target by less than a small document for every BLOCK
    documents.  Empty documents cost nothing and are taken once.  Repeated rows are documents
    of their own.  The same input gives the same copies.
    """
    checkpoint_root(sized.sparkSession)
    sizes = sized.groupBy("source", "size").agg(F.count("*").alias("documents")).checkpoint()
    tilts = _tilts(sizes, targets, most)
    rate = F.when(F.col("tilt").isNull(), F.lit(float(most))).otherwise(most / (1 + F.exp(-F.col("tilt") * F.col("size") / F.col("mean"))))
    block = F.pmod(F.xxhash64("id", "size"), F.floor(F.col("number") / BLOCK) + 1)
    rows = (
        sized.join(tilts.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
        .select("id", "source", "size", "source_size", "target", rate.alias("rate"), block.alias("block"))
    )
    schema = T.StructType([f for f in rows.schema.fields if f.name not in ("rate", "block")]).add("copies", "long")
    return rows.groupBy("source", "block").applyInPandas(_round_block(most), schema)


def source_mix_report(spark: SparkSession, base: str) -> DataFrame:
    """Mix all documents to one and a half times their size, sources weighing 3, 1, 2 in turn."""
    documents = spark.read.parquet(f"{base}/documents.parquet")
    checkpoint_root(spark)
    sized = documents.select(F.col("doc_id").alias("id"), "source", word_count("text").alias("size")).checkpoint()
    mixed = mix_sources(sized, alternating_targets(sized))
    return mixed.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def alternating_targets(sized: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: int = 2) -> DataFrame:
    """Targets for sources that take turns at ``weights``, in code-point order with null last."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row per source
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    return share_out(sources.withColumn("weight", weight).checkpoint(), share, most)
