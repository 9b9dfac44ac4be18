"""From raw documents to a training mix, one stage at a time.

Every stage takes the documents that its predecessor left and returns those it keeps, with the
same columns; the last one adds how many copies of each document the mix takes.  ``run`` writes
each stage's result as Parquet before the next one reads it, so a lost executor repeats at most
one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenastat.llm.decontamination import benchmark_leaks
from arenastat.llm.mixing import alternating_targets, mix_sources, word_count
from arenastat.llm.near_duplicates import near_duplicate_groups
from arenastat.llm.repeated_passages import remove_repeated_passages
from arenastat.llm.toxicity import fit_toxicity, score_toxicity
from arenastat.session import checkpoint_root, scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that a model of the labelled ones finds toxic."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, model).filter("predicted = 0").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    copies = near_duplicate_groups(docs).filter("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; n_chars follows the text."""
    cut = remove_repeated_passages(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that contain a benchmark passage."""
    leaks = benchmark_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select(F.col("id").alias("doc_id"))
    return docs.join(leaks.distinct(), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with copies, one or more, that bring every source to its target size.

    Rows that share an id get the same number of copies.
    """
    checkpoint_root(spark)
    sized = docs.select(F.col("doc_id").alias("id"), "source", word_count("text").alias("size")).checkpoint()
    copies = mix_sources(sized, alternating_targets(sized)).groupBy("id").agg(F.max("copies").alias("copies"))
    taken = copies.filter("copies > 0")
    return docs.drop("copies").join(taken, F.col("doc_id").eqNullSafe(F.col("id"))).drop("id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
