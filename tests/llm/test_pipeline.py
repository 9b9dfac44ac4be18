import corpus_pipeline
from arenastat.session import scratch_path


def test_every_stage_keeps_the_columns_and_the_last_one_counts_copies(spark, sf001):
    out = corpus_pipeline.run(spark, sf001)
    given = spark.read.parquet(f"{sf001}/documents.parquet")
    assert out.columns == [*given.columns, "copies"]
    assert 0.6 * given.count() < out.count() < given.count()


def test_stages_take_empty_tables_and_nulls(spark, sf001):
    given = spark.read.parquet(f"{sf001}/documents.parquet")
    odd = [(None, None, None, None, None), (1, None, "en", None, 0), (2, "", None, "s", 0), (3, "clean text", "en", "s", 10)]
    for name, rows in (("none", []), ("odd", odd)):
        docs, folder = spark.createDataFrame(rows, given.schema), scratch_path(spark, name)
        for stage, function in corpus_pipeline.STAGES:
            function(spark, docs, sf001).write.parquet(f"{folder}/{stage}")
            docs = spark.read.parquet(f"{folder}/{stage}")
        assert docs.count() == len(rows)
