"""Match outcome model: does a participant's stat line predict their team's win?

Examples are decided participants (result 1 or 2) with at least one valid tracked
metric.  Features are their metric values (one column per tracked metric, the
greatest value over repeated uploads, 0 when absent), log-scaled, excluding the
metrics that restate the result (names starting with 'wins' or 'match_').  The
model is Spark ML logistic regression, trained on matches before ``cut`` and
scored on matches from ``cut`` on; the columns follow the fixed metric list, so no pass
is needed to discover them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenastat.functions.timeparse import as_date
from arenastat.operators.enrich import first_parse, parse_participants, parse_replays
from arenastat.operators.unpivot import greatest_values, pack_metrics, upload_slice
from arenastat.schemas import TRACKED_METRICS
from arenastat.session import configure, scratch_path
from arenastat.sinks.store import new_run_id
from arenastat.sources.raw import load_raw

FEATURES = tuple(m for m in TRACKED_METRICS if not m.startswith(("wins", "match_")))
WHO = ["replayid", "team", "heroname"]


def outcome_examples(raw) -> DataFrame:
    """One row per decided participant with a label, its match start and feature columns."""
    labels = (
        parse_participants(raw.players)
        .filter(F.col("gameresult").isin(1, 2))
        .groupBy(*WHO)
        .agg(F.max((F.col("gameresult") == 1).cast("double")).alias("label"))
    )
    # Documents are dealt whole, since their metrics as rows take many times the room.
    documents = pack_metrics(upload_slice(raw.generalstats).select(*WHO, "doc").repartition(*WHO))
    metrics = documents.withColumn("metrics", F.filter("metrics", lambda e: e["metric"].isin(*FEATURES))).filter(F.size("metrics") > 0)
    features = metrics.groupBy(*WHO).agg(F.flatten(F.collect_list("metrics")).alias("metrics"))
    features = features.select(*WHO, F.explode(F.array(greatest_values(F.col("metrics")))).alias("values"))
    starts = first_parse(parse_replays(raw.replayinfo)).select("replayid", "match_date")
    return (
        labels.join(features, WHO)
        .join(starts, "replayid", "left")
        .select(
            *WHO,
            "label",
            "match_date",
            *[F.log1p(F.coalesce(F.col("values")[m], F.lit(0)).cast("double")).alias(m) for m in FEATURES],
        )
    )


REG_GRID = (0.003, 0.03, 0.3, 3.0, 1e6)  # the last leaves only the intercept, the training win share


def train_outcome_model(train: DataFrame, seed: int = 7) -> PipelineModel:
    """Fit scaler and logistic regression, choosing the regularisation strength by log
    loss on a held-back quarter of the training rows.  The strongest setting shrinks the
    model towards the training win share, so a stat line without signal cannot make the
    scores worse than that constant."""
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            lr,
        ]
    )
    search = TrainValidationSplit(
        estimator=pipeline,
        estimatorParamMaps=ParamGridBuilder().addGrid(lr.regParam, list(REG_GRID)).build(),
        evaluator=MulticlassClassificationEvaluator(labelCol="label", metricName="logLoss"),
        trainRatio=0.75,
        seed=seed,
    )
    return search.fit(train).bestModel


def match_outcome_model(spark: SparkSession, base: str, cut=dt.date(2026, 5, 1), root: str | None = None) -> DataFrame:
    """Train on matches before ``cut``, save the model, write and return held-out scores.

    Each run writes to a new folder under ``root``, so earlier models and scores stay.
    """
    configure(spark)
    root = f"{(root or scratch_path(spark, 'outcome_model')).rstrip('/')}/{new_run_id()}"
    examples = outcome_examples(load_raw(spark, base))
    boundary = F.lit(dt.datetime.combine(as_date(cut), dt.time())).cast("timestamp_ntz")
    train = examples.filter(F.col("match_date") < boundary).persist(StorageLevel.MEMORY_AND_DISK)
    model = train_outcome_model(train)
    train.unpersist()
    model.save(f"{root}/model")
    scored = model.transform(examples.filter(F.col("match_date") >= boundary)).select(
        *WHO, vector_to_array("probability")[1].alias("p_win")
    )
    scored.write.parquet(f"{root}/scores")
    return spark.read.parquet(f"{root}/scores")
