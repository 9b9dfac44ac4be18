"""Which accounts will play again soon, learnt from how they have played so far.

The past serves as its own example: the accounts as they stood one, two and three horizons before
the cut, and whether they came back within a horizon.  Nothing from the cut on is read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenastat.functions.timeparse import as_date
from arenastat.operators.enrich import parse_participants, parse_replays
from arenastat.session import configure, scratch_path
from arenastat.sinks.store import new_run_id
from arenastat.sources.raw import load_raw

PAST_CUTS = 3
# Trailing windows in which matches are counted, in horizons.
WINDOWS = (0.25, 0.5, 1, 2)
FEATURES = ["pace", "pause", *(f"recent_{i}" for i in range(len(WINDOWS)))]


def account_matches(replayinfo: DataFrame, players: DataFrame) -> DataFrame:
    """(toonhandle, match_date): when each account played; matches that start together count once."""
    people = parse_participants(players).select("replayid", "toonhandle")
    starts = parse_replays(replayinfo).select("replayid", "match_date")
    return people.join(starts, "replayid").select("toonhandle", "match_date").dropna().distinct()


def standings(played: DataFrame, cut: dt.date, horizon: int) -> DataFrame:
    """Each account as it stood ``back`` horizons before ``cut``, with its features and whether it came back.

    ``back`` is 0 for the cut itself, where nothing is known of a return.
    """
    end = F.lit(dt.datetime.combine(cut, dt.time())).cast("timestamp_ntz")
    # Days before the cut; an account stands at every past cut after its first match.
    age = F.timestamp_diff("SECOND", F.col("match_date"), end) / 86400
    past = played.filter(F.col("match_date") < end).withColumn("age", age)
    oldest = past.agg(F.max("age")).first()[0] or 0.0
    rows = past.withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(PAST_CUTS)))).withColumn("ago", F.col("age") - F.col("back") * horizon)
    before, ago = F.col("ago") > 0, F.col("ago")
    known = rows.filter(ago > -horizon).groupBy("toonhandle", "back").agg(
        F.count_if(before).alias("matches"),
        F.max(F.when(before, F.col("match_date"))).alias("last_match"),
        F.min(F.when(before, ago)).alias("pause"),
        *(F.log1p(F.count_if(before & (ago <= w * horizon))).alias(f"recent_{i}") for i, w in enumerate(WINDOWS)),
        F.max((~before).cast("double")).alias("label"),
    )
    # Matches in a horizon, had the account always played alike.
    days = F.greatest(F.lit(oldest) - F.col("back") * horizon, F.lit(1.0))
    return known.filter("matches > 0").withColumn("pace", F.log((F.col("matches") + 0.5) * horizon / days)).withColumn("pause", F.log1p(F.col("pause") / horizon))


def train_return_model(examples: DataFrame) -> PipelineModel:
    """Logistic regression on past standings.

    One made-up return and one made-up absence, both with average features, join the examples:
    without any others the chance is a half, and it never reaches 0 or 1 when all did the same.
    """
    means = examples.agg(*(F.coalesce(F.avg(f), F.lit(0.0)).alias(f) for f in FEATURES))
    made_up = means.withColumn("label", F.explode(F.array(F.lit(0.0), F.lit(1.0))))
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True),
        LogisticRegression(regParam=0.001, maxIter=100),
    ]
    return Pipeline(stages=stages).fit(examples.select(*FEATURES, "label").unionByName(made_up))


def player_return_model(spark: SparkSession, base: str, cut=dt.date(2026, 5, 1), horizon: int = 14, root: str | None = None) -> DataFrame:
    """The chance of each account that played before ``cut`` to play again within ``horizon`` days of it.

    Saves the model and the scores to a new folder under ``root``; returns the scores.
    """
    configure(spark)
    root = f"{(root or scratch_path(spark, 'return_model')).rstrip('/')}/{new_run_id()}"
    raw = load_raw(spark, base)
    standings(account_matches(raw.replayinfo, raw.players), as_date(cut), horizon).write.parquet(f"{root}/standings")
    known = spark.read.parquet(f"{root}/standings")
    model = train_return_model(known.filter("back > 0"))
    model.save(f"{root}/model")
    scores = model.transform(known.filter("back = 0")).select("toonhandle", "matches", "last_match", vector_to_array("probability")[1].alias("p_return"))
    scores.write.parquet(f"{root}/scores")
    return spark.read.parquet(f"{root}/scores")
