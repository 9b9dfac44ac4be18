"""Allow or block pages by their address: rules first, a learned verdict for the rest.

The learned part is a logistic regression on hashed character n-grams of host and path,
trained from a small table of labelled addresses.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
FEATURES = 1 << 14


@dataclass(frozen=True)
class Rule:
    """verdict for a host, its subdomains and all paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host = F.col("host")
        return ((host == self.host) | host.endswith("." + self.host)) & F.col("path").startswith(self.path)


def split_url(url: str) -> tuple[Column, Column]:
    """Host, with A-Z as a-z, and path; both empty without a ``://``."""
    address = F.col(f"`{url}`")
    start = F.instr(address, "://")
    rest = F.when(start > 0, F.substr(address, start + 3)).otherwise("")
    part = lambda pattern: F.coalesce(F.regexp_extract(rest, pattern, 1), F.lit(""))
    return F.translate(part(r"^([^/?#]*)"), string.ascii_uppercase, string.ascii_lowercase), part(r"^[^/?#]*([^?#]*)")


def _grams(name: str, mark: str, size: int) -> Column:
    """Character n-grams of a column with marked ends, each after a mark that tells columns apart."""
    text = F.concat(F.lit("^"), F.col(name), F.lit("$"))
    count = F.length(text) - size + 1
    starts = F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(size))))


def _with_grams(urls: DataFrame) -> DataFrame:
    grams = [_grams(name, mark, size) for name, mark in (("host", "h"), ("path", "p")) for size in (3, 4)]
    return urls.withColumn("_grams", F.concat(*grams))


def judge_urls(pages: DataFrame, rules: list[Rule], labelled: DataFrame, url_col: str = "url", max_labelled: int = 5_000) -> DataFrame:
    """``pages`` with host, path, rule, verdict and score.

    rule: the longest rule that fits, or null; its verdict holds.  Other pages are blocked when
    score, the learned probability of block, is 0.5 or more.  labelled has the columns url and
    verdict; at most ``max_labelled`` rows with the least hash of their url are used.  Without
    labelled rows, pages that no rule fits are allowed with a null score.

    Addresses that are null or have no ``://`` have an empty host and path and are judged by
    these.  Repeated pages get equal verdicts.  Input columns with the names of the result's
    are replaced.
    """
    added = ("host", "path", "rule", "verdict", "score")
    host, path = split_url(url_col)
    parts = pages.select(*(F.col(f"`{c}`") for c in pages.columns if c not in added), host.alias("host"), path.alias("path"))
    ranked = sorted(rules, key=lambda r: (-len(r.name), r.name))
    rule = F.coalesce(F.lit(None).cast("string"), *(F.when(r.fits(), r.name) for r in ranked))
    ruled = F.coalesce(F.lit(None).cast("string"), *(F.when(r.fits(), r.verdict) for r in ranked))

    host, path = split_url("url")
    train = (
        labelled.filter(F.col("url").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK))
        .select("url", "verdict")
        .orderBy(F.xxhash64("url"), "url", "verdict")
        .limit(max_labelled)
        .select(host.alias("host"), path.alias("path"), (F.col("verdict") == BLOCK).cast("double").alias("label"))
    )
    if train.isEmpty():
        scored = parts.withColumn("score", F.lit(None).cast("double"))
    else:
        hashed = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=FEATURES, binary=True)
        learner = LogisticRegression(featuresCol="_features", probabilityCol="_chance", predictionCol="_guess", rawPredictionCol="_raw", regParam=1e-3, maxIter=50)
        model = learner.fit(hashed.transform(_with_grams(train)))
        scored = model.transform(hashed.transform(_with_grams(parts)))
        chance = vector_to_array("_chance")
        scored = scored.withColumn("score", F.when(F.size(chance) > 1, chance[1]).otherwise(F.col("_guess")))
    learned = F.when(F.col("score") >= 0.5, BLOCK).otherwise(ALLOW)
    return scored.select(*parts.columns, rule.alias("rule"), F.coalesce(ruled, learned).alias("verdict"), "score")


SITE_RULES = [
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
]


def url_verdict_report(spark: SparkSession, base: str) -> DataFrame:
    """Judge all pages; the labelled addresses are those that the site rules decide."""
    pages = spark.read.parquet(f"{base}/pages.parquet").select("page_id", "url")
    decided = judge_urls(pages, SITE_RULES, pages.select("url", F.lit(None).cast("string").alias("verdict")).limit(0))
    return judge_urls(pages, SITE_RULES, decided.filter("rule IS NOT NULL").select("url", "verdict")).select(
        "page_id", "host", "path", "rule", "verdict", "score"
    )
