"""Judge URLs by host and path rules, and all others by a classifier.

The classifier is a logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled URLs. All steps are DataFrame and
Spark ML operations.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NGRAM_LENGTHS = (3, 4, 5)
FEATURES = 1 << 16
REGULARISATION = 0.01


class Rule(NamedTuple):
    """Allow or block a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end, with A-Z as a-z; else empty."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """A struct of the longest rule that fits (``rule`` and ``verdict``), or null."""
    found = [F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
                    F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
             for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
    return F.coalesce(*found) if found else F.lit(None).cast("struct<rule:string,verdict:string>")


def with_ngrams(urls: DataFrame) -> DataFrame:
    """Add the hashed character n-grams of ``host`` and ``path`` as the vector ``features``."""
    whole = F.concat(F.lit("^"), "host", F.lit(" "), "path", F.lit("$"))
    # A look-ahead finds overlapping n-grams in one pass, however long the URL.
    grams = F.flatten(F.array(*[F.regexp_extract_all(whole, F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)) for n in NGRAM_LENGTHS]))
    hashed = HashingTF(inputCol="_grams", outputCol="features", numFeatures=FEATURES, binary=True)
    return hashed.transform(urls.withColumn("_grams", grams)).drop("_grams")


def train(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit on (url, blocked), blocked being 0 or 1; rows with a missing value don't count."""
    urls = labelled.dropna(subset=["url", "blocked"]).select(
        host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), F.col("blocked").cast("double").alias("label"))
    return LogisticRegression(regParam=REGULARISATION, maxIter=50).fit(with_ngrams(urls))


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: Sequence[Rule], id: str = "page_id", url: str = "url") -> DataFrame:
    """One row per page: id, host, path, the rule that fits (or null) and the verdict, allow or block.

    A missing URL, or one without ``://``, has an empty host and path and goes to the classifier.
    """
    parts = pages.select(F.col(id).alias("id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    judged = train(labelled).transform(with_ngrams(parts)).withColumn("by_rule", longest_rule(rules, F.col("host"), F.col("path")))
    by_method = F.when(F.col("prediction") > 0, "block").otherwise("allow")
    return judged.select(F.col("id").alias(id), "host", "path", F.col("by_rule.rule").alias("rule"),
                         F.coalesce("by_rule.verdict", by_method).alias("verdict"))
