"""Fitted Cox models as versioned tables, to be applied later without fitting.

A version is a folder that is written once: coefficients with the mean and
deviation of their features, the values that fill missing features, and the
baseline hazards. It is listed in the table ``versions`` after all of these
are complete, so readers never see part of a version.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecurve.plans.cox import CoxModel, linear_predictor
from carecurve.plans.risk import with_curves


@dataclass
class StoredModels:
    """Models per task, and what is needed to apply them to raw features."""

    version: str
    features: list[str]
    fills: dict[str, float]
    models: dict[str, CoxModel]
    baseline: DataFrame

    def curves(self, rows: DataFrame) -> DataFrame:
        """Every row once per task, with its ``curve`` of survival instead of its ``features``.

        ``features`` is an array in the order of the models' features; missing
        ones are filled. Rows don't influence one another.
        """
        fills = F.array(*[F.lit(self.fills[f]) for f in self.features])
        filled = rows.withColumn("features", F.zip_with("features", fills, lambda value, fill: F.coalesce(value, fill)))
        scored = reduce(lambda found, item: linear_predictor(found, item[1], self.features, out=f"lp_{item[0]}"),
                        self.models.items(), filled)
        hazards = F.array(*[F.struct(F.lit(task).alias("task"), F.exp(f"lp_{task}").alias("partial_hazard"))
                            for task in self.models])
        each = scored.select(*[c for c in rows.columns if c != "features"], F.inline(hazards))
        return with_curves(each, self.baseline)


def save_models(spark: SparkSession, folder: str, models: dict[str, CoxModel | None], features: Sequence[str],
                fills: dict[str, float], baseline: DataFrame) -> str:
    """Write a new version and return its name. Tasks without a model are left out."""
    version = uuid.uuid4().hex
    coefficients = [
        (task, model.loglik, model.iterations, model.n, i, f, float(m), float(s), float(c))
        for task, model in models.items() if model is not None
        for i, (f, m, s, c) in enumerate(zip(model.features, model.mean, model.sd, model.coef_std))]
    tables = {
        "coefficients": spark.createDataFrame(
            coefficients, "task string, loglik double, iterations int, n long, position int, feature string, "
                          "mean double, sd double, coef_std double"),
        "fills": spark.createDataFrame([(i, f, float(fills[f])) for i, f in enumerate(features)],
                                       "position int, feature string, value double"),
        "baseline": baseline.select("task", "t", "H0"),
    }
    for name, table in tables.items():
        table.coalesce(1).write.parquet(f"{folder}/{version}/{name}")
    listed = spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("saved_at"))
    listed.write.mode("append").parquet(f"{folder}/versions")
    return version


def load_models(spark: SparkSession, folder: str, version: str | None = None) -> StoredModels:
    """Read a version, by default the one saved last. It holds one row per feature or grid point."""
    if version is None:
        version = spark.read.parquet(f"{folder}/versions").agg(F.max_by("version", "saved_at")).first()[0]
    rows = spark.read.parquet(f"{folder}/{version}/coefficients").orderBy("task", "position").collect()
    models = {}
    for task in sorted({row.task for row in rows}):
        own = [row for row in rows if row.task == task]
        mean, sd, coef = (np.array([row[c] for row in own]) for c in ("mean", "sd", "coef_std"))
        models[task] = CoxModel([row.feature for row in own], mean, sd, coef, own[0].loglik, own[0].iterations, own[0].n)
    fills = {row.feature: row.value for row in spark.read.parquet(f"{folder}/{version}/fills").orderBy("position").collect()}
    return StoredModels(version, list(fills), fills, models, spark.read.parquet(f"{folder}/{version}/baseline"))
