"""Prediction requests: JSON bodies checked, read into features, and answered by stored models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecurve.functions.clinical import gender_code, trimmed
from carecurve.plans.model_store import StoredModels

#: A decimal number, with or without an exponent.
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def json_object(body: Column) -> Column:
    """The fields of a text that is exactly one JSON object, as text by name; else NULL.

    The parser stops behind the first value, so the body is read as the first
    of two list items: text that follows the object breaks the list.
    """
    items = F.from_json(F.concat(F.lit("["), body, F.lit(",{}]")), "array<map<string,string>>", {"allowSingleQuotes": "false"})
    return F.when(F.size(items) == 2, items[0])


def finite_number(text: Column) -> Column:
    """The number that a text holds, or NULL."""
    text = trimmed(text)
    value = F.when(text.rlike(NUMBER), text.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def read_requests(requests: DataFrame, features: Sequence[str], body: str = "body") -> DataFrame:
    """Add the array ``features``, ``filled`` and ``reason``.

    A feature is NULL if its field is absent, null or not a number; the encoded
    gender is read from the field ``gender``. ``filled`` counts those features.
    ``reason`` tells why a body can't be read; then ``filled`` is NULL.
    """
    parsed = requests.withColumn("fields", json_object(F.col(body)))

    def value(name: Column) -> Column:
        given = F.col("fields")[name]
        return F.when(name == "gender", gender_code(given).cast("double")).otherwise(finite_number(given))

    names = F.array(*[F.lit("gender" if f == "gender_code" else f) for f in features])
    reason = (F.when(F.col(body).isNull() | (trimmed(F.col(body)) == ""), "empty")
              .when(F.col("fields").isNull(), "not one JSON object"))
    read = parsed.withColumns({"features": F.transform(names, value), "reason": reason})
    missing = F.size(F.filter("features", F.isnull))
    return read.withColumn("filled", F.when(F.col("reason").isNull(), missing)).drop("fields")


def answer_requests(requests: DataFrame, models: StoredModels) -> DataFrame:
    """One row per request (request_id, body) and task: status, reason, filled, and the survival ``curve``.

    ``status`` is ``scored`` or ``malformed``; malformed requests have no curve.
    """
    read = read_requests(requests.select("request_id", "body"), models.features)
    curves = models.curves(read)
    fine = F.col("reason").isNull()
    return curves.select("request_id", "task", F.when(fine, "scored").otherwise("malformed").alias("status"), "reason",
                         F.col("filled").cast("int").alias("filled"), F.when(fine, F.col("curve")).alias("curve"))
