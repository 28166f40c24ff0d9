"""Models judged on other data and with other features than they were first made for."""

from __future__ import annotations

from pyspark.sql import functions as F

from carecurve.jobs import models, prepare
from carecurve.operators.gold import FEATURE_COLUMNS, features_of


def test_features_are_chosen_from_the_schema(spark, sf001):
    chosen = prepare.feature_columns(spark, sf001).orderBy("position").collect()
    assert tuple(r.feature for r in chosen) == FEATURE_COLUMNS
    table = prepare.gold_admissions(spark, sf001).withColumns({"frailty": F.lit(0.5), "ward": F.lit("a"), "mortality_score": F.lit(1)})
    assert "frailty" in features_of(table) and not {"ward", "mortality_score", "hadm_id"} & set(features_of(table))


def test_external_hospitals_add_up(spark, sf001):
    rows = models.external_validation(spark, sf001).collect()
    whole = {r.split: r for r in rows if r.hospitalid is None}
    assert set(whole) == {"train", "val", "test", "test_external"}
    hospitals = [r for r in rows if r.hospitalid is not None]
    assert {r.split for r in hospitals} == {"test_external"}
    assert sum(r["rows"] for r in hospitals) == whole["test_external"]["rows"]
    assert sum(r.deaths for r in hospitals) == whole["test_external"].deaths
    for r in rows:
        judged = r["rows"] >= 10 and 0 < r.deaths < r["rows"]
        assert all((r[c] is not None) == judged for c in ("auc", "average_precision", "brier"))
