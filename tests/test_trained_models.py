"""Trained survival models: what-if, report per split, stored versions, and prediction requests."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from carecurve.jobs import models, trained
from carecurve.jobs.context import Hospital
from carecurve.operators.gold import FEATURE_COLUMNS
from carecurve.operators.requests import read_requests
from carecurve.plans import metrics
from carecurve.plans.model_store import load_models


def test_another_discharge_location_changes_only_its_indicators(spark, sf001):
    ctx = Hospital.of(spark, sf001)
    table = trained.fitted_discharge_scenarios(spark, sf001).toPandas()
    stored = load_models(spark, trained.output_path(spark, sf001, "discharge_models"))
    levels = spark.read.parquet(trained.output_path(spark, sf001, "discharge_model_levels")).toPandas()
    home = {row.feature: row.level == "HOME" for row in levels.itertuples() if row.column == "discharge_location"}

    # The stored model, applied to features in which everyone went home.
    design, names, _ = trained.categorical_design(ctx)
    moved = F.array(*[F.lit(float(home[f])) if f in home else F.col("features")[i] for i, f in enumerate(names)])
    again = stored.curves(design.where("split = 'test'").select("hadm_id", "task", moved.alias("features"))
                          .withColumnRenamed("task", "of_task")).where("task = of_task")
    expected = {(r.task, r.hadm_id): r.risk for r in again.select(
        "task", "hadm_id", models.risk_plan.risk_by_horizon().alias("risk")).collect()}
    found = table[table["option"] == "HOME"].set_index(["task", "hadm_id"])["risk"]
    assert expected and all(found[key] == pytest.approx(risk, rel=1e-9) for key, risk in expected.items())

    # Where someone really went home, nothing changes; and an option shifts all risks of a task the same way.
    rows, baseline = models.hazards_of(design, stored.models, names)
    unchanged = {(r.task, r.hadm_id): r.risk for r in models.risk_plan.with_curves(rows, baseline).select(
        "task", "hadm_id", models.risk_plan.risk_by_horizon().alias("risk")).collect()}
    at_home = {r.hadm_id for r in ctx.gold.where("discharge_location = 'HOME'").select("hadm_id").collect()}
    same = [(risk, unchanged[key]) for key, risk in found.items() if key[1] in at_home]
    assert same and all(a == pytest.approx(b, rel=1e-9) for a, b in same)
    signs = np.sign(table["risk_change"]).groupby([table["task"], table["option"]]).agg(["min", "max"])
    assert (signs["min"] * signs["max"] >= 0).all()


def test_report_judges_both_models_on_the_rows_of_each_split(spark, sf001):
    ctx = Hospital.of(spark, sf001)
    report = trained.survival_model_report(spark, sf001).toPandas().set_index(["model", "task", "split"]).sort_index()
    counts = {(r.task, r.split): (r["count"], r.events) for r in ctx.design.groupBy("task", "split").agg(
        F.count("*").alias("count"), F.sum("event").alias("events")).collect()}
    assert len(report) == 2 * len(counts)
    for (_, task, split), row in report.iterrows():
        assert (row["rows"], row["events"]) == counts[task, split]
    curved = models.fitted_curves(ctx).where("split = 'val'")
    order = metrics.concordance(models.curve_metrics.risk_rows(curved), ["task"]).collect()
    brier = models.curve_metrics.integrated_brier(curved).collect()
    for task in ("readmission", "mortality"):
        row = report.loc["cox", task, "val"]
        assert row["c_index"] == pytest.approx(next(r.c_index for r in order if r.task == task))
        assert row["ibs"] == pytest.approx(next(r.ibs for r in brier if r.task == task))


def test_small_splits_keep_their_row_without_metrics(spark, sf001, monkeypatch):
    ctx = Hospital.of(spark, sf001)
    few = ctx.design.where("split <> 'test'").unionByName(
        ctx.design.where("split = 'test' AND task = 'mortality'").orderBy("hadm_id").limit(3))
    small = Hospital(spark, sf001)
    small.__dict__["design"] = few.checkpoint()
    monkeypatch.setattr(Hospital, "of", classmethod(lambda cls, *_: small))
    rows = {(r.model, r.split): r for r in trained.survival_model_report(spark, sf001).where("task = 'mortality'").collect()}
    for model in ("cox", "stacked"):
        row = rows[model, "test"]
        assert row.rows == 3 and row.events is not None
        assert [row[c] for c in ("c_index", "brier_at_horizon", "ibs", "auc", "mean_predicted", "observed")] == [None] * 6
        assert rows[model, "train"].ibs is not None


def test_stored_models_give_the_risks_of_the_fitted_ones(spark, sf001):
    ctx = Hospital.of(spark, sf001)
    folder, version = trained.store_survival_models(spark, sf001)
    bodies = F.to_json(F.struct(*["gender" if f == "gender_code" else f for f in FEATURE_COLUMNS]))
    requests = ctx.gold.select(F.col("hadm_id").alias("request_id"), bodies.alias("body"))
    answers = trained.answer_requests(requests, load_models(spark.newSession(), folder, version))
    found = {(r.task, r.request_id): r.risk for r in answers.select(
        "task", "request_id", models.risk_plan.risk_by_horizon().alias("risk")).collect()}
    fitted = models.fitted_horizon_risk(spark, sf001).collect()
    assert fitted and all(found[r.task, r.hadm_id] == pytest.approx(r.risk, rel=1e-12) for r in fitted)
    unread = read_requests(requests, FEATURE_COLUMNS).join(ctx.model_frame, F.col("request_id") == F.col("hadm_id"))
    missing = sum((F.col(f).isNull().cast("int") for f in FEATURE_COLUMNS), F.lit(0))
    assert unread.where(F.col("filled") != missing).isEmpty()


def test_fitted_risks_are_written_with_their_evaluation(spark, sf001):
    models.fitted_horizon_risk(spark, sf001)
    for name, keys in {"concordance": ["task", "split"], "integrated_brier": ["task"], "calibration_bins": ["task", "bin"],
                       "horizon_auc": ["task"], "threshold_metrics": ["task", "threshold"]}.items():
        table = spark.read.parquet(trained.output_path(spark, sf001, f"fitted_risk_{name}"))
        assert table.count() == table.select(keys).distinct().count() > 0
