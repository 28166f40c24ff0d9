"""Risk, survival and metric jobs against reference SQL over the source tables."""

from __future__ import annotations

import pytest

from carecurve.jobs import models as jobs
from carecurve.jobs import reference_sql as ref
from compare import assert_same, duck

CASES = [
    (jobs.partial_hazard, ref.PARTIAL_HAZARD),
    (jobs.survival_curves, ref.SURVIVAL_CURVES),
    (jobs.horizon_risk, ref.HORIZON_RISK),
    (jobs.hazard_curve, ref.HAZARD_CURVE),
    (jobs.rmst, ref.RMST),
    (jobs.discharge_scenarios, ref.DISCHARGE_SCENARIOS),
    (jobs.kaplan_meier, ref.KAPLAN_MEIER),
    (jobs.concordance, ref.CONCORDANCE),
    (jobs.roc_auc, ref.ROC_AUC),
    (jobs.roc_curve, ref.ROC_CURVE),
    (jobs.brier_score, ref.BRIER_SCORE),
    (jobs.average_precision, ref.AVERAGE_PRECISION),
    (jobs.threshold_metrics, ref.THRESHOLD_METRICS),
    (jobs.horizon_auc, ref.HORIZON_AUC),
    (jobs.integrated_brier, ref.INTEGRATED_BRIER),
    (jobs.calibration_bins, ref.CALIBRATION_BINS),
    (jobs.score_histogram, ref.SCORE_HISTOGRAM),
    (jobs.ward_risk_summary, ref.WARD_RISK_SUMMARY),
    (jobs.kaplan_meier_by_destination, ref.KAPLAN_MEIER_BY_DESTINATION),
    (jobs.discharge_worklist, ref.DISCHARGE_WORKLIST),
    (jobs.latest_vitals, ref.LATEST_VITALS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_same(job(spark, root), duck(root, sql))


def test_survival_curve_laws(spark, sf001):
    rows = jobs.survival_curves(spark, sf001).orderBy("task", "hadm_id", "t").collect()
    prev = {}
    for r in rows:
        assert 0.0 <= r.s_t <= 1.0
        key = (r.task, r.hadm_id)
        if key in prev:
            assert r.s_t <= prev[key] + 1e-15
        prev[key] = r.s_t


def test_prediction_records_shape(spark, sf001):
    for r in jobs.prediction_records(spark, sf001).collect():
        n = 31 if r.task == "readmission" else 13
        assert len(r.survival_function) == n and r.survival_function[0].t == 0.0
        s = [p.s_t for p in r.survival_function]
        assert all(b <= a + 1e-15 for a, b in zip(s, s[1:]))
        assert 0.0 <= r.rmst <= (30 if r.task == "readmission" else 12)


def test_fitted_cox_curves_are_survival_curves(spark, sf001):
    rows = jobs.cox_survival_curves(spark, sf001).orderBy("task", "hadm_id", "t").collect()
    assert rows
    prev = {}
    for r in rows:
        assert 0.0 <= r.s_t <= 1.0
        key = (r.task, r.hadm_id)
        if key in prev:
            assert r.s_t <= prev[key] + 1e-15
        prev[key] = r.s_t
    grid = {"readmission": 30, "mortality": 12}
    counts = {}
    for r in rows:
        counts[(r.task, r.hadm_id)] = counts.get((r.task, r.hadm_id), 0) + 1
    assert all(n == grid[k[0]] for k, n in counts.items())


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_hourly_windows_batch_matches_reference_sql(spark, request, scale):
    from carecurve.sources.tables import read_table
    from carecurve.streaming.chart_stream import hourly_windows_batch

    root = request.getfixturevalue(scale)
    assert_same(hourly_windows_batch(read_table(spark, root, "chartevents")), duck(root, ref.HOURLY_VITAL_WINDOWS))


def test_fitted_models_are_judged_on_test_rows(spark, sf001):
    found = {(r.model, r.task): r for r in jobs.survival_model_evaluation(spark, sf001).collect()}
    assert {model for model, _ in found} == {"cox", "boosted", "fixed"}
    fixed = {r.task: r for r in jobs.integrated_brier(spark, sf001).collect()}
    for (model, task), r in found.items():
        assert r.rows == fixed[task].rows and 0.0 <= r.c_index <= 1.0 and 0.0 <= r.ibs <= 1.0
        if model == "fixed":
            assert r.ibs == pytest.approx(fixed[task].ibs)


def test_fitted_risk_is_the_end_of_the_fitted_curve(spark, sf001):
    ends = {}
    for r in jobs.cox_survival_curves(spark, sf001).orderBy("t").collect():
        ends[r.task, r.hadm_id] = 1.0 - r.s_t
    assert {(r.task, r.hadm_id): r.risk for r in jobs.fitted_horizon_risk(spark, sf001).collect()} == pytest.approx(ends)
    bins = jobs.fitted_calibration_bins(spark, sf001).collect()
    assert bins and all(0.0 <= r.observed <= 1.0 and (r.bin - 1) / 10 <= r.mean_predicted <= r.bin / 10 for r in bins)
