"""Feature, diagnosis, ICU-unit and quality jobs against reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carecurve.functions.clinical import normalize_icd
from carecurve.jobs import cohort as cohort_jobs
from carecurve.jobs import features as jobs
from carecurve.jobs import reference_sql as ref
from compare import assert_same, duck

CASES = [
    (jobs.vital_features, ref.VITAL_FEATURES),
    (jobs.lab_features, ref.LAB_FEATURES),
    (jobs.first_day_vital_rows, ref.FIRST_DAY_VITAL_ROWS),
    (jobs.vital_outlier_counts, ref.VITAL_OUTLIER_COUNTS),
    (jobs.normalized_diagnoses, ref.NORMALIZED_DIAGNOSES),
    (jobs.primary_diagnosis, ref.PRIMARY_DIAGNOSIS),
    (jobs.diagnosis_chapter_flags, ref.DIAGNOSIS_CHAPTER_FLAGS),
    (jobs.comorbidity_flags, ref.COMORBIDITY_FLAGS),
    (jobs.diagnosis_profile, ref.DIAGNOSIS_PROFILE),
    (jobs.diagnoses_per_version, ref.DIAGNOSES_PER_VERSION),
    (jobs.harmonized_icu_vitals, ref.HARMONIZED_ICU_VITALS),
    (jobs.icu_stay_vitals, ref.ICU_STAY_VITALS),
    (jobs.hospital_distribution, ref.HOSPITAL_DISTRIBUTION),
    (jobs.coerce_numeric, ref.COERCE_NUMERIC),
    (jobs.chart_item_profile, ref.CHART_ITEM_PROFILE),
    (jobs.leakage_audit, ref.LEAKAGE_AUDIT),
    (cohort_jobs.cohort_funnel, ref.COHORT_FUNNEL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, scale, job, sql):
    root = request.getfixturevalue(scale)
    assert_same(job(spark, root), duck(root, sql))


def test_code_normalisation_laws(spark):
    df = spark.createDataFrame([(" i509",), ("I50.9",), ("I509",), ("0389",)], "c string")
    got = [r[0] for r in df.select(normalize_icd(F.col("c"))).collect()]
    assert got == ["I509", "I509", "I509", "0389"]


def test_approx_profile_within_tolerance(spark, sf001):
    approx = {r.icd_version: r for r in jobs.approx_diagnosis_profile(spark, sf001).collect()}
    exact = duck(sf001, """SELECT icd_version, count(*) AS rows, count(DISTINCT hadm_id) AS a,
        count(DISTINCT subject_id) AS p, count(DISTINCT replace(upper(trim(icd_code)), '.', '')) AS c
        FROM diagnoses_icd GROUP BY 1""")
    for rec in exact.itertuples():
        got = approx[rec.icd_version]
        assert got.rows == rec.rows
        for g, e in ((got.admissions, rec.a), (got.patients, rec.p), (got.codes, rec.c)):
            assert abs(g - e) <= 0.05 * e


def test_vital_quantiles_rank_bounds(spark, sf001):
    rows = jobs.first_day_vital_rows(spark, sf001).select("vital", "value_si").toPandas()
    for r in jobs.approx_vital_quantiles(spark, sf001).collect():
        vals = sorted(rows[rows.vital == r.vital].value_si)
        n = len(vals)
        assert r.readings == n
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            import math
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_feature_coverage_shape(spark, sf001):
    cov = {r.feature: r for r in jobs.feature_coverage(spark, sf001).collect()}
    assert len(cov) == 15 + 40 + 2
    assert cov["any_vital"].missing_rate <= cov["all_vitals"].missing_rate
    for r in cov.values():
        assert 0.0 <= r.missing_rate <= 1.0


def test_comorbidity_codes_are_a_parameter_and_stay_within_their_version(spark):
    from carecurve.operators.diagnoses import comorbidity_flags, normalized_diagnoses

    rows = [(1, 1, 1, " i50.9", 10), (1, 1, 1, "I509", 10), (1, 2, 1, "I509", 9), (1, 2, 2, "4280", 10), (1, 3, 1, None, 10)]
    norm = normalized_diagnoses(spark.createDataFrame(rows, "subject_id long, hadm_id long, seq_num int, icd_code string, icd_version int"))
    found = comorbidity_flags(norm, {"failure": {10: ("I50", "I50"), 9: ("428", "428")}})
    assert found.columns == ["hadm_id", "failure", "comorbidities"]
    assert sorted(tuple(r) for r in found.collect()) == [(1, 1, 1), (2, 0, 0), (3, 0, 0)]


def test_chart_rows_are_not_shuffled_to_find_their_stay(spark, sf001):
    from carecurve.jobs.context import Hospital
    from carecurve.operators.vitals import first_day_readings

    ctx = Hospital.of(spark, sf001)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")
    try:
        plan = first_day_readings(ctx.tables.chartevents, ctx.index)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_repeated_readings_are_found_without_sorting(spark, sf001):
    from carecurve.jobs.context import Hospital
    from carecurve.operators.vitals import plausible_first_day

    ctx = Hospital.of(spark, sf001)
    plan = plausible_first_day(ctx.tables.chartevents, ctx.index)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
