"""Cohort and label jobs against reference SQL, plus worked label examples."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row

from carecurve.jobs import cohort as jobs
from carecurve.jobs import reference_sql as ref
from carecurve.operators import labels
from compare import assert_same, duck

CASES = [
    ("readmission_rate_by_year", ref.READMISSION_RATE_BY_YEAR),
    ("admission_index", ref.ADMISSION_INDEX),
    ("silver_admissions", ref.SILVER_ADMISSIONS),
    ("cohort_summary", ref.COHORT_SUMMARY),
    ("admissions_per_year", ref.ADMISSIONS_PER_YEAR),
    ("latest_years", ref.LATEST_YEARS),
    ("next_admission", ref.NEXT_ADMISSION),
    ("readmission_label", ref.READMISSION_LABEL),
    ("mortality_label", ref.MORTALITY_LABEL),
    ("in_hospital_mortality_label", ref.IN_HOSPITAL_MORTALITY_LABEL),
    ("stay_readmit_flag", ref.STAY_READMIT_FLAG),
    ("admission_splits", ref.ADMISSION_SPLITS),
    ("split_label_counts", ref.SPLIT_LABEL_COUNTS),
    ("labelled_rows", ref.LABELLED_ROWS),
    ("admission_history", ref.ADMISSION_HISTORY),
    ("daily_census", ref.DAILY_CENSUS),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, scale, name, sql):
    root = request.getfixturevalue(scale)
    assert_same(getattr(jobs, name)(spark, root), duck(root, sql))


def _stay(hadm, subject, admit_day, disch_day):
    base = dt.datetime(2110, 1, 1)
    return Row(subject_id=subject, hadm_id=hadm, admittime=base + dt.timedelta(days=admit_day),
               dischtime=base + dt.timedelta(days=disch_day))


def test_readmission_examples(spark):
    # Discharge at day 0; next stays at day 12, none, day 45, exactly 30 days, 30 days + 1 s, 12 hours.
    stays = [
        _stay(1, 10, -2, 0), _stay(2, 10, 12, 14),
        _stay(3, 20, -2, 0),
        _stay(4, 30, -2, 0), _stay(5, 30, 45, 47),
        _stay(6, 40, -2, 0), _stay(7, 40, 30, 31),
        _stay(8, 50, -2, 0), _stay(9, 50, 30 + 1 / 86400, 32),
        _stay(10, 60, -2, 0), _stay(11, 60, 0.5, 3),
    ]
    index = spark.createDataFrame(stays)
    got = {r.hadm_id: (r.readmission_time_days, r.readmission_event_30d)
           for r in labels.readmission_label(labels.next_admission(index)).collect()}
    assert got[1] == (12.0, 1)
    assert got[3] == (30.0, 0)
    assert got[4] == (30.0, 0)
    assert got[6] == (30.0, 1)
    assert got[8] == (30.0, 0)
    assert got[10] == (0.5, 1)


def test_mortality_examples(spark):
    disch = dt.datetime(2110, 1, 1, 0, 0)
    rows = [Row(hadm_id=1, dischtime=disch, dod=dt.date(2110, 3, 22)),   # day 80
            Row(hadm_id=2, dischtime=disch, dod=dt.date(2111, 5, 16)),   # day 500
            Row(hadm_id=3, dischtime=disch, dod=None),
            Row(hadm_id=4, dischtime=disch, dod=dt.date(2110, 1, 1))]    # on discharge day
    df = spark.createDataFrame(rows, "hadm_id long, dischtime timestamp_ntz, dod date")
    got = {r.hadm_id: r for r in labels.mortality_label(df).collect()}
    assert (got[1].mortality_time_days, got[1].mortality_event_12m) == (80.0, 1)
    assert (got[2].mortality_time_days, got[2].mortality_event_12m) == (365.0, 0)
    assert (got[3].mortality_time_days, got[3].mortality_event_12m, got[3].death_at_or_before_discharge) == (365.0, 0, 0)
    assert (got[4].mortality_event_12m, got[4].death_at_or_before_discharge) == (0, 1)


def test_silver_admissions_writes_its_report(spark, sf001):
    from carecurve.session import output_path

    jobs.silver_admissions(spark, sf001)
    for name, sql in (("silver_cohort_summary", ref.COHORT_SUMMARY), ("silver_admissions_per_year", ref.ADMISSIONS_PER_YEAR)):
        assert_same(spark.read.parquet(output_path(spark, sf001, name)), duck(sf001, sql))
