"""Boundary cases of the cohort, window and range rules on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row

from carecurve.functions.clinical import gender_code
from carecurve.operators import cohort, prepare, vitals

ADM_SCHEMA = ("subject_id long, hadm_id long, admittime timestamp_ntz, dischtime timestamp_ntz, "
              "deathtime timestamp_ntz, admission_type string, admission_location string, "
              "discharge_location string, insurance string, marital_status string, race string, "
              "hospital_expire_flag int")
PAT_SCHEMA = "subject_id long, gender string, anchor_age int, anchor_year int, dod date"


def _adm(subject, hadm, start, end):
    return (subject, hadm, start, end, None, "EMERGENCY", "ER", "HOME", "Medicare", "SINGLE", "WHITE", 0)


@pytest.fixture()
def stays(spark):
    d = dt.datetime
    adm = spark.createDataFrame([
        _adm(1, 11, d(2110, 1, 1, 23, 50), d(2110, 1, 2, 0, 10)),   # crosses midnight: 1 day, kept
        _adm(1, 12, d(2110, 2, 1, 0, 10), d(2110, 2, 1, 23, 50)),   # same day: 0 days, dropped
        _adm(2, 21, d(2110, 3, 1, 8, 0), d(2110, 3, 5, 8, 0)),      # age 17: dropped
        _adm(3, 31, d(2110, 3, 1, 8, 0), d(2110, 3, 5, 8, 0)),      # age 18: kept
        _adm(4, 41, d(2110, 3, 1, 8, 0), d(2110, 3, 5, 8, 0)),      # no patient row: dropped
        _adm(3, 32, d(2110, 6, 1, 8, 0), None),                     # still in hospital: dropped
        _adm(3, 33, d(2110, 7, 5, 8, 0), d(2110, 7, 1, 8, 0)),      # discharge before admission: dropped
    ], ADM_SCHEMA)
    pat = spark.createDataFrame([(1, "M", 60, 2110, None), (2, "F", 17, 2110, None), (3, "f", 18, 2110, None)],
                                PAT_SCHEMA)
    return adm, pat


def test_cohort_boundaries(stays):
    adm, pat = stays
    kept = {r.hadm_id: r for r in cohort.admission_index(adm, pat).collect()}
    assert set(kept) == {11, 31}
    assert kept[11].duration_days == 1 and kept[31].age == 18
    assert {r.hadm_id for r in cohort.silver_admissions(adm, pat).collect()} == {11, 31}


def test_repeated_admissions_count_once(stays):
    adm, pat = stays
    doubled = adm.unionByName(adm)
    assert cohort.admission_index(doubled, pat).count() == 2


def test_first_day_window_and_ranges(spark):
    admit = dt.datetime(2110, 1, 1, 8, 0)
    index = spark.createDataFrame([Row(hadm_id=1, admittime=admit, dischtime=admit + dt.timedelta(days=3))])

    def chart(minutes, item, value):
        return (1, 1, 5, 7, admit + dt.timedelta(minutes=minutes), None, item, str(value), value, "u", 0)

    rows = [chart(0, 310179, 39.0), chart(10, 310179, 40.0), chart(20, 310179, 300.0), chart(30, 310179, 301.0),
            chart(24 * 60, 310179, 120.0),            # exactly 24 h: outside the window
            chart(-1, 310179, 120.0),                 # before admission: outside
            chart(40, 313761, 98.6),                  # Fahrenheit, converted to 37 °C
            chart(50, 310045, float("nan"))]          # NaN never counts
    schema = ("subject_id long, hadm_id long, stay_id long, caregiver_id long, charttime timestamp_ntz, "
              "storetime timestamp_ntz, itemid long, value string, valuenum double, valueuom string, warning int")
    df = spark.createDataFrame(rows, schema)
    feats = vitals.vital_features(df, index).first()
    assert (feats.sbp_count, feats.sbp_min, feats.sbp_max) == (2, 40.0, 300.0)
    assert feats.temp_mean == pytest.approx(37.0)
    assert feats.hr_count == 0 and feats.hr_mean is None
    out = {r.vital: r for r in vitals.vital_outlier_counts(df, index).collect()}
    assert (out["sbp"].readings, out["sbp"].kept, out["sbp"].below, out["sbp"].above) == (4, 2, 1, 1)


def test_gender_codes(spark):
    df = spark.createDataFrame([("M",), ("m",), ("F",), ("f",), ("Male",), (" F",), ("",), (None,)], "g string")
    from pyspark.sql import functions as F

    got = [r[0] for r in df.select(gender_code(F.col("g"))).collect()]
    assert got == [1, 1, 0, 0, None, None, None, None]


def test_median_fill_and_all_null_column(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (3.0, None), (4.0, None), (None, None)],
                               "a double, b double")
    med = prepare.exact_medians(df, ["a", "b"])
    fills = prepare.fill_values(med)
    assert fills == {"a": 2.5, "b": 0.0}
    imputed = prepare.impute(df, fills, ["a", "b"]).collect()
    assert [r.a for r in imputed] == [1.0, 2.0, 3.0, 4.0, 2.5] and all(r.b == 0.0 for r in imputed)


def test_impute_fills_only_missing_values(spark):
    rows = spark.createDataFrame([(1, None), (2, float("nan")), (3, 4.0)], "hadm_id long, x double")
    found = {r.hadm_id: r.x for r in prepare.impute(rows, {"x": 7.0}, ["x"]).collect()}
    assert found[1] == 7.0 and found[2] != found[2] and found[3] == 4.0
