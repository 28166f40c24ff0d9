"""Gold, fitted preparation state and design matrices: reference checks and laws."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from carecurve.jobs import prepare as jobs
from carecurve.jobs.context import Hospital
from carecurve.operators.gold import FEATURE_COLUMNS
from carecurve.operators.prepare import sample_capped


def _gold_sql(ctx):
    files = os.path.join(ctx.gold_path.replace("file:", ""), "**", "*.parquet")
    assert glob.glob(files, recursive=True)
    return f"read_parquet('{files}', hive_partitioning = 1)"


def test_feature_list_order(spark, sf001):
    feats = [r.feature for r in jobs.feature_columns(spark, sf001).orderBy("position").collect()]
    assert len(feats) == 94 and feats[:3] == ["gender_code", "age", "duration_days"]
    assert feats[-1] == "icd_chapter_21"


def test_gold_one_row_per_admission(spark, sf001):
    gold = jobs.gold_admissions(spark, sf001)
    assert gold.count() == gold.select("hadm_id").distinct().count() == Hospital.of(spark, sf001).index.count()


def test_train_medians_match_duckdb(spark, sf001):
    ctx = Hospital.of(spark, sf001)
    got = {r.feature: r.median for r in jobs.train_medians(spark, sf001).collect()}
    src = _gold_sql(ctx)
    gender = "CASE WHEN gender IN ('M', 'm') THEN 1 WHEN gender IN ('F', 'f') THEN 0 END"
    for f in FEATURE_COLUMNS:
        expr = gender if f == "gender_code" else f
        expect = duckdb.sql(f"SELECT median(CAST({expr} AS DOUBLE)) FROM {src} WHERE split = 'train'").fetchall()[0][0]
        if expect is None:
            assert got[f] is None
        else:
            assert got[f] == pytest.approx(expect)


def test_exact_median_even_count(spark):
    from carecurve.operators.prepare import exact_medians

    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "age double")
    got = {r.feature: r.median for r in exact_medians(df, ["age"]).collect()}
    assert got["age"] == 2.5


def test_impute_leaves_no_nulls_and_keeps_values(spark, sf001):
    imputed = jobs.impute_features(spark, sf001)
    assert imputed.where(F.col("value").isNull()).count() == 0
    assert imputed.count() == 94 * jobs.gold_admissions(spark, sf001).count()


def test_standardized_train_moments(spark, sf001):
    z = jobs.standardize_features(spark, sf001).where("split = 'train'")
    stats = z.groupBy("feature").agg(F.avg("z").alias("m"), F.stddev_pop("z").alias("s")).collect()
    for r in stats:
        assert abs(r.m) < 1e-9
        assert r.s == pytest.approx(1.0, abs=1e-9) or r.s == pytest.approx(0.0, abs=1e-12)


def test_category_indicators_sum_to_at_most_one(spark, sf001):
    enc = jobs.encode_categories(spark, sf001)
    sums = enc.groupBy("hadm_id", "column").agg(F.sum("indicator").alias("s"))
    assert sums.where("s > 1").count() == 0


def test_design_matrix_rows(spark, sf001):
    design = jobs.task_design_matrix(spark, sf001)
    gold = jobs.gold_admissions(spark, sf001)
    assert design.where("task = 'readmission'").count() == gold.count()
    assert design.where("task = 'mortality'").count() == gold.where("death_at_or_before_discharge = 0").count()
    assert design.where(F.size("features") != 94).count() == 0


def test_sample_capped_is_partition_independent(spark):
    df = spark.range(0, 20000).select((F.col("id") * 7919 + 20000000000).alias("hadm_id"))
    a = sorted(tuple(r) for r in sample_capped(df, cap=300).collect())
    b = sorted(tuple(r) for r in sample_capped(df.repartition(13), cap=300).collect())
    assert a == b and len(a) == 300
    m = 4294967296
    ids = range(20000000000, 20000000000 + 20000 * 7919, 7919)
    hashed = sorted((((hid % m) * 40503 + 42) % m, hid) for hid in ids)
    expect = [(hid, h) for h, hid in hashed if h < 0.1 * m][:300]
    assert a == sorted(expect)


def test_export_splits_counts(spark, sf001):
    counts = {r.split: r.rows for r in jobs.export_splits(spark, sf001).collect()}
    assert sum(counts.values()) == jobs.gold_admissions(spark, sf001).count()


def test_icu_alignment(spark, sf001):
    t = Hospital.of(spark, sf001).tables
    stays = t.icu_patient.count()
    aligned = jobs.align_columns(spark, sf001)
    assert aligned.count() == 94 * stays
    assert aligned.where(F.col("feature").startswith("icd_chapter_") & (F.col("value") != 0)).count() == 0
    combined = jobs.combine_sources(spark, sf001)
    assert combined.count() == stays + jobs.gold_admissions(spark, sf001).count()
    drift = {r.column: r for r in jobs.schema_drift(spark, sf001).collect()}
    assert drift["gender_code"].in_right and not drift["gender_code"].missing_required
    assert drift["creatinine_mean"].missing_required
    assert not jobs.schema_check_passes(jobs.schema_drift(spark, sf001))
