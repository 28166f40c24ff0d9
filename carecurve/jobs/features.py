"""Feature, diagnosis, ICU-unit and data-quality jobs: each takes (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecurve.functions.clinical import CHAPTER_COLUMNS, VITAL_ORDER
from carecurve.jobs.context import Hospital
from carecurve.operators import diagnoses, icu, quality, vitals
from carecurve.operators.gold import LAB_STAT_COLUMNS, VITAL_STAT_COLUMNS


# Hospital vitals and labs ----------------------------------------------------

def vital_features(spark: SparkSession, root: str) -> DataFrame:
    """The Silver vitals table (first-24-hour statistics per admission), written once per session."""
    return Hospital.of(spark, root).vital_features


def lab_features(spark: SparkSession, root: str) -> DataFrame:
    """The Silver labs table (whole-stay statistics per admission), written once per session."""
    return Hospital.of(spark, root).lab_features


def first_day_vital_rows(spark: SparkSession, root: str) -> DataFrame:
    return Hospital.of(spark, root).first_day_vital_rows


def vital_outlier_counts(spark: SparkSession, root: str) -> DataFrame:
    ctx = Hospital.of(spark, root)
    return vitals.vital_outlier_counts(ctx.tables.chartevents, ctx.index)


def approx_vital_quantiles(spark: SparkSession, root: str) -> DataFrame:
    rows = Hospital.of(spark, root).first_day_vital_rows
    return quality.approx_quantiles(rows, "vital", "value_si", [0.05, 0.5, 0.95], ["p05", "p50", "p95"])


def chart_item_profile(spark: SparkSession, root: str) -> DataFrame:
    ctx = Hospital.of(spark, root)
    return quality.chart_item_profile(ctx.tables.chartevents, ctx.tables.d_items)


def leakage_audit(spark: SparkSession, root: str) -> DataFrame:
    ctx = Hospital.of(spark, root)
    sources = {"chartevents": ctx.tables.chartevents, "labevents": ctx.tables.labevents,
               "discharge": ctx.tables.discharge}
    return quality.leakage_audit(sources, ctx.index)


def feature_coverage(spark: SparkSession, root: str) -> DataFrame:
    ctx = Hospital.of(spark, root)
    feats = ctx.vital_features.join(ctx.lab_features, "hadm_id", "full")
    columns = [c for c in (*VITAL_STAT_COLUMNS, *LAB_STAT_COLUMNS) if not c.endswith("_count")]
    return quality.feature_coverage(ctx.index, feats, columns, [f"{v}_mean" for v in VITAL_ORDER])


# Diagnoses -------------------------------------------------------------------

def normalized_diagnoses(spark: SparkSession, root: str) -> DataFrame:
    return Hospital.of(spark, root).normalized_diagnoses


def primary_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    return diagnoses.primary_diagnosis(Hospital.of(spark, root).normalized_diagnoses)


def diagnosis_chapter_flags(spark: SparkSession, root: str) -> DataFrame:
    """Chapter flags from the Silver diagnoses table (flags and primary code), written once per session."""
    return Hospital.of(spark, root).diagnosis_features.select("hadm_id", *CHAPTER_COLUMNS)


def comorbidity_flags(spark: SparkSession, root: str) -> DataFrame:
    """Heart failure, diabetes, chronic lung disease, kidney failure and cancer per admission, by both ICD versions."""
    return diagnoses.comorbidity_flags(Hospital.of(spark, root).normalized_diagnoses)


def diagnosis_profile(spark: SparkSession, root: str) -> DataFrame:
    return diagnoses.diagnosis_profile(Hospital.of(spark, root).tables.diagnoses_icd)


def diagnoses_per_version(spark: SparkSession, root: str) -> DataFrame:
    return diagnoses.diagnoses_per_version(Hospital.of(spark, root).tables.diagnoses_icd)


def approx_diagnosis_profile(spark: SparkSession, root: str) -> DataFrame:
    return diagnoses.approx_diagnosis_profile(Hospital.of(spark, root).tables.diagnoses_icd)


# ICU-unit data set -------------------------------------------------------------

def harmonized_icu_vitals(spark: SparkSession, root: str) -> DataFrame:
    t = Hospital.of(spark, root).tables
    return icu.harmonized_vitals(t.icu_patient, t.vital_periodic)


def icu_stay_vitals(spark: SparkSession, root: str) -> DataFrame:
    """The Silver unit-stay table, written partitioned by hospital once per session."""
    return Hospital.of(spark, root).icu_stay_vitals


def hospital_distribution(spark: SparkSession, root: str) -> DataFrame:
    return icu.hospital_distribution(Hospital.of(spark, root).tables.icu_patient)


def coerce_numeric(spark: SparkSession, root: str) -> DataFrame:
    return Hospital.of(spark, root).icu_age
