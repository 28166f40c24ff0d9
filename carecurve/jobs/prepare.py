"""Gold, feature preparation and source-combination jobs: each takes (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecurve.functions.clinical import CHAPTER_COLUMNS, icu_gender_code
from carecurve.jobs.context import Hospital
from carecurve.operators import prepare
from carecurve.operators.gold import FEATURE_COLUMNS, VITAL_STAT_COLUMNS, features_of
from carecurve.session import output_path
from carecurve.sources.tables import read_split


def gold_admissions(spark: SparkSession, root: str) -> DataFrame:
    """The Gold table: cohort admissions with labels, features, split and source."""
    return Hospital.of(spark, root).gold


def encode_gender(spark: SparkSession, root: str) -> DataFrame:
    return Hospital.of(spark, root).model_frame.select("hadm_id", "gender", "gender_code")


def feature_columns(spark: SparkSession, root: str) -> DataFrame:
    """The model features, chosen from the schema of the stored Gold table."""
    return prepare.feature_list(spark, features_of(Hospital.of(spark, root).model_frame))


def train_medians(spark: SparkSession, root: str) -> DataFrame:
    return Hospital.of(spark, root).medians


def impute_features(spark: SparkSession, root: str) -> DataFrame:
    ctx = Hospital.of(spark, root)
    return prepare.long_features(ctx.imputed, keep=("hadm_id", "split")).select("hadm_id", "feature", "split", "value")


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    ctx = Hospital.of(spark, root)
    scaled = prepare.scale(ctx.imputed, ctx.scaler)
    return prepare.long_features(scaled, keep=("hadm_id", "split")).select(
        "hadm_id", "feature", "split", F.col("value").alias("z"))


def encode_categories(spark: SparkSession, root: str) -> DataFrame:
    ctx = Hospital.of(spark, root)
    return prepare.encode_categories(ctx.gold, prepare.category_levels(ctx.gold.where("split = 'train'")))


def task_design_matrix(spark: SparkSession, root: str) -> DataFrame:
    return Hospital.of(spark, root).design


def sample_capped(spark: SparkSession, root: str) -> DataFrame:
    return prepare.sample_capped(Hospital.of(spark, root).gold.where("split = 'train'"))


def export_splits(spark: SparkSession, root: str) -> DataFrame:
    """Copy each split of the partitioned Gold table to its own dataset and count the rows written.

    Each split is read by filtering the partitioned table, so only its folder
    is scanned. A split without rows still gets an empty dataset.
    """
    ctx = Hospital.of(spark, root)
    columns = [c for c in ctx.gold.columns if c != "split"]
    counts = []
    for split in ("train", "val", "test"):
        path = output_path(spark, root, f"gold_{split}")
        part = read_split(spark, ctx.gold_path, split).select(*columns)
        part.write.mode("overwrite").option("compression", "snappy").parquet(path)
        counts.append((split, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "split string, rows bigint")


# ICU-unit stays against the hospital model --------------------------------------

def _icu_rows(ctx: Hospital) -> DataFrame:
    stays = ctx.tables.icu_patient.select("patientunitstayid", "hospitalid", "gender", "hospitaldischargestatus")
    return (stays.join(ctx.icu_age.select("patientunitstayid", "age_num"), "patientunitstayid", "left")
            .join(ctx.icu_stay_vitals.drop("hospitalid"), "patientunitstayid", "left"))


def combine_sources(spark: SparkSession, root: str) -> DataFrame:
    """Hospital Gold rows and ICU-unit stays stacked on their shared columns."""
    return combined_sources(Hospital.of(spark, root)).drop("hospitalid")


def combined_sources(ctx: Hospital) -> DataFrame:
    """``combine_sources`` with the hospital of each ICU-unit stay."""
    means = ["sbp_mean", "spo2_mean", "hr_mean", "temp_mean", "rr_mean"]
    hospital = ctx.model_frame.select(
        F.lit("mimic_iv").alias("source_dataset"), F.col("hadm_id").cast("string").alias("record_id"), "split",
        F.col("age").cast("double").alias("age"), "gender_code", *means,
        F.col("hospital_expire_flag").cast("int").alias("in_hospital_death"),
        F.lit(None).cast("bigint").alias("hospitalid"))
    unit = _icu_rows(ctx).select(
        F.lit("eicu").alias("source_dataset"), F.col("patientunitstayid").cast("string").alias("record_id"),
        F.lit("test_external").alias("split"), F.col("age_num").alias("age"),
        icu_gender_code(F.col("gender")).alias("gender_code"), *means,
        F.when(F.col("hospitaldischargestatus") == "Expired", 1)
        .when(F.col("hospitaldischargestatus") == "Alive", 0).cast("int").alias("in_hospital_death"),
        F.col("hospitalid").cast("bigint").alias("hospitalid"))
    return hospital.unionByName(unit)


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Columns present on one side only between Gold and the unit-stay table, and missing features."""
    ctx = Hospital.of(spark, root)
    left = list(ctx.gold.columns)
    right = list(ctx.tables.icu_patient.columns) + [c for c in ctx.icu_stay_vitals.columns
                                                     if c not in ctx.tables.icu_patient.columns]
    report = drift_report(left, right, FEATURE_COLUMNS)
    return spark.createDataFrame(report, "column string, in_left boolean, in_right boolean, required boolean, "
                                         "missing_required boolean")


def drift_report(left, right, required, aliases=None):
    """Rows (column, in_left, in_right, required, missing_required) over the union of names.

    ``aliases`` counts a derived name present where its source column is
    (by default ``gender_code`` where ``gender`` is).
    """
    aliases = aliases if aliases is not None else {"gender_code": "gender"}
    lset, rset, req = set(left), set(right), set(required)

    def present(name, side):
        return name in side or (name in aliases and aliases[name] in side)

    names = list(dict.fromkeys([*left, *right, *required]))
    rows = []
    for n in names:
        in_r = present(n, rset)
        rows.append((n, present(n, lset), in_r, n in req, n in req and not in_r))
    return rows


def schema_check_passes(report_df: DataFrame) -> bool:
    """The drift check fails iff any required feature is missing on the right."""
    return report_df.where("missing_required").limit(1).count() == 0


def align_columns(spark: SparkSession, root: str) -> DataFrame:
    """Give every unit stay each hospital model feature, filling absent ones from train state."""
    ctx = Hospital.of(spark, root)
    rows = _icu_rows(ctx)
    present = {"age": F.col("age_num"), "gender_code": icu_gender_code(F.col("gender"))}
    for c in VITAL_STAT_COLUMNS:
        present[c] = F.col(c)
    exprs = []
    for f in FEATURE_COLUMNS:
        if f in present:
            exprs.append(present[f].cast("double").alias(f))
        elif f in CHAPTER_COLUMNS:
            exprs.append(F.lit(0.0).alias(f))
        else:
            exprs.append(F.lit(ctx.fills[f]).cast("double").alias(f))
    wide = rows.select("patientunitstayid", *exprs)
    return wide.unpivot(["patientunitstayid"], list(FEATURE_COLUMNS), "feature", "value")
