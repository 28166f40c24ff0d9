"""Cohort and label jobs: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecurve.jobs.context import Hospital
from carecurve.operators import cohort, history, labels
from carecurve.session import output_path
from carecurve.sources.tables import write_table


def readmission_rate_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Share of adult discharges readmitted within 30 days, per admission year."""
    ctx = Hospital.of(spark, root)
    joined = ctx.index.select("hadm_id", "admityear").join(ctx.readmission, "hadm_id")
    counts = joined.groupBy("admityear").agg(
        F.count(F.lit(1)).alias("admissions"),
        F.count_if(F.col("readmission_event_30d") == 1).alias("readmissions"),
    )
    return counts.withColumn("readmission_share", F.col("readmissions") / F.col("admissions"))


def silver_admissions(spark: SparkSession, root: str) -> DataFrame:
    """Write the Silver admissions table partitioned by admission year and return it.

    Its cohort summary and counts per year are written beside it as the tables
    ``silver_cohort_summary`` and ``silver_admissions_per_year``. Writes
    overwrite, so a rerun after a stop leaves the same tables.
    """
    ctx = Hospital.of(spark, root)
    path = output_path(spark, root, "silver_admissions")
    write_table(ctx.silver, path, partition_by="admityear")
    stored = spark.read.parquet(path)
    table = stored.select(*[F.col(c).cast("int").alias(c) if c == "admityear" else F.col(c)
                            for c in cohort.SILVER_COLUMNS])
    write_table(cohort.cohort_summary(table), output_path(spark, root, "silver_cohort_summary"))
    write_table(cohort.count_by(table, "admityear"), output_path(spark, root, "silver_admissions_per_year"))
    return table


def admission_index(spark: SparkSession, root: str) -> DataFrame:
    return Hospital.of(spark, root).index


def cohort_summary(spark: SparkSession, root: str) -> DataFrame:
    return cohort.cohort_summary(Hospital.of(spark, root).silver)


def admissions_per_year(spark: SparkSession, root: str) -> DataFrame:
    return cohort.count_by(Hospital.of(spark, root).silver, "admityear")


def latest_years(spark: SparkSession, root: str) -> DataFrame:
    return cohort.latest_periods(cohort.count_by(Hospital.of(spark, root).silver, "admityear"))


def cohort_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Rows surviving each step from raw admissions to the cohort and through the vital filters."""
    from carecurve.operators import vitals

    ctx = Hospital.of(spark, root)
    adm = ctx.tables.admissions
    pat = ctx.tables.patients.select("subject_id")
    distinct = cohort.distinct_admissions(adm)
    adm_counts = adm.agg(F.count(F.lit(1)).alias("raw_admissions"),
                         F.count_distinct("hadm_id").alias("distinct_admissions"))
    joined = distinct.join(pat, "subject_id", "inner").agg(F.count(F.lit(1)).alias("joined"))
    cohort_n = ctx.index.agg(F.count(F.lit(1)).alias("cohort"))
    chart = ctx.tables.chartevents
    chart_n = chart.agg(F.count(F.lit(1)).alias("chart_rows"))
    vital_rows = vitals.distinct_vital_rows(chart)
    vital_n = vital_rows.agg(F.count(F.lit(1)).alias("vital_item_rows"))
    window = vitals.first_day_readings(vital_rows, ctx.index)
    window_n = window.agg(F.count(F.lit(1)).alias("first_day_rows"),
                          F.count_if(F.col("plausible")).alias("plausible_rows"))
    stages = [(adm_counts, ["raw_admissions", "distinct_admissions"]), (joined, ["joined"]),
              (cohort_n, ["cohort"]), (chart_n, ["chart_rows"]), (vital_n, ["vital_item_rows"]),
              (window_n, ["first_day_rows", "plausible_rows"])]
    parts = []
    for df, names in stages:
        stacked = ", ".join(f"'{n}', {n}" for n in names)
        parts.append(df.selectExpr(f"stack({len(names)}, {stacked}) as (stage, rows)"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("stage", F.col("rows").cast("bigint"))


def admission_history(spark: SparkSession, root: str) -> DataFrame:
    """Each admission's earlier hospital use by the same patient, as known at admission."""
    ctx = Hospital.of(spark, root)
    return history.admission_history(ctx.index, ctx.tables.admissions)


def daily_census(spark: SparkSession, root: str) -> DataFrame:
    """Inpatients, admissions, discharges and deaths per calendar day and admitting location."""
    return history.daily_census(Hospital.of(spark, root).tables.admissions)


def next_admission(spark: SparkSession, root: str) -> DataFrame:
    return Hospital.of(spark, root).next_admission


def readmission_label(spark: SparkSession, root: str) -> DataFrame:
    return Hospital.of(spark, root).readmission


def mortality_label(spark: SparkSession, root: str) -> DataFrame:
    return Hospital.of(spark, root).mortality


def in_hospital_mortality_label(spark: SparkSession, root: str) -> DataFrame:
    return labels.in_hospital_mortality_label(Hospital.of(spark, root).silver)


def stay_readmit_flag(spark: SparkSession, root: str) -> DataFrame:
    ctx = Hospital.of(spark, root)
    return labels.stay_readmit_flag(ctx.index, ctx.readmission)


def admission_splits(spark: SparkSession, root: str) -> DataFrame:
    return Hospital.of(spark, root).splits


def split_label_counts(spark: SparkSession, root: str) -> DataFrame:
    ctx = Hospital.of(spark, root)
    return labels.split_label_counts(ctx.splits, ctx.readmission, ctx.mortality)


def labelled_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct admission left-joined to its readmission label, unlabelled rows removed."""
    ctx = Hospital.of(spark, root)
    all_stays = ctx.tables.admissions.select("hadm_id").distinct()
    joined = all_stays.join(ctx.readmission, "hadm_id", "left")
    return labels.labelled_rows(joined, "readmission_time_days", "readmission_event_30d")
