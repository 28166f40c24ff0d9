"""Admission cohort: Silver admissions, the admission index and cohort reports.

The cohort is every finished adult stay that spans at least one midnight:
exact repeated admission rows count once, ``age = anchor_age + admityear -
anchor_year`` must be at least 18 and ``duration_days`` (calendar days between
admission and discharge dates) at least 1. Stays without a patient row or a
discharge time drop out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SILVER_COLUMNS = (
    "subject_id", "hadm_id", "admittime", "dischtime", "deathtime",
    "event_flag_mortality", "gender", "anchor_age", "anchor_year",
    "admityear", "duration_days", "age",
)

INDEX_COLUMNS = (
    "subject_id", "hadm_id", "admittime", "dischtime", "deathtime", "index_time",
    "admityear", "duration_days", "age", "gender", "anchor_age", "anchor_year",
    "dod", "admission_type", "admission_location", "discharge_location",
    "insurance", "marital_status", "race", "hospital_expire_flag",
)


def distinct_admissions(admissions: DataFrame) -> DataFrame:
    """Admissions with exact repeated rows counted once.

    Rows that share a ``hadm_id`` are copies, so de-duplicating on the key
    alone is exact and shuffles one narrow column instead of the whole row.
    """
    return admissions.dropDuplicates(["hadm_id"])


def with_stay_columns(df: DataFrame) -> DataFrame:
    """Add ``admityear``, calendar-day ``duration_days`` and ``age`` at admission."""
    admityear = F.year("admittime")
    return df.withColumns({
        "admityear": admityear,
        "duration_days": F.datediff(F.to_date("dischtime"), F.to_date("admittime")),
        "age": F.col("anchor_age") + admityear - F.col("anchor_year"),
    })


def adult_stays(df: DataFrame, min_age: int = 18, min_days: int = 1) -> DataFrame:
    """Keep adults whose stay spans a midnight; NULL age or duration drops."""
    return df.where((F.col("age") >= min_age) & (F.col("duration_days") >= min_days))


def cohort_rows(admissions: DataFrame, patients: DataFrame, how: str = "inner",
                min_age: int = 18, min_days: int = 1) -> DataFrame:
    """Distinct admissions joined to patients, with stay columns, filtered to the cohort."""
    pat = patients.select("subject_id", "gender", "anchor_age", "anchor_year", "dod")
    joined = distinct_admissions(admissions).join(pat, "subject_id", how)
    return adult_stays(with_stay_columns(joined), min_age, min_days)


def silver_admissions(admissions: DataFrame, patients: DataFrame,
                      min_age: int = 18, min_days: int = 1) -> DataFrame:
    """Typed Silver admissions: cohort stays with demographics, one row per hadm_id."""
    rows = cohort_rows(admissions, patients, "inner", min_age, min_days)
    return rows.withColumnRenamed("hospital_expire_flag", "event_flag_mortality").select(*SILVER_COLUMNS)


def admission_index(admissions: DataFrame, patients: DataFrame,
                    min_age: int = 18, min_days: int = 1) -> DataFrame:
    """One row per cohort admission with its prediction instant ``index_time = dischtime``.

    A left join keeps the admission as the driving side; the age filter then
    removes stays without a patient row, so the rows equal the Silver table.
    """
    rows = cohort_rows(admissions, patients, "left", min_age, min_days)
    return rows.withColumn("index_time", F.col("dischtime")).select(*INDEX_COLUMNS)


def cohort_summary(silver: DataFrame) -> DataFrame:
    """Mortality rate in percent (0 when empty) and stay-length range and mean."""
    return silver.agg(
        F.count(F.lit(1)).alias("admissions"),
        F.coalesce(F.avg("event_flag_mortality") * F.lit(100.0), F.lit(0.0)).alias("mortality_rate_pct"),
        F.min("duration_days").alias("min_duration_days"),
        F.max("duration_days").alias("max_duration_days"),
        F.avg("duration_days").cast("double").alias("mean_duration_days"),
    )


def count_by(df: DataFrame, key: str, name: str = "admissions") -> DataFrame:
    """Row count per value of ``key``."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def latest_periods(counts: DataFrame, key: str = "admityear", n: int = 5) -> DataFrame:
    """The ``n`` latest values of ``key`` with their counts, latest first, ranked 1..n.

    The choice is by the key itself, not by the count. ``limit`` after the
    sort runs as a top-k, so only ``n`` rows reach the ranking window.
    """
    top = counts.orderBy(F.col(key).desc()).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.col(key).desc())).cast("int"))


def cast_bronze_admissions(admissions: DataFrame, patients: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cast all-string Bronze admissions and patients to typed columns without failing.

    A cell that is not a valid literal of its type becomes NULL ('1.5' or
    'NaN' as an integer, '2110-13-45 25:00:00' as a timestamp); text columns
    are kept as stored, white space included.
    """
    def as_long(c):
        return F.col(c).try_cast("bigint").alias(c)

    def as_int(c):
        return F.col(c).try_cast("int").alias(c)

    def as_ts(c):
        return F.col(c).try_cast("timestamp_ntz").alias(c)

    adm_types = {"subject_id": as_long, "hadm_id": as_long, "hospital_expire_flag": as_int,
                 "admittime": as_ts, "dischtime": as_ts, "deathtime": as_ts, "edregtime": as_ts, "edouttime": as_ts}
    pat_types = {"subject_id": as_long, "anchor_age": as_int, "anchor_year": as_int,
                 "dod": lambda c: F.col(c).try_cast("date").alias(c)}
    adm = admissions.select(*[adm_types.get(c, F.col)(c) for c in admissions.columns])
    pat = patients.select(*[pat_types.get(c, F.col)(c) for c in patients.columns])
    return adm, pat
