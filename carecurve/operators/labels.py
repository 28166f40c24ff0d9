"""Censored outcome labels derived from the admission index.

* Readmission: the patient's next cohort stay (ordered by admission time, then
  ``hadm_id``) within 30 days of discharge.
* Mortality: the recorded date of death within 365 days of discharge. ``dod``
  is a date, so a death dated on or before the discharge day gives a
  non-positive gap; such stays are labelled survivors and flagged.
* Stay-length variants: an in-hospital death label whose time is the stay
  length in months (a month being 365/12 days), and a 30-day readmission
  flag restricted to stays of at most 30 calendar days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecurve.functions.clinical import days_between
from carecurve.plans.sequence import next_in_order

DAYS_PER_MONTH = 30.4375
STAY_DAYS_PER_MONTH = 365.0 / 12.0


def next_admission(index: DataFrame) -> DataFrame:
    """Next cohort admission of the same patient and the gap in days from this discharge.

    The gap is negative when the next stay starts before this discharge;
    both columns are NULL for the patient's last stay.
    """
    base = index.select("subject_id", "hadm_id", "admittime", "dischtime")
    nxt = next_in_order(base, ["subject_id"], ["admittime", "hadm_id"], {"admittime": "next_admittime"})
    return nxt.select(
        "hadm_id", "subject_id", "next_admittime",
        days_between(F.col("next_admittime"), F.col("dischtime")).alias("days_to_next_admission"),
    )


def readmission_label(next_adm: DataFrame, horizon_days: float = 30.0,
                      min_time: float | None = None) -> DataFrame:
    """(time, event) for readmission within ``horizon_days``; censored at the horizon.

    ``event = 1`` iff ``0 < gap <= horizon``; the time is the gap for events and
    the horizon otherwise. ``min_time`` optionally clips event times from below.
    """
    gap = F.col("days_to_next_admission")
    event = (gap > 0) & (gap <= horizon_days)
    time = F.when(event, gap).otherwise(F.lit(float(horizon_days)))
    if min_time is not None:
        time = F.greatest(time, F.lit(float(min_time)))
    return next_adm.select(
        "hadm_id",
        time.alias("readmission_time_days"),
        F.when(event, 1).otherwise(0).cast("int").alias("readmission_event_30d"),
    )


def mortality_label(index: DataFrame, horizon_days: float = 365.0) -> DataFrame:
    """(time, event) for death within ``horizon_days`` of discharge, in days and months."""
    d = days_between(F.col("dod").cast("timestamp_ntz"), F.col("dischtime"))
    event = d.isNotNull() & (d > 0) & (d <= horizon_days)
    days = F.when(event, d).otherwise(F.lit(float(horizon_days)))
    return index.select(
        "hadm_id",
        days.alias("mortality_time_days"),
        (days / F.lit(DAYS_PER_MONTH)).alias("mortality_time_months"),
        F.when(event, 1).otherwise(0).cast("int").alias("mortality_event_12m"),
        F.when(F.col("dod").isNotNull() & (d <= 0), 1).otherwise(0).cast("int")
        .alias("death_at_or_before_discharge"),
    )


def in_hospital_mortality_label(silver: DataFrame, months: float = 12.0) -> DataFrame:
    """Stay length in months capped at ``months``; event = in-hospital death within a year."""
    dur = F.col("duration_days")
    return silver.select(
        "hadm_id",
        F.least(dur / F.lit(STAY_DAYS_PER_MONTH), F.lit(float(months))).alias("time_months"),
        F.when((dur <= 365) & (F.col("event_flag_mortality") == 1), 1).otherwise(0).cast("int")
        .alias("event_observed"),
    )


def stay_readmit_flag(index: DataFrame, readmission: DataFrame, max_days: int = 30) -> DataFrame:
    """Readmission event on a stay no longer than ``max_days`` calendar days."""
    joined = index.select("hadm_id", "duration_days").join(readmission, "hadm_id", "inner")
    flag = (F.col("duration_days") <= max_days) & (F.col("readmission_event_30d") == 1)
    return joined.select("hadm_id", F.when(flag, 1).otherwise(0).cast("int").alias("readmit_30d"))


def admission_splits(index: DataFrame, train_last_year: int = 2118, val_last_year: int = 2120) -> DataFrame:
    """Temporal split by admission year: train, val, then test."""
    year = F.col("admityear")
    split = (F.when(year <= train_last_year, "train")
             .when(year <= val_last_year, "val")
             .otherwise("test"))
    return index.select("hadm_id", "admityear", split.alias("split"))


def split_label_counts(splits: DataFrame, readmission: DataFrame, mortality: DataFrame) -> DataFrame:
    """Rows, readmissions, 12-month deaths and early deaths per split, with rates."""
    joined = splits.join(readmission, "hadm_id").join(mortality, "hadm_id")
    counts = joined.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("readmission_event_30d") == 1).alias("readmissions"),
        F.count_if(F.col("mortality_event_12m") == 1).alias("deaths_12m"),
        F.count_if(F.col("death_at_or_before_discharge") == 1).alias("early_deaths"),
    )
    return counts.withColumns({
        "readmission_rate": F.col("readmissions") / F.col("rows"),
        "mortality_rate": F.col("deaths_12m") / F.col("rows"),
    })


def labelled_rows(df: DataFrame, time_col: str, event_col: str) -> DataFrame:
    """Rows whose survival time and event are both present, renamed to (time, event)."""
    return (df.where(F.col(time_col).isNotNull() & F.col(event_col).isNotNull())
            .select("hadm_id", F.col(time_col).alias("time"), F.col(event_col).alias("event")))
