"""First-day bedside vital signs of cohort admissions.

Readings are chart rows of the vital items (exact repeated rows counted once)
of cohort stays, charted in ``[admittime, admittime + 24 h)`` and not after
discharge, with a numeric value. Temperatures in °F are converted to °C, and
each vital keeps only readings inside its inclusive plausible range.

Plan shape: the item filter is pushed into the Parquet scan, repeated rows are
removed with a map-side partial de-duplication, the cohort join is an equi-join
on ``hadm_id`` with the time window as a residual predicate (adaptive execution
broadcasts the cohort side only when its measured size allows), and the
per-admission statistics are one partial + final aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecurve.functions.clinical import (
    PLAUSIBLE_RANGES, VITAL_ITEMS, VITAL_ORDER, celsius, in_plausible_range, is_number, vital_name,
)

CHART_COLUMNS = ("subject_id", "hadm_id", "stay_id", "caregiver_id", "charttime", "storetime",
                 "itemid", "value", "valuenum", "valueuom", "warning")


def distinct_vital_rows(chart: DataFrame, items: dict | None = None) -> DataFrame:
    """Chart rows of the vital items, exact repeated rows counted once."""
    items = items or VITAL_ITEMS
    rows = chart.where(F.col("itemid").isin(*items.keys()))
    return rows.select(*CHART_COLUMNS).dropDuplicates()


def first_day_readings(vital_rows: DataFrame, index: DataFrame, hours: int = 24,
                       ranges: dict | None = None) -> DataFrame:
    """Numeric first-day readings of cohort stays with ``vital``, ``value_si`` and ``plausible``."""
    stays = index.select("hadm_id", "admittime", "dischtime")
    joined = vital_rows.join(stays, "hadm_id", "inner")
    in_window = ((F.col("charttime") >= F.col("admittime"))
                 & (F.col("charttime") < F.col("admittime") + F.expr(f"INTERVAL {int(hours)} HOURS"))
                 & (F.col("charttime") <= F.col("dischtime"))
                 & is_number(F.col("valuenum")))
    readings = joined.where(in_window).withColumns({
        "vital": vital_name(F.col("itemid")),
        "value_si": celsius(F.col("itemid"), F.col("valuenum")),
    })
    return readings.withColumn("plausible", in_plausible_range(F.col("vital"), F.col("value_si"), ranges))


def vital_statistics(readings: DataFrame, key: str = "hadm_id", vitals=VITAL_ORDER) -> DataFrame:
    """Mean, min, max and count per vital for each ``key`` with at least one reading."""
    aggs = []
    for v in vitals:
        value = F.when(F.col("vital") == v, F.col("value_si"))
        aggs += [F.avg(value).alias(f"{v}_mean"), F.min(value).alias(f"{v}_min"),
                 F.max(value).alias(f"{v}_max"), F.count(value).alias(f"{v}_count")]
    return readings.groupBy(key).agg(*aggs)


def plausible_first_day(chart: DataFrame, index: DataFrame) -> DataFrame:
    """Plausible first-day readings, exact repeated rows counted once.

    Repeated rows are looked for last, among the few rows that are left, and by
    the chart's columns alone: carrying others along would make Spark sort.
    """
    rows = chart.where(F.col("itemid").isin(*VITAL_ITEMS.keys())).select(*CHART_COLUMNS)
    kept = first_day_readings(rows, index).where("plausible").select(*CHART_COLUMNS).dropDuplicates()
    return kept.withColumns({"vital": vital_name(F.col("itemid")), "value_si": celsius(F.col("itemid"), F.col("valuenum"))})


def vital_features(chart: DataFrame, index: DataFrame) -> DataFrame:
    """First-24-hour vital statistics per cohort admission."""
    return vital_statistics(plausible_first_day(chart, index))


def first_day_vital_rows(chart: DataFrame, index: DataFrame, d_items: DataFrame) -> DataFrame:
    """Kept first-day readings in long form, named from the item dictionary.

    The dictionary has a fixed size, so it is broadcast.
    """
    readings = plausible_first_day(chart, index)
    names = F.broadcast(d_items.select("itemid", "label"))
    return readings.join(names, "itemid", "left").select(
        "hadm_id", "stay_id", "itemid", "label", "vital", "charttime", "value_si")


def vital_outlier_counts(chart: DataFrame, index: DataFrame, ranges: dict | None = None) -> DataFrame:
    """Per vital: first-day readings, kept, below and above the plausible range."""
    ranges = ranges or PLAUSIBLE_RANGES
    readings = first_day_readings(distinct_vital_rows(chart), index, ranges=ranges)
    lo = hi = None
    for name, (a, b) in ranges.items():
        lo = F.when(F.col("vital") == name, F.lit(a)) if lo is None else lo.when(F.col("vital") == name, F.lit(a))
        hi = F.when(F.col("vital") == name, F.lit(b)) if hi is None else hi.when(F.col("vital") == name, F.lit(b))
    return readings.groupBy("vital").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("plausible")).alias("kept"),
        F.count_if(F.col("value_si") < lo).alias("below"),
        F.count_if(F.col("value_si") > hi).alias("above"),
    )


MAIN_VITALS = ("sbp", "spo2", "hr", "temp")


def plausible_readings(chart: DataFrame, vitals=VITAL_ORDER) -> DataFrame:
    """Distinct numeric, plausible vital readings of any time, with ``vital`` and ``value_si``."""
    rows = distinct_vital_rows(chart).where(is_number(F.col("valuenum")))
    named = rows.withColumns({"vital": vital_name(F.col("itemid")),
                              "value_si": celsius(F.col("itemid"), F.col("valuenum"))})
    return named.where(F.col("vital").isin(*vitals) & in_plausible_range(F.col("vital"), F.col("value_si")))


def latest_by_vital(readings: DataFrame) -> DataFrame:
    """Latest reading per (hadm_id, vital): greatest charttime, then storetime (NULL lowest), then value.

    ``max`` over a struct is an ordinary partial aggregate, so a busy
    admission is combined map-side instead of being gathered in one task.
    """
    order = F.struct(F.col("charttime"), F.col("storetime").isNotNull().alias("has_store"),
                     F.col("storetime"), F.col("value_si"))
    agg = readings.groupBy("hadm_id", "vital").agg(F.max(order).alias("_m"))
    return agg.select("hadm_id", "vital", F.col("_m.charttime").alias("charttime"), F.col("_m.value_si").alias("value"))


def current_stays(admissions: DataFrame) -> DataFrame:
    """Admissions (repeats once) still in hospital: NULL discharge time."""
    return admissions.where(F.col("dischtime").isNull()).dropDuplicates(["hadm_id"])


def latest_vitals(chart: DataFrame, admissions: DataFrame, vitals=MAIN_VITALS) -> DataFrame:
    """Latest plausible value of each main vital for every admission still in hospital."""
    stays = current_stays(admissions).select("hadm_id")
    readings = plausible_readings(chart, vitals).join(stays, "hadm_id", "left_semi")
    return latest_by_vital(readings)
