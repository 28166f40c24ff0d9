"""A patient's earlier hospital use, and the hospital's occupancy day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carecurve.functions.clinical import days_between
from carecurve.operators.cohort import distinct_admissions
from carecurve.plans.sequence import running_sums


def admission_history(index: DataFrame, admissions: DataFrame, days: int = 365) -> DataFrame:
    """Stays, emergency stays and bed days of the ``days`` before each admission, and the days since the last discharge.

    Only what is known at admission counts: stays of the same patient that
    ended by then. Discharges and the two ends of every look-back window are
    put in one order per patient, and a window's sums are the running sums at
    its end less those at its start. No stay is paired with another, so one
    patient may have any number of them.
    """
    ended = distinct_admissions(admissions).where("subject_id IS NOT NULL AND admittime <= dischtime").select(
        "subject_id", "hadm_id", F.col("dischtime").alias("at"), F.lit(0).alias("side"), F.lit(1).alias("stay"),
        F.col("edregtime").isNotNull().cast("int").alias("emergency"),
        F.datediff(F.to_date("dischtime"), F.to_date("admittime")).alias("bed_days"))
    # Both ends are included: the start comes before discharges at its instant, the end after them.
    start = F.col("admittime") - F.expr(f"INTERVAL '{int(days)}' DAY")
    ends = F.array(F.struct(start.alias("at"), F.lit(-1).alias("side")),
                   F.struct(F.col("admittime").alias("at"), F.lit(1).alias("side")))
    windows = index.select("subject_id", "hadm_id", F.inline(ends)).withColumns(
        {c: F.lit(0) for c in ("stay", "emergency", "bed_days")})
    sums = {"stay": "stays", "emergency": "emergencies", "bed_days": "beds"}
    ordered = running_sums(ended.unionByName(windows), ["subject_id"], ["at", "side", "hadm_id"], sums)

    def within(name: str) -> F.Column:
        return F.sum(F.col("side") * F.col(name)).cast("bigint")

    found = ordered.where("side <> 0").groupBy("subject_id", "hadm_id").agg(
        within("stays").alias("prior_stays"), within("emergencies").alias("prior_emergency_stays"),
        within("beds").alias("prior_bed_days"), F.max(F.when(F.col("side") == 1, F.col("stays"))).alias("stays"),
        F.max("at").alias("admitted"))
    # The latest of n earlier discharges is the patient's n-th.
    last = ordered.where("side = 0").select("subject_id", "stays", F.col("at").alias("discharged"))
    return found.join(last, ["subject_id", "stays"], "left").select(
        "hadm_id", "prior_stays", "prior_emergency_stays", "prior_bed_days",
        days_between(F.col("admitted"), F.col("discharged")).alias("days_since_discharge"))


def daily_census(admissions: DataFrame, last_day: str = "2124-12-31") -> DataFrame:
    """Admissions, discharges, deaths and inpatients at the day's end, per calendar day and admitting location.

    Every location has a row for every day from the first admission of all to
    ``last_day``. A stay that ends at midnight belongs to the day that begins.
    """
    stays = distinct_admissions(admissions).where("dischtime IS NULL OR dischtime >= admittime")
    first_day = stays.agg(F.to_date(F.min("admittime"))).first()[0]
    events = F.array(
        F.struct(F.to_date("admittime").alias("day"), F.lit(1).alias("admitted"), F.lit(0).alias("discharged"), F.lit(0).alias("died")),
        F.struct(F.to_date("dischtime").alias("day"), F.lit(0).alias("admitted"), F.lit(1).alias("discharged"),
                 F.coalesce((F.col("hospital_expire_flag") == 1).cast("int"), F.lit(0)).alias("died")))
    end = F.lit(last_day).cast("date")
    happened = stays.select("admission_location", F.inline(events)).where(F.col("day") <= end)
    calendar = stays.select("admission_location").distinct().select(
        "admission_location", F.explode(F.sequence(F.lit(first_day).cast("date"), F.greatest(end, F.lit(first_day).cast("date")))).alias("day"))
    quiet = calendar.where(F.col("day") <= end).withColumns({c: F.lit(0) for c in ("admitted", "discharged", "died")})
    counts = happened.unionByName(quiet).groupBy("admission_location", "day").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("admitted", "discharged", "died")])
    # One row per day and location is left, so a location's window is bounded by the calendar.
    so_far = Window.partitionBy("admission_location").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return counts.select("day", "admission_location", "admitted", "discharged", "died",
                         F.sum(F.col("admitted") - F.col("discharged")).over(so_far).alias("in_hospital"))
