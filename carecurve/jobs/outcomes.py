"""What happens after discharge: outcomes per diagnosis group, incidence of readmission, and whom to call."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecurve.functions.clinical import days_between
from carecurve.jobs.context import Hospital
from carecurve.jobs.models import fitted_hazards
from carecurve.operators.code_groups import default_mapping, with_groups
from carecurve.plans.incidence import cumulative_incidence
from carecurve.plans.joins import lookup_join
from carecurve.plans.survival import breslow_increments, hazard_after
from carecurve.session import output_path
from carecurve.sources.tables import write_table

#: The tables tell what was known at this instant.
EXTRACT_TIME = "2125-01-01 00:00:00"
FOLLOW_UP_DAYS = 30
#: Stands for a missing discharge location where rows are grouped.
NO_LOCATION = "\u0000"


def outcomes_by_diagnosis_group(spark: SparkSession, root: str, mapping: DataFrame | None = None) -> DataFrame:
    """Readmission and death rates of the stays with a diagnosis in each group.

    ``mapping`` holds code ranges (icd_version, first, last, group), by default
    the chapters of both versions. A stay counts once in each of its groups,
    and in group NULL if it has none. Written besides: ``grouped_diagnoses``,
    every diagnosis row with its groups, and ``ungrouped_codes`` with their
    row counts.
    """
    ctx = Hospital.of(spark, root)
    grouped = with_groups(ctx.normalized_diagnoses, default_mapping(spark) if mapping is None else mapping)
    path = output_path(spark, root, "grouped_diagnoses")
    write_table(grouped.select("subject_id", "hadm_id", "seq_num", "icd_version", "icd_code", "group"), path)
    grouped = spark.read.parquet(path)
    write_table(grouped.where("group IS NULL").groupBy("icd_version", "icd_code").agg(F.count("*").alias("rows")),
                output_path(spark, root, "ungrouped_codes"))

    of_stay = grouped.where("group IS NOT NULL").select("hadm_id", "group").distinct()
    stays = (ctx.index.select("hadm_id").join(of_stay, "hadm_id", "left")
             .join(ctx.readmission, "hadm_id").join(ctx.mortality, "hadm_id"))
    return stays.groupBy("group").agg(
        F.count("*").alias("admissions"), F.avg("readmission_event_30d").alias("readmission_rate"),
        F.avg(F.when(F.col("death_at_or_before_discharge") == 0, F.col("mortality_event_12m"))).alias("mortality_rate"))


def readmission_incidence(spark: SparkSession, root: str, as_of: str = EXTRACT_TIME) -> DataFrame:
    """Chance of readmission, and of death without it, by each day after discharge, per discharge location.

    Patients who die can't return, so death ends a stay's time at risk as an
    event of its own. Stays are followed for 30 days, or up to ``as_of``.
    """
    ctx = Hospital.of(spark, root)
    followed = days_between(F.lit(as_of).cast("timestamp_ntz"), F.col("dischtime"))
    stays = ctx.index.select("hadm_id", "discharge_location", followed.alias("followed")).where("followed > 0")
    stays = (stays.join(ctx.readmission, "hadm_id").join(ctx.mortality, "hadm_id").where("death_at_or_before_discharge = 0"))
    # Of equal times the first in this order counts.
    ends = [F.struct(F.col("readmission_time_days").alias("time"), F.lit(0).alias("order"), F.lit("readmitted").alias("cause")),
            F.struct(F.col("mortality_time_days").alias("time"), F.lit(1).alias("order"), F.lit("died").alias("cause")),
            F.struct(F.least("followed", F.lit(float(FOLLOW_UP_DAYS))).alias("time"), F.lit(2).alias("order"),
                     F.lit(None).cast("string").alias("cause"))]
    end = F.least(F.when(F.col("readmission_event_30d") == 1, ends[0]), F.when(F.col("mortality_event_12m") == 1, ends[1]), ends[2])
    rows = stays.select("hadm_id", F.coalesce("discharge_location", F.lit(NO_LOCATION)).alias("location"), end.alias("end"))
    days = [float(day) for day in range(1, FOLLOW_UP_DAYS + 1)]
    found = cumulative_incidence(rows.select("location", "end.time", "end.cause"), ["location"], days, ["readmitted", "died"])
    return found.select(F.when(F.col("location") != NO_LOCATION, F.col("location")).alias("discharge_location"),
                        F.col("t").cast("int").alias("t"), "at_risk", "readmitted", "died", "event_free")


def follow_up_list(spark: SparkSession, root: str, as_of: str = EXTRACT_TIME) -> DataFrame:
    """Patients discharged within 30 days before ``as_of`` who are neither back nor dead, and their remaining risk.

    The risk is the chance of a readmission by day 30 for someone who has
    stayed at home so far, from the fitted Cox model; NULL without a fit.
    """
    ctx = Hospital.of(spark, root)
    now = F.lit(as_of).cast("timestamp_ntz")
    # A patient who is in hospital has a stay without a discharge time, which counts as the last one.
    last = F.max(F.struct(F.col("dischtime").isNull().alias("here"), "dischtime", "hadm_id"))
    latest = ctx.tables.admissions.groupBy("subject_id").agg(last.alias("last")).select("subject_id", "last.hadm_id")
    since = days_between(now, F.col("dischtime"))
    recent = ctx.gold.where((F.col("dischtime") <= now) & (F.col("dischtime") > now - F.expr(f"INTERVAL {FOLLOW_UP_DAYS} DAYS")))
    recent = (recent.where((F.col("hospital_expire_flag") != 1) & (F.col("dod").isNull() | (F.col("dod").cast("timestamp_ntz") > now)))
              .select("subject_id", "hadm_id", "discharge_location", since.alias("days_since_discharge"))
              .join(latest, ["subject_id", "hadm_id"], "left_semi").checkpoint())
    found = fitted_hazards(ctx)
    rows = None if found is None else found[0].where("task = 'readmission'")
    if rows is None or rows.isEmpty():
        return recent.withColumn("remaining_risk", F.lit(None).cast("double"))
    increments = breslow_increments(rows.where("split = 'train'"), [])
    later = hazard_after(increments, recent.select(F.col("days_since_discharge").alias("t")).distinct())
    timed = lookup_join(recent, later.withColumnRenamed("t", "days_since_discharge").checkpoint(), ["days_since_discharge"],
                        salt_from=["hadm_id"])
    return timed.join(rows.select("hadm_id", "partial_hazard"), "hadm_id", "left").select(
        "subject_id", "hadm_id", "discharge_location", "days_since_discharge",
        (1 - F.exp(-F.col("later") * F.col("partial_hazard"))).alias("remaining_risk"))
