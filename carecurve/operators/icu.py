"""The independent ICU-unit data set: harmonised vitals, per-stay features, hospital profile.

Unit vitals are stored wide (one column per vital) with time as minutes from
unit admission. They are renamed to the shared vital names and unpivoted to a
long form so the same range rules and statistics apply as for hospital vitals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecurve.functions.clinical import ICU_VITAL_COLUMNS, VITAL_ORDER, in_plausible_range, plain_number
from carecurve.operators.vitals import vital_statistics


def unpivot_vitals(vitals: DataFrame) -> DataFrame:
    """One row per source row and non-NULL mapped vital: stay, offset, vital, value."""
    cols = [ICU_VITAL_COLUMNS[v] for v in VITAL_ORDER]
    narrow = vitals.select("patientunitstayid", "observationoffset",
                           *[F.col(c).cast("double").alias(v) for v, c in zip(VITAL_ORDER, cols)])
    long = narrow.unpivot(["patientunitstayid", "observationoffset"], list(VITAL_ORDER), "vital", "value")
    return long.where(F.col("value").isNotNull())


def harmonized_vitals(patient: DataFrame, vitals: DataFrame) -> DataFrame:
    """Unit vitals under the shared names with the hospital id; stays without a unit row drop."""
    stays = patient.select("patientunitstayid", "hospitalid")
    long = unpivot_vitals(vitals).join(stays, "patientunitstayid", "inner")
    return long.select(F.col("patientunitstayid").alias("stay_id_eicu"), "hospitalid",
                       "observationoffset", "vital", "value")


def stay_vital_features(patient: DataFrame, vitals: DataFrame, minutes: int = 1440) -> DataFrame:
    """First-24-hour plausible vital statistics per unit stay, keeping the hospital id."""
    long = unpivot_vitals(vitals.where((F.col("observationoffset") >= 0) & (F.col("observationoffset") < minutes)))
    kept = long.where(in_plausible_range(F.col("vital"), F.col("value"))).withColumnRenamed("value", "value_si")
    stats = vital_statistics(kept, key="patientunitstayid")
    stays = patient.select("patientunitstayid", "hospitalid")
    return stays.join(stats, "patientunitstayid", "inner")


def hospital_distribution(patient: DataFrame) -> DataFrame:
    """Unit stays, distinct patients and in-hospital mortality per hospital."""
    per_patient = patient.groupBy("hospitalid", "uniquepid").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("hospitaldischargestatus") == "Expired").alias("e"),
        F.count(F.col("hospitaldischargestatus")).alias("k"))
    agg = per_patient.groupBy("hospitalid").agg(
        F.sum("n").alias("stays"), F.count(F.lit(1)).alias("patients"),
        F.sum("e").alias("expired"), F.sum("k").alias("known_status"))
    return agg.withColumn("mortality_rate", F.try_divide(F.col("expired"), F.col("known_status")).cast("double"))


def coerce_age(patient: DataFrame) -> DataFrame:
    """Stored age text and its numeric value (NULL for '> 89', empty, NaN or other text)."""
    return patient.select("patientunitstayid", "age", plain_number(F.col("age")).alias("age_num"))
