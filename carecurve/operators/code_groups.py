"""Diagnosis groups from a mapping table of code ranges, for both ICD versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecurve.functions.clinical import ICD10_CHAPTERS
from carecurve.plans.joins import lookup_join

#: Group, first and last code of the ICD-9 chapters, numbered like those of ICD-10.
ICD9_GROUPS = (
    (1, "001", "139"), (2, "140", "239"), (3, "280", "289"), (4, "240", "279"), (5, "290", "319"), (6, "320", "359"),
    (7, "360", "379"), (8, "380", "389"), (9, "390", "459"), (10, "460", "519"), (11, "520", "579"), (12, "680", "709"),
    (13, "710", "739"), (14, "580", "629"), (15, "630", "679"), (16, "760", "779"), (17, "740", "759"), (18, "780", "799"),
    (19, "800", "999"), (20, "E000", "E999"), (21, "V01", "V91"),
)


def default_mapping(spark: SparkSession) -> DataFrame:
    """Chapters 1 to 21 for both versions, as rows (icd_version, first, last, group)."""
    rows = [(version, first, last, group) for version, groups in ((10, ICD10_CHAPTERS), (9, ICD9_GROUPS))
            for group, first, last in groups]
    return spark.createDataFrame(rows, "icd_version int, first string, last string, group int")


def code_groups(codes: DataFrame, mapping: DataFrame) -> DataFrame:
    """Each code (icd_version, icd_code) once per group that it is in; ``group`` is NULL for one that is in none.

    A code is in a range if its leading characters, as many as ``first`` has,
    lie within ``first`` to ``last`` as text. Ranges may overlap.
    """
    distinct = codes.select("icd_version", "icd_code").distinct()
    # Ranges are first met by their version and first character, then compared.
    letters = mapping.withColumn("initial", F.explode(F.transform(
        F.sequence(F.ascii("first"), F.ascii("last")), lambda code: F.char(code))))
    prefix = F.substring(F.col("icd_code"), F.lit(1), F.length("first"))
    inside = (distinct.withColumn("initial", F.substring("icd_code", 1, 1)).join(letters, ["icd_version", "initial"])
              .where((prefix >= F.col("first")) & (prefix <= F.col("last")))
              .select("icd_version", "icd_code", "group").distinct())
    return distinct.join(inside, ["icd_version", "icd_code"], "left")


def with_groups(diagnoses: DataFrame, mapping: DataFrame) -> DataFrame:
    """Every diagnosis row once per group of its code; ``group`` is NULL for codes in none."""
    groups = code_groups(diagnoses, mapping).checkpoint()
    # A common code may have a large share of all rows, so rows aren't shuffled by code.
    return lookup_join(diagnoses, groups, ["icd_version", "icd_code"], salt_from=["hadm_id", "seq_num"])
