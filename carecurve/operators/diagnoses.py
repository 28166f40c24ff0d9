"""Billed diagnosis codes: normalisation, primary diagnosis, chapter flags, profiles.

Codes are trimmed, upper-cased and stripped of dots but stay strings, so
leading zeros of ICD-9 codes survive. ICD-10 codes map to one of 21 chapters
by their first three characters; ICD-9 codes have no chapter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecurve.functions.clinical import CHAPTER_COLUMNS, ICD10_CHAPTERS, icd10_chapter, normalize_icd

#: First and last three-character code of each comorbidity, per ICD version.
COMORBIDITY_CODES = {
    "heart_failure": {10: ("I50", "I50"), 9: ("428", "428")},
    "diabetes": {10: ("E10", "E14"), 9: ("250", "250")},
    "chronic_lung": {10: ("J40", "J47"), 9: ("490", "496")},
    "kidney_failure": {10: ("N17", "N19"), 9: ("584", "586")},
    "cancer": {10: ("C00", "C97"), 9: ("140", "208")},
}

KEY = ("hadm_id", "seq_num", "icd_code", "icd_version")


def normalized_diagnoses(dx: DataFrame) -> DataFrame:
    """One row per distinct (hadm_id, seq_num, normalised code, version) with its chapter."""
    norm = dx.select("subject_id", "hadm_id", "seq_num", normalize_icd(F.col("icd_code")).alias("icd_code"),
                     "icd_version")
    distinct = norm.groupBy(*KEY).agg(F.min("subject_id").alias("subject_id"))
    return distinct.select("subject_id", *KEY,
                           icd10_chapter(F.col("icd_code"), F.col("icd_version")).alias("chapter"))


def primary_diagnosis(norm: DataFrame) -> DataFrame:
    """Smallest code at ``seq_num = 1`` per admission, with its version and chapter."""
    primary = F.min(F.when(F.col("seq_num") == 1, F.struct("icd_code", "icd_version", "chapter")))
    agg = norm.groupBy("hadm_id").agg(primary.alias("_p"))
    return agg.select("hadm_id", F.col("_p.icd_code").alias("primary_icd_code"),
                      F.col("_p.icd_version").alias("primary_icd_version"),
                      F.col("_p.chapter").alias("primary_diagnosis_group"))


def chapter_flags(norm: DataFrame) -> DataFrame:
    """One 0/1 column per ICD-10 chapter for every admission with diagnosis rows."""
    aggs = [F.max(F.when(F.col("chapter") == n, 1).otherwise(0)).cast("int").alias(name)
            for (n, _, _), name in zip(ICD10_CHAPTERS, CHAPTER_COLUMNS)]
    return norm.groupBy("hadm_id").agg(*aggs)


def comorbidity_flags(norm: DataFrame, codes: dict[str, dict[int, tuple[str, str]]] = COMORBIDITY_CODES) -> DataFrame:
    """One 0/1 column per named code range for every admission with diagnosis rows, and how many are 1.

    A code counts only by the range of its own version.
    """
    block = F.substring("icd_code", 1, 3)

    def falls_in(ranges: dict[int, tuple[str, str]]) -> F.Column:
        inside = F.lit(False)
        for version, (first, last) in ranges.items():
            inside = inside | ((F.col("icd_version") == version) & block.between(first, last))
        return F.max(F.when(inside, 1).otherwise(0)).cast("int")

    flags = norm.groupBy("hadm_id").agg(*[falls_in(ranges).alias(name) for name, ranges in codes.items()])
    return flags.withColumn("comorbidities", sum((F.col(name) for name in codes), F.lit(0)))


def diagnosis_features(norm: DataFrame) -> DataFrame:
    """Chapter flags and the primary diagnosis per admission (the Silver diagnoses table)."""
    aggs = [F.max(F.when(F.col("chapter") == n, 1).otherwise(0)).cast("int").alias(name)
            for (n, _, _), name in zip(ICD10_CHAPTERS, CHAPTER_COLUMNS)]
    primary = F.min(F.when(F.col("seq_num") == 1, F.struct("icd_code", "icd_version", "chapter")))
    agg = norm.groupBy("hadm_id").agg(*aggs, primary.alias("_p"))
    return agg.select("hadm_id", *CHAPTER_COLUMNS,
                      F.col("_p.icd_code").alias("primary_icd_code"),
                      F.col("_p.icd_version").alias("primary_icd_version"),
                      F.col("_p.chapter").alias("primary_diagnosis_group"))


def diagnosis_profile(dx: DataFrame) -> DataFrame:
    """Rows, admissions, distinct (code, version) pairs and the share with a primary code.

    Per-admission partial counts are aggregated first, so the exact distinct
    counts need one shuffle on ``hadm_id`` and one on the code pair.
    """
    per_adm = dx.groupBy("hadm_id").agg(F.count(F.lit(1)).alias("n"),
                                        F.max(F.when(F.col("seq_num") == 1, 1).otherwise(0)).alias("p"))
    adm_part = per_adm.agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("admissions"),
                           F.sum("p").alias("with_primary"), F.lit(None).cast("bigint").alias("codes"))
    codes = (dx.select(normalize_icd(F.col("icd_code")).alias("c"), "icd_version").distinct()
             .agg(F.count(F.lit(1)).alias("codes")))
    code_part = codes.select(F.lit(None).cast("bigint").alias("rows"), F.lit(None).cast("bigint").alias("admissions"),
                             F.lit(None).cast("bigint").alias("with_primary"), "codes")
    both = adm_part.unionByName(code_part).agg(
        F.max("rows").alias("rows"), F.max("admissions").alias("admissions"),
        F.max("codes").alias("codes"), F.max("with_primary").alias("with_primary"))
    return both.select(F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                       F.coalesce("admissions", F.lit(0)).cast("bigint").alias("admissions"),
                       F.coalesce("codes", F.lit(0)).cast("bigint").alias("codes"),
                       F.coalesce("with_primary", F.lit(0)).cast("bigint").alias("with_primary"),
                       (F.col("with_primary") / F.col("admissions")).alias("primary_share"))


def diagnoses_per_version(dx: DataFrame) -> DataFrame:
    """Rows and distinct admissions per ICD version."""
    per = dx.groupBy("icd_version", "hadm_id").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy("icd_version").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("admissions"))


def approx_diagnosis_profile(dx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct counts of admissions, patients and codes per version."""
    return dx.groupBy("icd_version").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("hadm_id", rsd).alias("admissions"),
        F.approx_count_distinct("subject_id", rsd).alias("patients"),
        F.approx_count_distinct(normalize_icd(F.col("icd_code")), rsd).alias("codes"),
    )
