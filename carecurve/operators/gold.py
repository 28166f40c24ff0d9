"""The Gold admission table: one row per cohort admission with features and labels.

Every input is keyed by ``hadm_id``: the feature tables are aggregates already
hash-partitioned on it, so the chain of left joins shuffles the admission
index once and reuses that partitioning for every later join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from carecurve.functions.clinical import CHAPTER_COLUMNS, LAB_ITEMS, VITAL_ORDER

VITAL_STAT_COLUMNS = tuple(f"{v}_{s}" for v in VITAL_ORDER for s in ("mean", "min", "max", "count"))
LAB_STAT_COLUMNS = tuple(f"{t}_{s}" for t in LAB_ITEMS for s in ("mean", "min", "max", "latest", "count"))
LABEL_COLUMNS = ("readmission_time_days", "readmission_event_30d", "mortality_time_days",
                 "mortality_time_months", "mortality_event_12m", "death_at_or_before_discharge")
DIAGNOSIS_COLUMNS = (*CHAPTER_COLUMNS, "primary_icd_code", "primary_icd_version", "primary_diagnosis_group")

#: The model features, in order: encoded gender, age and stay length, vital
#: statistics, lab statistics, then ICD-10 chapter flags (94 columns).
FEATURE_COLUMNS = ("gender_code", "age", "duration_days", *VITAL_STAT_COLUMNS, *LAB_STAT_COLUMNS, *CHAPTER_COLUMNS)

#: Numeric columns that identify, date or describe an admission, or tell its outcome.
NOT_FEATURES = ("subject_id", "hadm_id", "admityear", "anchor_age", "anchor_year", "hospital_expire_flag",
                "primary_icd_version", "primary_diagnosis_group", "death_at_or_before_discharge")

CATEGORY_COLUMNS = ("admission_type", "insurance", "marital_status", "race", "discharge_location")


def build_gold(index: DataFrame, readmission: DataFrame, mortality: DataFrame, vitals: DataFrame,
               labs: DataFrame, diagnoses: DataFrame, splits: DataFrame,
               source_dataset: str = "mimic_iv") -> DataFrame:
    """Left-join labels, features and the split onto the admission index."""
    gold = (index
            .join(vitals.select("hadm_id", *VITAL_STAT_COLUMNS), "hadm_id", "left")
            .join(labs.select("hadm_id", *LAB_STAT_COLUMNS), "hadm_id", "left")
            .join(diagnoses.select("hadm_id", *DIAGNOSIS_COLUMNS), "hadm_id", "left")
            .join(readmission, "hadm_id", "left")
            .join(mortality, "hadm_id", "left")
            .join(splits.select("hadm_id", "split"), "hadm_id", "left"))
    cols = [c for c in index.columns] + [*VITAL_STAT_COLUMNS, *LAB_STAT_COLUMNS, *DIAGNOSIS_COLUMNS,
                                         *LABEL_COLUMNS]
    return gold.select(*cols, F.lit(source_dataset).alias("source_dataset"), "split")


def features_of(table: DataFrame) -> tuple[str, ...]:
    """The model features among a Gold table's columns: gender, age and stay length, then every other numeric one in order.

    A new numeric column becomes a feature by itself; identifiers, labels and outcomes never do.
    """
    numeric = [f.name for f in table.schema.fields
               if isinstance(f.dataType, NumericType) and f.name not in NOT_FEATURES
               and not f.name.startswith(("readmission_", "mortality_"))]
    first = [c for c in FEATURE_COLUMNS[:3] if c in numeric]
    return (*first, *[c for c in numeric if c not in first])


def with_note_embeddings(gold: DataFrame, embeddings: DataFrame) -> DataFrame:
    """Every row with its admission's note embedding; zeros where it has no note, or none with a known word."""
    numbers = [c for c in embeddings.columns if c != "hadm_id"]
    return gold.join(embeddings, "hadm_id", "left").fillna(0.0, subset=numbers)
