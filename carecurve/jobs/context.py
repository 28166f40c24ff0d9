"""Shared derived tables of one data folder.

Query jobs compose the same intermediate tables (cohort, labels, features,
Gold). ``Hospital.of(spark, root)`` returns one object per session and folder
whose properties build each table once, so the plans (and the checkpoints some
of them take) are shared by all jobs run in that session.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from carecurve.operators import cohort, diagnoses, gold, icu, labels, labs, prepare, vitals
from carecurve.session import ensure_checkpoint_dir, output_path
from carecurve.sources.tables import write_table
from carecurve.sources.tables import Tables

_CONTEXTS: dict[tuple[int, str], "Hospital"] = {}


class Hospital:
    """Derived tables over the hospital and ICU-unit tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        ensure_checkpoint_dir(spark)
        self.tables = Tables(spark, root)
        self._memo: dict = {}

    def memo(self, key: str, build):
        """Build a derived object (a fitted model, a cached table) once per context."""
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    @classmethod
    def of(cls, spark: SparkSession, root: str) -> "Hospital":
        key = (id(spark), root.rstrip("/"))
        ctx = _CONTEXTS.get(key)
        if ctx is None or ctx.spark is not spark:
            ctx = cls(spark, root)
            _CONTEXTS[key] = ctx
        return ctx

    @classmethod
    def refresh(cls, spark: SparkSession, root: str) -> "Hospital":
        """Forget what was derived from the tables under ``root``, so that new input is seen."""
        _CONTEXTS.pop((id(spark), root.rstrip("/")), None)
        return cls.of(spark, root)

    # Cohort and labels -----------------------------------------------------

    @cached_property
    def silver(self) -> DataFrame:
        return cohort.silver_admissions(self.tables.admissions, self.tables.patients)

    @cached_property
    def index(self) -> DataFrame:
        """The stored admission index: every label and feature table joins it.

        Spark knows a stored table's size, so it brings a small index to the
        chart and laboratory rows instead of shuffling these.
        """
        return self.stored(cohort.admission_index(self.tables.admissions, self.tables.patients), "silver_index")

    @cached_property
    def next_admission(self) -> DataFrame:
        return labels.next_admission(self.index)

    @cached_property
    def readmission(self) -> DataFrame:
        return labels.readmission_label(self.next_admission)

    @cached_property
    def mortality(self) -> DataFrame:
        return labels.mortality_label(self.index)

    @cached_property
    def splits(self) -> DataFrame:
        return labels.admission_splits(self.index)

    # Features ---------------------------------------------------------------
    # Silver feature tables are written once and every consumer (their own
    # queries, Gold, coverage reports) reads the stored table, so the largest
    # tables are scanned once for features and the lineage is cut there.

    def stored(self, df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
        """Write ``df`` as table ``name`` (overwriting) and return the stored table with ``df``'s schema."""
        path = output_path(self.spark, self.root, name)
        write_table(df, path, partition_by=partition_by)
        table = self.spark.read.parquet(path)
        return table.select(*[table[f.name].cast(f.dataType).alias(f.name) for f in df.schema.fields])

    @cached_property
    def vital_features(self) -> DataFrame:
        return self.stored(vitals.vital_features(self.tables.chartevents, self.index), "silver_vitals")

    @cached_property
    def lab_features(self) -> DataFrame:
        return self.stored(labs.lab_features(self.tables.labevents, self.index), "silver_labs")

    @cached_property
    def first_day_vital_rows(self) -> DataFrame:
        return vitals.first_day_vital_rows(self.tables.chartevents, self.index, self.tables.d_items)

    @cached_property
    def normalized_diagnoses(self) -> DataFrame:
        return diagnoses.normalized_diagnoses(self.tables.diagnoses_icd)

    @cached_property
    def diagnosis_features(self) -> DataFrame:
        return self.stored(diagnoses.diagnosis_features(self.normalized_diagnoses), "silver_diagnoses")

    # ICU-unit data set ------------------------------------------------------

    @cached_property
    def icu_stay_vitals(self) -> DataFrame:
        return self.stored(icu.stay_vital_features(self.tables.icu_patient, self.tables.vital_periodic),
                           "silver_icu_stays", partition_by="hospitalid")

    @cached_property
    def icu_age(self) -> DataFrame:
        return icu.coerce_age(self.tables.icu_patient)

    # Gold and model inputs ----------------------------------------------------

    @cached_property
    def gold_path(self) -> str:
        """Write the Gold table partitioned by split (once per session) and return its folder."""
        table = gold.build_gold(self.index, self.readmission, self.mortality, self.vital_features,
                                self.lab_features, self.diagnosis_features, self.splits)
        path = output_path(self.spark, self.root, "gold_admissions")
        write_table(table, path, partition_by="split")
        self._gold_schema = table.schema
        return path

    @cached_property
    def gold(self) -> DataFrame:
        """The stored Gold table with its columns in build order."""
        path = self.gold_path
        stored = self.spark.read.parquet(path)
        return stored.select(*[stored[f.name].cast(f.dataType).alias(f.name) for f in self._gold_schema.fields])

    @cached_property
    def model_frame(self) -> DataFrame:
        """Gold with the encoded gender column the models use."""
        return prepare.with_gender_code(self.gold)

    @cached_property
    def train_frame(self) -> DataFrame:
        return self.model_frame.where("split = 'train'")

    @cached_property
    def medians(self) -> DataFrame:
        return prepare.exact_medians(self.train_frame)

    @cached_property
    def fills(self) -> dict:
        return prepare.fill_values(self.medians)

    @cached_property
    def imputed(self) -> DataFrame:
        return prepare.impute(self.model_frame, self.fills)

    @cached_property
    def scaler(self) -> dict:
        return prepare.fit_scaler(self.imputed.where("split = 'train'"))

    @cached_property
    def design(self) -> DataFrame:
        """Per-task design matrix, checkpointed: every model and metric reads it."""
        return prepare.design_matrix(self.imputed).checkpoint(eager=True)
