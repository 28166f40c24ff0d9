"""Reading the hospital tables and writing derived tables as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Tables of the hospital data set, the ICU-unit data set and the dictionary.
HOSPITAL_TABLES = (
    "admissions", "patients", "chartevents", "labevents", "diagnoses_icd",
    "discharge", "d_items",
)
ICU_TABLES = ("icu_patient", "vital_periodic")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the tables under one root folder: ``Tables(spark, root).admissions``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]


def write_table(df: DataFrame, path: str, partition_by: str | None = None,
                max_records_per_file: int = 5_000_000) -> None:
    """Overwrite a Snappy Parquet table, optionally partitioned by one column.

    For a partitioned write, Spark rebalances the rows by the partition column:
    a small value is written by one task as one file, and a large one (a busy
    year, hospital or the training split) is split by its measured size over
    several tasks. ``max_records_per_file`` bounds file size.
    """
    rows = df.hint("rebalance", partition_by) if partition_by else df
    writer = (rows.write.mode("overwrite").option("compression", "snappy")
              .option("maxRecordsPerFile", max_records_per_file))
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def read_split(spark: SparkSession, path: str, split: str | None = None, column: str = "split") -> DataFrame:
    """Read a table partitioned by ``column``, or only one of its splits.

    The root is read and filtered, so partition pruning scans only that
    split's folder and the partition column stays in the schema.
    """
    from pyspark.sql import functions as F

    df = spark.read.parquet(path)
    return df if split is None else df.where(F.col(column) == split)
