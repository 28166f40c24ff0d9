"""Structured Streaming jobs over arriving chart-event files.

* ``start_chart_ingest`` lands chart rows in an append-only Parquet table. The
  file source and file sink record progress in the checkpoint folder, so a
  restarted query resumes after the last committed micro-batch: no row is
  lost or written twice.
* ``start_hourly_windows`` keeps, per ICU stay, vital and clock hour, the count
  and sum of plausible readings (exact repeated rows once) and emits the
  windows a micro-batch changed.
* ``start_latest_vitals`` keeps, per admission still in hospital and main
  vital, the latest plausible reading.

Rows may arrive long after their chart time, so by default no watermark is
set and every reading counts however late it comes; state then grows with
the number of windows and distinct rows, and the RocksDB state store keeps
it on local disk with checkpointed changelogs. When a source guarantees
bounded lateness, pass ``watermark`` (e.g. "96 hours") to bound the state.

Updates go through ``foreachBatch`` into an append-only Parquet table tagged
with the batch id, which is idempotent under replay (a replayed batch rewrites
its own partition). ``*_result`` reads the final value of every key from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carecurve.functions.clinical import VITAL_ITEMS, VITAL_ORDER, celsius, in_plausible_range, is_number, vital_name
from carecurve.operators.vitals import CHART_COLUMNS, MAIN_VITALS
from carecurve.sources.bronze import CHART_SCHEMA

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BATCH_BYTES = 256 << 20


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (spills to disk) unless a provider is already chosen."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def chart_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Chart rows read as a stream of Parquet files, in arrival order.

    Every micro-batch commits the state of all partitions, so one takes files up
    to ``BATCH_BYTES``, however small they are, unless their number is given.
    """
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(CHART_SCHEMA).option(*limit).parquet(source_dir)


def _readings(rows: DataFrame, vitals=VITAL_ORDER) -> DataFrame:
    vital_rows = rows.where(F.col("itemid").isin(*VITAL_ITEMS.keys()) & is_number(F.col("valuenum")))
    named = vital_rows.withColumns({"vital": vital_name(F.col("itemid")),
                                    "value_si": celsius(F.col("itemid"), F.col("valuenum"))})
    return named.where(F.col("vital").isin(*vitals) & in_plausible_range(F.col("vital"), F.col("value_si")))


def _upsert_log(path: str):
    """foreachBatch writer: each micro-batch's updated rows under its own batch partition."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))
    return write


def start_chart_ingest(spark: SparkSession, source_dir: str, checkpoint: str, landed_path: str,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append arriving chart rows to a Parquet table with exactly-once progress tracking."""
    stream = chart_stream(spark, source_dir, max_files_per_trigger)
    return (stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .option("path", landed_path).outputMode("append").start())


def landed_summary(spark: SparkSession, landed_path: str) -> DataFrame:
    """Rows and chart-time range per item of the landed table."""
    landed = spark.read.schema(CHART_SCHEMA).parquet(landed_path)
    return landed.groupBy("itemid").agg(F.count(F.lit(1)).alias("rows"),
                                        F.min("charttime").alias("first_charttime"),
                                        F.max("charttime").alias("last_charttime"))


def start_hourly_windows(spark: SparkSession, source_dir: str, checkpoint: str, updates_path: str,
                         watermark: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Count and mean of plausible readings per stay, vital and clock hour, updated per micro-batch."""
    use_rocksdb_state(spark)
    rows = chart_stream(spark, source_dir, max_files_per_trigger).select(*CHART_COLUMNS)
    if watermark:
        rows = rows.withWatermark("charttime", watermark)
    # Only plausible vital readings are kept in state to find repeated rows.
    readings = _readings(rows).dropDuplicates(list(CHART_COLUMNS))
    agg = readings.groupBy("stay_id", "vital", F.window("charttime", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum("value_si").alias("value_sum"),
        F.min("hadm_id").alias("hadm_id"))
    out = agg.select("stay_id", "vital", F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                     "hadm_id", "readings", "value_sum")
    return (out.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(_upsert_log(updates_path)).start())


HOURLY_LOG_SCHEMA = ("stay_id bigint, vital string, window_start timestamp_ntz, hadm_id bigint, readings bigint, "
                     "value_sum double, batch_id bigint")
LATEST_LOG_SCHEMA = ("hadm_id bigint, vital string, charttime timestamp_ntz, has_store boolean, "
                     "storetime timestamp_ntz, value double, batch_id bigint")


def _read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The update log, or an empty table when no micro-batch emitted a row."""
    from carecurve.sources.bronze import path_exists

    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def hourly_windows_result(spark: SparkSession, updates_path: str) -> DataFrame:
    """Final value of every window: its row from the latest micro-batch that updated it."""
    log = _read_log(spark, updates_path, HOURLY_LOG_SCHEMA)
    latest = log.groupBy("stay_id", "vital", "window_start").agg(
        F.max_by(F.struct("hadm_id", "readings", "value_sum"), "batch_id").alias("v"))
    return latest.select("stay_id", "vital", "window_start", F.col("v.hadm_id").alias("hadm_id"),
                         F.col("v.readings").cast("bigint").alias("readings"),
                         (F.col("v.value_sum") / F.col("v.readings")).alias("mean_value"))


def hourly_windows_batch(chart: DataFrame) -> DataFrame:
    """The same hourly summary over the table read as a batch."""
    readings = _readings(chart.select(*CHART_COLUMNS).dropDuplicates())
    agg = readings.groupBy("stay_id", "vital", F.date_trunc("hour", F.col("charttime")).alias("window_start")).agg(
        F.min("hadm_id").alias("hadm_id"), F.count(F.lit(1)).alias("readings"), F.avg("value_si").alias("mean_value"))
    return agg.select("stay_id", "vital", F.col("window_start").cast("timestamp_ntz").alias("window_start"),
                      "hadm_id", "readings", "mean_value")


def start_latest_vitals(spark: SparkSession, source_dir: str, current_stays: DataFrame, checkpoint: str,
                        updates_path: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Latest plausible main-vital reading per admission still in hospital.

    ``current_stays`` (hadm_id) is a static table joined to the stream; the
    state is one row per admission and vital.
    """
    use_rocksdb_state(spark)
    rows = chart_stream(spark, source_dir, max_files_per_trigger)
    readings = _readings(rows, MAIN_VITALS).join(current_stays.select("hadm_id"), "hadm_id", "left_semi")
    order = F.struct(F.col("charttime"), F.col("storetime").isNotNull().alias("has_store"), F.col("storetime"),
                     F.col("value_si"))
    agg = readings.groupBy("hadm_id", "vital").agg(F.max(order).alias("m"))
    out = agg.select("hadm_id", "vital", F.col("m.charttime").alias("charttime"),
                     F.col("m.has_store").alias("has_store"), F.col("m.storetime").alias("storetime"),
                     F.col("m.value_si").alias("value"))
    return (out.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(_upsert_log(updates_path)).start())


def latest_vitals_result(spark: SparkSession, updates_path: str) -> DataFrame:
    """Final latest reading per admission and vital (the maximum over all emitted updates)."""
    log = _read_log(spark, updates_path, LATEST_LOG_SCHEMA)
    order = F.struct("charttime", "has_store", "storetime", "value")
    best = log.groupBy("hadm_id", "vital").agg(F.max(order).alias("m"))
    return best.select("hadm_id", "vital", F.col("m.charttime").alias("charttime"), F.col("m.value").alias("value"))

