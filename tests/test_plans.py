"""Physical-plan properties: filters reach the Parquet scan, columns are pruned, no pairwise joins."""

from __future__ import annotations

from carecurve.jobs.context import Hospital
from carecurve.operators import labs, quality


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lab_scan_pushes_filters_and_prunes_columns(spark, sf001):
    ctx = Hospital.of(spark, sf001)
    plan = _plan(labs.lab_results(ctx.tables.labevents, ctx.index))
    scan = [line for line in plan.splitlines() if "labevents" in line and "ReadSchema" in line][0]
    assert "PushedFilters: [In(itemid, [450813," in scan
    assert scan.split("ReadSchema: ")[1].startswith(
        "struct<hadm_id:bigint,itemid:bigint,charttime:timestamp_ntz,valuenum:double>")


def test_leakage_audit_reads_two_chart_columns(spark, sf001):
    ctx = Hospital.of(spark, sf001)
    plan = _plan(quality.leakage_counts(ctx.tables.chartevents, ctx.index, "chartevents"))
    scan = [line for line in plan.splitlines() if "chartevents" in line and "ReadSchema" in line][0]
    assert scan.split("ReadSchema: ")[1].startswith("struct<hadm_id:bigint,charttime:timestamp_ntz>")


def test_vital_scan_pushes_item_filter(spark, sf001):
    plan = _plan(Hospital.of(spark, sf001).first_day_vital_rows)
    assert "In(itemid, [310045,310050,310179,310210,310277,313761,313762])" in plan


def test_reading_one_split_prunes_partitions(spark, sf001):
    from carecurve.sources.tables import read_split

    ctx = Hospital.of(spark, sf001)
    plan = _plan(read_split(spark, ctx.gold_path, "test"))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "PartitionFilters: [isnotnull(split" in scan and "(split#" in scan and "= test)" in scan


def test_partitioned_write_splits_only_a_busy_value(spark, tmp_path):
    import glob

    from pyspark.sql import functions as F

    from carecurve.sources.tables import write_table

    df = spark.range(0, 400_000, 1, 16).select(
        F.when(F.col("id") % 10 > 0, "busy").otherwise(F.concat(F.lit("quiet"), F.col("id") % 7)).alias("part"), "id",
        F.sha2(F.col("id").cast("string"), 256).alias("filler"))
    path = str(tmp_path / "table")
    # A partition counts as large from this size on; at scale it is tens of megabytes.
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "2m")
    try:
        write_table(df, path, partition_by="part")
    finally:
        spark.conf.set(key, before)
    assert len(glob.glob(f"{path}/part=busy/*.parquet")) > 2
    for value in range(7):
        assert 1 <= len(glob.glob(f"{path}/part=quiet{value}/*.parquet")) <= 2
    assert spark.read.parquet(path).count() == 400_000


def test_risks_are_read_off_each_row_without_a_shuffle(spark, sf001):
    """Only the tasks' baselines, a few rows, are exchanged; admissions are not."""
    from carecurve.jobs import models

    for job in (models.horizon_risk, models.hazard_curve, models.rmst, models.discharge_scenarios):
        plan = _plan(job(spark, sf001))
        shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
        assert all("hadm_id" not in line for line in shuffles), job.__name__
        assert "SortMergeJoin" not in plan and "Window" not in plan
