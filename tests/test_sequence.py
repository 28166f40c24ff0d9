"""Range-sliced running sums, next-row lookup and rank selection against plain windows."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from carecurve.plans.sequence import next_in_order, rank_select, running_sums


def _hot_group_rows(n=400, seed=11):
    """Made-up rows: group 'hot' holds most of them, a few small groups hold the rest."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        g = "hot" if i % 10 < 8 else f"g{i % 5}"
        rows.append((g, i, float(rnd.randint(0, 50)), rnd.randint(0, 3)))
    return rows


def test_next_in_order_matches_window_lead_with_hot_group(spark):
    df = spark.createDataFrame(_hot_group_rows(), "g string, id long, t double, v int")
    got = {r.id: r.nxt for r in next_in_order(df, ["g"], ["t", "id"], {"id": "nxt"}, n_slices=7).collect()}
    w = Window.partitionBy("g").orderBy("t", "id")
    expect = {r.id: r.nxt for r in df.select("id", F.lead("id").over(w).alias("nxt")).collect()}
    assert got == expect


def test_running_sums_match_window_with_hot_group(spark):
    base = spark.createDataFrame(_hot_group_rows(), "g string, id long, t double, v int")
    per = base.groupBy("g", "t").agg(F.sum("v").alias("v"))
    got = {(r.g, r.t): (r.up, r.down) for r in running_sums(
        running_sums(per, ["g"], ["t"], {"v": "up"}, n_slices=6), ["g"], ["t"], {"v": "down"},
        descending=True, n_slices=5).collect()}
    w_up = Window.partitionBy("g").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    w_down = Window.partitionBy("g").orderBy(F.col("t").desc()).rowsBetween(Window.unboundedPreceding, 0)
    expect = {(r.g, r.t): (r.up, r.down) for r in per.select(
        "g", "t", F.sum("v").over(w_up).alias("up"), F.sum("v").over(w_down).alias("down")).collect()}
    assert got == expect


def test_rank_select_picks_kth_smallest(spark):
    values = [3.0, 1.0, 2.0, 2.0, 5.0, 4.0, 2.0]
    counts = (spark.createDataFrame([("a", v) for v in values], "g string, x double")
              .groupBy("g", "x").agg(F.count(F.lit(1)).alias("c")))
    ranks = spark.createDataFrame([("a", k) for k in range(1, 8)], "g string, rank long")
    got = {r["rank"]: r.x for r in rank_select(counts, ["g"], "x", "c", ranks, n_slices=3).collect()}
    assert [got[k] for k in range(1, 8)] == sorted(values)
