"""Data-quality reports: item profiles, leakage audit, feature coverage, quantiles.

Each report is a DataFrame. Distinct counts are computed as two-level
aggregations (group by the pair first, then by the outer key), which lets
Spark combine rows map-side and keeps a hot item from landing on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecurve.functions.clinical import is_number


def chart_item_profile(chart: DataFrame, d_items: DataFrame) -> DataFrame:
    """Per chart item: rows, admissions, missing numeric values, value and time ranges."""
    num = F.when(is_number(F.col("valuenum")), F.col("valuenum"))
    per_adm = chart.groupBy("itemid", "hadm_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~is_number(F.col("valuenum"))).alias("nulls"),
        F.min(num).alias("lo"), F.max(num).alias("hi"),
        F.min("charttime").alias("first"), F.max("charttime").alias("last"))
    per_item = per_adm.groupBy("itemid").agg(
        F.sum("n").alias("rows"), F.count("hadm_id").alias("admissions"),
        F.sum("nulls").alias("null_valuenum"), F.min("lo").alias("min_valuenum"),
        F.max("hi").alias("max_valuenum"), F.min("first").alias("first_charttime"),
        F.max("last").alias("last_charttime"))
    names = F.broadcast(d_items.select("itemid", "label", "param_type"))
    return per_item.join(names, "itemid", "left").select(
        "itemid", "label", "param_type", "rows", "admissions", "null_valuenum", "min_valuenum",
        "max_valuenum", "first_charttime", "last_charttime")


def leakage_counts(events: DataFrame, index: DataFrame, source: str) -> DataFrame:
    """Rows of one event source joined to cohort stays, and how many fall outside the stay."""
    stays = index.select("hadm_id", "admittime", "index_time")
    joined = events.select("hadm_id", "charttime").where(F.col("hadm_id").isNotNull()).join(stays, "hadm_id")
    per_adm = joined.groupBy("hadm_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("charttime") > F.col("index_time")).alias("after"),
        F.count_if(F.col("charttime") < F.col("admittime")).alias("before"))
    return per_adm.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum("after"), F.lit(0)).alias("after_index"),
        F.coalesce(F.sum("before"), F.lit(0)).alias("before_admit"),
        F.count_if(F.col("after") > 0).alias("admissions_after"),
    ).select(F.lit(source).alias("source"), "*")


def leakage_audit(sources: dict[str, DataFrame], index: DataFrame) -> DataFrame:
    """Per source: joined rows, rows after the prediction instant, rows before admission."""
    parts = [leakage_counts(df, index, name) for name, df in sources.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feature_coverage(index: DataFrame, features: DataFrame, columns: Sequence[str],
                     vital_means: Sequence[str]) -> DataFrame:
    """Missing rate, min and max per feature over the cohort, plus any/all vital coverage rows."""
    rows = index.select("hadm_id").join(features, "hadm_id", "left")
    aggs = []
    for c in columns:
        aggs += [F.avg(F.col(c).isNull().cast("double")).alias(f"m__{c}"),
                 F.min(c).cast("double").alias(f"lo__{c}"), F.max(c).cast("double").alias(f"hi__{c}")]
    all_null = F.lit(True)
    any_null = F.lit(False)
    for c in vital_means:
        all_null = all_null & F.col(c).isNull()
        any_null = any_null | F.col(c).isNull()
    aggs += [F.avg(all_null.cast("double")).alias("m__any_vital"),
             F.avg(any_null.cast("double")).alias("m__all_vitals")]
    wide = rows.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("feature"), F.col(f"m__{c}").alias("missing_rate"),
                        F.col(f"lo__{c}").alias("min"), F.col(f"hi__{c}").alias("max")) for c in columns]
    for c in ("any_vital", "all_vitals"):
        entries.append(F.struct(F.lit(c).alias("feature"), F.col(f"m__{c}").alias("missing_rate"),
                                F.lit(None).cast("double").alias("min"), F.lit(None).cast("double").alias("max")))
    return wide.select(F.inline(F.array(*entries)))


def approx_quantiles(values: DataFrame, key: str, value: str, probs: Sequence[float],
                     names: Sequence[str], accuracy: int = 10000, count_name: str = "readings") -> DataFrame:
    """Exact count and approximate percentiles (Greenwald-Khanna sketch) per key."""
    q = F.percentile_approx(value, list(probs), accuracy)
    agg = values.groupBy(key).agg(F.count(F.lit(1)).alias(count_name), q.alias("_q"))
    return agg.select(key, count_name, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
