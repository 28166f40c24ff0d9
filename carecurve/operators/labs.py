"""Lab statistics over the whole stay, up to the prediction instant.

Results count when their admission is in the cohort, they were drawn between
admission and discharge (inclusive) and carry a numeric value; outpatient
draws (NULL ``hadm_id``) and text results never count. The latest value is the
one at the greatest chart time, the greater value on ties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecurve.functions.clinical import LAB_ITEMS


def lab_results(labevents: DataFrame, index: DataFrame, items: dict | None = None) -> DataFrame:
    """Numeric results of the chosen tests inside each cohort stay, with ``test`` names."""
    items = items or LAB_ITEMS
    name = None
    for test, item in items.items():
        name = F.when(F.col("itemid") == item, F.lit(test)) if name is None else name.when(
            F.col("itemid") == item, F.lit(test))
    rows = (labevents.where(F.col("itemid").isin(*items.values()) & F.col("hadm_id").isNotNull()
                            & F.col("valuenum").isNotNull())
            .select("hadm_id", "itemid", "charttime", "valuenum"))
    stays = index.select("hadm_id", "admittime", "dischtime")
    joined = rows.join(stays, "hadm_id", "inner").where(
        (F.col("charttime") >= F.col("admittime")) & (F.col("charttime") <= F.col("dischtime")))
    return joined.withColumn("test", name)


def lab_features(labevents: DataFrame, index: DataFrame, items: dict | None = None) -> DataFrame:
    """Mean, min, max, latest and count per test for each cohort admission with a result."""
    items = items or LAB_ITEMS
    results = lab_results(labevents, index, items)
    aggs = []
    for test in items:
        value = F.when(F.col("test") == test, F.col("valuenum"))
        latest = F.max(F.when(F.col("test") == test, F.struct("charttime", "valuenum")))
        aggs += [F.avg(value).alias(f"{test}_mean"), F.min(value).alias(f"{test}_min"),
                 F.max(value).alias(f"{test}_max"), latest["valuenum"].alias(f"{test}_latest"),
                 F.count(value).alias(f"{test}_count")]
    return results.groupBy("hadm_id").agg(*aggs)
