"""Survival estimators as Spark jobs: Kaplan-Meier, Breslow baseline, grid curves.

All running quantities over time (risk-set sizes, cumulative hazards,
products of survival factors) are computed with the range-sliced running sums
of ``carecurve.plans.sequence``, so a split or task never lands on one task.
Products are summed as logarithms; a factor of exactly zero is counted
separately, which keeps S(t) = 0 exact once everyone at risk has had the event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecurve.plans.sequence import running_sums

Z95 = 1.959964


def kaplan_meier(df: DataFrame, by: Sequence[str], time: str = "time", event: str = "event",
                 n_slices: int | None = None) -> DataFrame:
    """Kaplan-Meier curve per group with a 95% exponential-Greenwood band.

    One row per group and distinct time ``t``: at_risk, events, censored,
    survival (S at t), survival_before (S just before t), ci_lower, ci_upper.
    """
    by = list(by)
    counts = df.groupBy(*by, F.col(time).cast("double").alias("t")).agg(
        F.count(F.lit(1)).alias("m"), F.sum(F.col(event).cast("long")).alias("events"))
    counts = counts.withColumn("censored", F.col("m") - F.col("events"))
    # At risk at t: rows with time >= t, a reverse running count.
    risk = running_sums(counts, by, ["t"], {"m": "at_risk"}, descending=True, n_slices=n_slices)
    d, n = F.col("events").cast("double"), F.col("at_risk").cast("double")
    terms = risk.withColumns({
        "_zero": F.when(d == n, 1).otherwise(0),
        "_log": F.when(d < n, F.log1p(-d / n)).otherwise(F.lit(0.0)),
        "_gw": F.when(d < n, d / (n * (n - d))).otherwise(F.lit(0.0)),
    })
    cum = running_sums(terms, by, ["t"], {"_zero": "_cz", "_log": "_cl", "_gw": "_cv"}, n_slices=n_slices)
    survival = F.when(F.col("_cz") > 0, F.lit(0.0)).otherwise(F.exp(F.col("_cl")))
    before = F.when(F.col("_cz") - F.col("_zero") > 0, F.lit(0.0)).otherwise(F.exp(F.col("_cl") - F.col("_log")))
    log_s = F.col("_cl")
    ok = (F.col("_cz") == 0) & (log_s < 0)
    se = F.sqrt(F.col("_cv")) / F.abs(log_s)
    big_l = F.log(-log_s)
    lower = F.when(ok, F.exp(-F.exp(big_l + F.lit(Z95) * se)))
    upper = F.when(ok, F.exp(-F.exp(big_l - F.lit(Z95) * se)))
    return cum.select(*by, "t", F.col("at_risk").cast("bigint").alias("at_risk"),
                      F.col("events").cast("bigint").alias("events"),
                      F.col("censored").cast("bigint").alias("censored"),
                      survival.alias("survival"), before.alias("survival_before"),
                      lower.alias("ci_lower"), upper.alias("ci_upper"))


def grid_bucket(t: F.Column, grid: Sequence[float]) -> F.Column:
    """Smallest grid point >= t (NULL past the last point)."""
    expr = None
    for g in grid:
        expr = F.when(t <= F.lit(g), F.lit(float(g))) if expr is None else expr.when(t <= F.lit(g), F.lit(float(g)))
    return expr


def grid_cumulative(values: DataFrame, by: Sequence[str], grid: Sequence[float],
                    columns: dict[str, str], groups: DataFrame | None = None) -> DataFrame:
    """Cumulative sums over grid points of per-interval values, one row per group and grid point.

    ``values`` has (by..., g, column...) for grid intervals with data; missing
    intervals contribute zero. Each group expands to the fixed grid with
    ``posexplode``, so the table has groups x grid points rows.
    """
    from pyspark.sql import Window

    by = list(by)
    points = F.array(*[F.lit(float(g)) for g in grid])
    groups = groups if groups is not None else values.select(*by).distinct()
    frame = groups.select(*by, F.posexplode(points).alias("gi", "g"))
    filled = frame.join(values, [*by, "g"], "left").fillna(0, subset=list(columns))
    w = Window.partitionBy(*by).orderBy("gi").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.select(*by, "g", *[F.sum(src).over(w).alias(out) for src, out in columns.items()])


def km_at_grid(km: DataFrame, by: Sequence[str], grid: Sequence[float]) -> DataFrame:
    """(by..., g, survival) Kaplan-Meier value at every grid point."""
    d, n = F.col("events").cast("double"), F.col("at_risk").cast("double")
    terms = km.select(*by, grid_bucket(F.col("t"), grid).alias("g"),
                      F.when(d == n, 1).otherwise(0).alias("z"),
                      F.when(d < n, F.log1p(-d / n)).otherwise(F.lit(0.0)).alias("l"))
    per = terms.where(F.col("g").isNotNull()).groupBy(*by, "g").agg(F.sum("z").alias("z"), F.sum("l").alias("l"))
    cum = grid_cumulative(per, by, grid, {"z": "cz", "l": "cl"}, groups=km.select(*by).distinct())
    return cum.select(*by, "g", F.when(F.col("cz") > 0, F.lit(0.0)).otherwise(F.exp("cl")).alias("survival"))


def breslow_baseline(train: DataFrame, by: Sequence[str], grid: Sequence[float], time: str = "time",
                     event: str = "event", hazard: str = "partial_hazard",
                     n_slices: int | None = None) -> DataFrame:
    """Breslow cumulative baseline hazard H0 at every grid point, per group.

    ``H0(t) = sum over event times s <= t of d_s / sum(hazard of rows with time >= s)``.
    """
    by = list(by)
    inc = breslow_increments(train, by, time, event, hazard, n_slices).select(
        *by, grid_bucket(F.col("t"), grid).alias("g"), "h")
    per_g = inc.where(F.col("g").isNotNull()).groupBy(*by, "g").agg(F.sum("h").alias("h"))
    cum = grid_cumulative(per_g, by, grid, {"h": "H0"}, groups=train.select(*by).distinct())
    return cum.withColumnRenamed("g", "t")


def breslow_increments(train: DataFrame, by: Sequence[str], time: str = "time", event: str = "event",
                       hazard: str = "partial_hazard", n_slices: int | None = None) -> DataFrame:
    """What each event time ``t`` adds to the baseline hazard: (by..., t, h)."""
    per_t = train.groupBy(*by, F.col(time).cast("double").alias("t")).agg(
        F.sum(F.col(hazard)).alias("w"), F.sum(F.col(event).cast("long")).alias("d"))
    risk = running_sums(per_t, by, ["t"], {"w": "risk_sum"}, descending=True, n_slices=n_slices)
    return risk.where(F.col("d") > 0).select(*by, "t", (F.col("d") / F.col("risk_sum")).alias("h"))


def hazard_after(increments: DataFrame, times: DataFrame) -> DataFrame:
    """How much the baseline hazard still rises after each distinct ``t`` of ``times``: (t, later)."""
    marks = (times.select(F.col("t").cast("double").alias("t"), F.lit(0.0).alias("h"), F.lit(True).alias("asked"))
             .unionByName(increments.select("t", "h", F.lit(False).alias("asked")))
             .groupBy("t").agg(F.sum("h").alias("h"), F.max("asked").alias("asked")).withColumn("all", F.lit(0)))
    summed = running_sums(marks, ["all"], ["t"], {"h": "from_here"}, descending=True)
    return summed.where("asked").select("t", (F.col("from_here") - F.col("h")).alias("later"))
