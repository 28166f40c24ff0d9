"""Cumulative incidence of an event when another one, such as death, can come first."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecurve.plans.survival import grid_bucket, grid_cumulative, kaplan_meier, km_at_grid


def cumulative_incidence(rows: DataFrame, by: Sequence[str], grid: Sequence[float], causes: Sequence[str]) -> DataFrame:
    """Chance of each cause's event by every grid point, per group (Aalen-Johansen).

    ``rows`` holds ``time`` and ``cause``: one of ``causes``, or NULL if the row
    was followed up to ``time`` without an event. Returns (by..., t, at_risk,
    one column per cause, event_free); at_risk counts rows with ``time >= t``.
    """
    by = list(by)
    curve = kaplan_meier(rows.withColumn("event", F.col("cause").isNotNull().cast("int")), by).checkpoint()
    at_time = rows.where("cause IS NOT NULL").groupBy(*by, F.col("time").cast("double").alias("t")).agg(
        *[F.count_if(F.col("cause") == cause).alias(cause) for cause in causes])
    # The event-free share just before a time, split by how the events at that time divide.
    steps = curve.join(at_time, [*by, "t"]).select(*by, grid_bucket(F.col("t"), grid).alias("g"), *[
        (F.col("survival_before") * F.col(cause) / F.col("at_risk")).alias(cause) for cause in causes])
    steps = steps.where("g IS NOT NULL").groupBy(*by, "g").agg(*[F.sum(cause).alias(cause) for cause in causes])
    groups = rows.groupBy(*by).agg(F.count("*").alias("rows")).checkpoint()
    risen = grid_cumulative(steps, by, grid, {cause: f"{cause}_by_t" for cause in causes}, groups=groups.select(*by))

    # Rows whose time lies before a grid point are no longer at risk there.
    points = F.array(*[F.lit(float(g)) for g in grid])
    following = F.get(F.filter(points, lambda g: g > F.col("t")), 0)
    left = (curve.select(*by, following.alias("g"), (F.col("events") + F.col("censored")).alias("n"))
            .where("g IS NOT NULL").groupBy(*by, "g").agg(F.sum("n").alias("n")))
    gone = grid_cumulative(left, by, grid, {"n": "gone"}, groups=groups.select(*by))
    free = km_at_grid(curve, by, grid)
    return (risen.join(gone, [*by, "g"]).join(free, [*by, "g"]).join(groups, by)
            .select(*by, F.col("g").alias("t"), (F.col("rows") - F.col("gone")).cast("long").alias("at_risk"),
                    *[F.col(f"{cause}_by_t").alias(cause) for cause in causes], F.col("survival").alias("event_free")))
