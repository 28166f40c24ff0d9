"""Ordered computations that stay balanced when one group holds most rows.

A window partitioned by a group key puts every row of a group into one task.
Kaplan-Meier curves, ROC curves, rank sums and exact medians all need running
sums over a whole group (a split, a feature), and one patient may hold a large
share of admissions, so these helpers split each group over range partitions:

1. ``repartitionByRange`` on (group, order) spreads even a single group over
   many partitions, each holding one contiguous slice of the order.
2. Within each (group, slice) a window computes local running values.
3. Per-slice totals (one row per group and slice) give each slice the offset
   of the slices before it, joined back on (group, slice).

The slice id comes from ``spark_partition_id()``; the sliced data is
checkpointed to the shared checkpoint folder before it is reused, which fixes
the slice ids even if a later stage is recomputed, and cuts the lineage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carecurve.session import ensure_checkpoint_dir

PART = "_slice"


def _n_slices(df: DataFrame, n_slices: int | None) -> int:
    if n_slices:
        return n_slices
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sliced(df: DataFrame, by: Sequence[str], order: Sequence[str],
           n_slices: int | None = None) -> DataFrame:
    """Range-partition on (by, order), tag each row with its slice id and checkpoint."""
    ensure_checkpoint_dir(df.sparkSession)
    keys = [*by, *order]
    ranged = df.repartitionByRange(_n_slices(df, n_slices), *keys).withColumn(PART, F.spark_partition_id())
    return ranged.checkpoint(eager=True)


def running_sums(df: DataFrame, by: Sequence[str], order: Sequence[str],
                 values: dict[str, str], descending: bool = False,
                 n_slices: int | None = None) -> DataFrame:
    """Add inclusive running sums of columns, per group, in ``order``.

    ``values`` maps an input column to the output column name. Rows must be
    unique per (by, order). With ``descending`` the sums run from the largest
    order value down, giving reverse cumulative sums (risk-set sizes).
    """
    by, order = list(by), list(order)
    work = df
    if descending:
        # Negating numeric order keys turns a reverse scan into a forward one.
        neg = {c: f"_neg_{c}" for c in order}
        work = work.withColumns({n: -F.col(c) for c, n in neg.items()})
        order_keys = list(neg.values())
    else:
        order_keys = order
    parts = sliced(work, by, order_keys, n_slices)
    local_w = (Window.partitionBy(*by, PART).orderBy(*order_keys)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = parts.withColumns({out: F.sum(src).over(local_w) for src, out in values.items()})
    totals = parts.groupBy(*by, PART).agg(*[F.sum(src).alias(f"_tot_{out}") for src, out in values.items()])
    before = Window.partitionBy(*by).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, PART, *[
        F.coalesce(F.sum(f"_tot_{out}").over(before), F.lit(0)).alias(f"_off_{out}") for out in values.values()])
    # One offset row per (group, slice) pair: at most groups + slices rows. With
    # few groups it is tiny and adaptive execution broadcasts it; with many
    # small groups it is an ordinary shuffle join.
    joined = local.join(offsets, [*by, PART], "inner")
    result = joined.withColumns({out: F.col(out) + F.col(f"_off_{out}") for out in values.values()})
    drop = [PART, *[f"_off_{out}" for out in values.values()]]
    if descending:
        drop += order_keys
    return result.drop(*drop)


def next_in_order(df: DataFrame, by: Sequence[str], order: Sequence[str],
                  values: dict[str, str], n_slices: int | None = None) -> DataFrame:
    """Add, per row, columns of the following row of the same group (a skew-safe ``lead``).

    ``values`` maps a source column to the output column. Rows are sorted by
    (by, order) over range slices; within a slice a window gives the next row.
    The last row of each slice takes the first row of the next non-empty slice
    when it belongs to the same group. The table of slice heads has one row per
    slice, so it is broadcast.
    """
    by, order = list(by), list(order)
    parts = sliced(df, by, order, n_slices)
    w = Window.partitionBy(*by, PART).orderBy(*order)
    local = parts.withColumns({out: F.lead(src).over(w) for src, out in values.items()})
    local = local.withColumn("_has_next", F.lead(F.lit(True)).over(w))
    head_struct = F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate([*by, *order])],
                           *[F.col(src).alias(f"v_{out}") for src, out in values.items()])
    heads = parts.groupBy(PART).agg(F.min(head_struct).alias("_head"))
    heads = heads.withColumn("_following", F.lead("_head").over(Window.orderBy(PART))).select(PART, "_following")
    joined = local.join(F.broadcast(heads), PART, "left")
    same_group = F.lit(True)
    for i, c in enumerate(by):
        same_group = same_group & (F.col(f"_following.k{i}") == F.col(c))
    boundary = F.col("_has_next").isNull() & F.col("_following").isNotNull() & same_group
    result = joined.withColumns({
        out: F.when(boundary, F.col(f"_following.v_{out}")).otherwise(F.col(out)) for out in values.values()})
    return result.drop(PART, "_has_next", "_following")


def rank_select(counts: DataFrame, by: Sequence[str], value: str, count: str,
                ranks: DataFrame, rank_col: str = "rank",
                n_slices: int | None = None, max_broadcast_requests: int = 100_000) -> DataFrame:
    """Return, per group and requested rank, the value holding that rank in sorted order.

    ``counts`` has one row per (by, value) with its multiplicity; ``ranks``
    has (by, rank_col, ...) rows asking for the k-th smallest value (1-based).
    Cumulative counts give each value the rank interval it covers; the request
    is joined on the group and matched to the interval containing its rank.
    """
    cum = running_sums(counts, by, [value], {count: "_cum"}, n_slices=n_slices)
    cum = cum.select(*[F.col(c).alias(f"_g_{c}") for c in by], F.col(value).alias("_picked"),
                     (F.col("_cum") - F.col(count) + F.lit(1)).alias("_first"), "_cum")
    cond = [F.col(c) == F.col(f"_g_{c}") for c in by]
    cond += [F.col(rank_col) >= F.col("_first"), F.col(rank_col) <= F.col("_cum")]
    # A few requested ranks per group: broadcast them (checked) so the counts
    # are never shuffled by group, which would put a whole group in one task.
    requests = F.broadcast(ranks) if ranks.count() <= max_broadcast_requests else ranks
    picked = cum.join(requests, cond, "inner")
    return picked.select(*ranks.columns, F.col("_picked").alias(value))


def kth_values(counts: DataFrame, value: str, count: str, ranks: dict[str, int],
               n_slices: int | None = None) -> DataFrame:
    """One row with, per name, the value holding rank ``k`` (1-based) in sorted order.

    For a single ungrouped distribution the requested ranks are literals, so
    each is matched by a filter on the cumulative counts instead of a join.
    """
    keyed = counts.withColumn("_g", F.lit(0))
    cum = running_sums(keyed, ["_g"], [value], {count: "_cum"}, n_slices=n_slices)
    first = F.col("_cum") - F.col(count) + F.lit(1)
    hits = [(first <= F.lit(k)) & (F.col("_cum") >= F.lit(k)) for k in ranks.values()]
    any_hit = hits[0]
    for h in hits[1:]:
        any_hit = any_hit | h
    picked = cum.where(any_hit)
    return picked.agg(*[F.max(F.when(h, F.col(value))).alias(name) for name, h in zip(ranks, hits)])
