"""Model evaluation as Spark jobs: ROC family, Brier, histograms, Harrell's C-index.

Every metric is computed from counts per distinct score (or time) and running
sums over them, using the range-sliced running sums, so a split with millions
of distinct scores is spread over many tasks. No pairwise self-join is used:
the C-index counts dominance pairs by binary decomposition of the time rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecurve.plans.joins import lookup_join
from carecurve.plans.sequence import running_sums

#: Scores are compared at this many significant digits, so that values equal in
#: exact arithmetic but a rounding error apart count as ties and small ones stay apart.
SCORE_DIGITS = 12


def score_value(score: str) -> F.Column:
    return F.format_string(f"%.{SCORE_DIGITS - 1}e", F.col(score).cast("double")).cast("double")


def _score_counts(df: DataFrame, by: Sequence[str], label: str, score: str) -> DataFrame:
    return df.groupBy(*by, score_value(score).alias("p")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"),
        F.min(F.col(score).cast("double")).alias("lowest"))


def _class_totals(df: DataFrame, by: Sequence[str], label: str) -> DataFrame:
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"),
                               F.count_if(F.col(label) == 1).alias("positives"),
                               F.count_if(F.col(label) != 1).alias("negatives"))


def roc_auc(df: DataFrame, by: Sequence[str], label: str = "label", score: str = "p",
            min_rows: int = 10) -> DataFrame:
    """AUC per group: share of (positive, negative) pairs ranked right, ties counting 1/2.

    Scores are compared at SCORE_DIGITS significant digits.

    NULL when a class is absent or the group has fewer than ``min_rows`` rows.
    """
    by = list(by)
    counts = _score_counts(df, by, label, score)
    cum = running_sums(counts, by, ["p"], {"neg": "cum_neg"})
    part = cum.groupBy(*by).agg(F.sum(F.col("pos") * (F.col("cum_neg") - F.col("neg") + F.col("neg") * 0.5))
                                .alias("u"))
    totals = _class_totals(df, by, label)
    out = totals.join(part, by, "left")
    valid = (F.col("positives") > 0) & (F.col("negatives") > 0) & (F.col("rows") >= min_rows)
    auc = F.when(valid, F.col("u") / (F.col("positives") * F.col("negatives")))
    return out.select(*by, "rows", "positives", "negatives", auc.cast("double").alias("auc"))


def roc_points(df: DataFrame, by: Sequence[str], label: str = "label", score: str = "p") -> DataFrame:
    """Cumulative true and false positives at every distinct threshold, descending."""
    counts = _score_counts(df, by, label, score)
    cum = running_sums(counts, by, ["p"], {"pos": "tp", "neg": "fp"}, descending=True)
    return cum


def roc_curve(df: DataFrame, by: Sequence[str], label: str = "label", score: str = "p") -> DataFrame:
    """ROC points per group with both classes: a (NULL, 0, 0) start, then every distinct threshold."""
    by = list(by)
    totals = _class_totals(df, by, label).where((F.col("positives") > 0) & (F.col("negatives") > 0))
    pts = roc_points(df, by, label, score).join(totals, by, "inner")
    points = pts.select(*by, F.col("lowest").alias("threshold"), "tp", "fp", "positives", "negatives")
    start = totals.select(*by, F.lit(None).cast("double").alias("threshold"), F.lit(0).cast("bigint").alias("tp"),
                          F.lit(0).cast("bigint").alias("fp"), "positives", "negatives")
    allp = points.unionByName(start)
    return allp.select(*by, "threshold", F.col("tp").cast("bigint").alias("tp"), F.col("fp").cast("bigint").alias("fp"),
                       (F.col("tp") / F.col("positives")).alias("tpr"),
                       (F.col("fp") / F.col("negatives")).alias("fpr"))


def average_precision(df: DataFrame, by: Sequence[str], label: str = "label", score: str = "p",
                      min_rows: int = 10) -> DataFrame:
    """Step-wise area under precision-recall: sum of (R_k - R_{k-1}) * P_k over thresholds."""
    by = list(by)
    pts = roc_points(df, by, label, score)
    part = pts.groupBy(*by).agg(F.sum(F.col("pos") * F.col("tp") / (F.col("tp") + F.col("fp"))).alias("s"))
    totals = _class_totals(df, by, label)
    out = totals.join(part, by, "left")
    valid = (F.col("positives") > 0) & (F.col("rows") >= min_rows)
    return out.select(*by, "rows", "positives",
                      F.when(valid, F.col("s") / F.col("positives")).cast("double").alias("average_precision"))


def brier(df: DataFrame, by: Sequence[str], label: str = "label", score: str = "p", min_rows: int = 10) -> DataFrame:
    """Mean squared difference between probability and outcome."""
    agg = df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"),
                              F.avg(F.pow(F.col(score) - F.col(label), 2)).alias("b"))
    return agg.select(*by, "rows", F.when(F.col("rows") >= min_rows, F.col("b")).alias("brier"))


def classification_report(df: DataFrame, by: Sequence[str], label: str = "label", score: str = "p",
                          min_rows: int = 10) -> DataFrame:
    """Rows, positives, AUC, average precision and Brier score per group.

    The last three are NULL below ``min_rows`` rows or with one class only.
    """
    by = list(by)
    out = (roc_auc(df, by, label, score).join(average_precision(df, by, label, score).select(*by, "average_precision"), by)
           .join(brier(df, by, label, score).select(*by, "brier"), by))
    valid = (F.col("rows") >= min_rows) & (F.col("positives") > 0) & (F.col("negatives") > 0)
    return out.select(*by, "rows", "positives", *[F.when(valid, F.col(c)).alias(c) for c in ("auc", "average_precision", "brier")])


def score_histogram(df: DataFrame, by: Sequence[str], label: str = "label", score: str = "p",
                    bins: int = 30) -> DataFrame:
    """Equal-width histogram per group and label over that label's own score range.

    ``bin = least(floor((p - lo) / (hi - lo) * bins) + 1, bins)`` (1 when hi = lo);
    every bin is reported, empty ones with count 0.
    """
    by = [*by, label]
    rng = df.groupBy(*by).agg(F.min(score).alias("lo"), F.max(score).alias("hi"))
    # One row per group and label value: a bounded table, joined by broadcast
    # so the two label values never become two shuffle partitions.
    with_rng = df.join(F.broadcast(rng), by, "inner")
    width = F.col("hi") - F.col("lo")
    b = F.when(width == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col(score) - F.col("lo")) / width * bins) + 1, F.lit(bins))).cast("int")
    counts = with_rng.groupBy(*by, b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    frame = rng.select(*by, "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = frame.join(counts, [*by, "bin"], "left")
    return out.select(*by, "bin", (F.col("lo") + (F.col("bin") - 1) * width / bins).alias("lower"),
                      (F.col("lo") + F.col("bin") * width / bins).alias("upper"),
                      F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def concordance(df: DataFrame, by: Sequence[str], time: str = "time", event: str = "event",
                risk: str = "risk", min_rows: int = 10) -> DataFrame:
    """Harrell's C-index per group, higher risk meaning an earlier event (risks compared at SCORE_DIGITS).

    A pair (i, j) is comparable when event_i = 1 and time_i < time_j, or the
    times are equal and j is censored. With ``key = 2 * dense_rank(time) +
    (1 - event)``, comparable pairs are exactly the pairs of an event row i and
    any row j with ``key_j > key_i``. Each such pair is counted once, at the
    highest bit where the keys differ: group by the bits above it, then match
    event rows whose bit is 0 against rows whose bit is 1 by running counts in
    risk order. Rows after a group's last event compare with all its events, so
    they share one key, a single bit above all others, and count once. Work is
    at most N x (bits of the key), never N x N.
    """
    by = list(by)
    base = df.select(*by, F.col(time).cast("double").alias("_t"), F.col(event).cast("int").alias("_e"),
                     score_value(risk).alias("_r"))
    times = base.groupBy(*by, "_t").agg(F.count_if(F.col("_e") == 1).alias("_events")).withColumn("_one", F.lit(1))
    ranks = running_sums(times, by, ["_t"], {"_one": "_rank"}).select(*by, "_t", "_rank", "_events")
    max_rank = ranks.agg(F.max("_rank")).first()[0] or 0
    levels = max(1, int(2 * max_rank + 1).bit_length())
    last_event = ranks.groupBy(*by).agg(F.max(F.when(F.col("_events") > 0, F.col("_rank") * 2).otherwise(0)).alias("_last"))
    key = (F.col("_rank") * 2 + (1 - F.col("_e"))).cast("long")
    keyed = lookup_join(base.join(ranks.drop("_events"), [*by, "_t"], "inner"), last_event, by, salt_from=["_t", "_r"]).withColumn(
        "_key", F.when(key > F.col("_last"), F.lit(1 << levels).cast("long")).otherwise(key))
    # Comparable pairs: every event row with every row of a higher key, from counts by key alone.
    by_key = keyed.where("_key IS NOT NULL").groupBy(*by, "_key").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("_e") == 1).alias("_events"))
    up_to = running_sums(by_key, by, ["_key"], {"_n": "_ncum"})
    pairs = up_to.groupBy(*by).agg(
        (F.sum("_n") * F.sum("_events") - F.sum(F.col("_events") * F.col("_ncum"))).alias("pairs"))
    exploded = keyed.select(*by, "_key", "_e", "_r", F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("_lvl"))
    bit = F.expr("shiftright(_key, _lvl) & 1")
    sided = exploded.select(*by, "_lvl", F.expr("shiftright(_key, _lvl + 1)").alias("_pre"), "_r",
                            F.when((bit == 0) & (F.col("_e") == 1), 1).otherwise(0).alias("_left"),
                            F.when(bit == 1, 1).otherwise(0).alias("_right"))
    sided = sided.where((F.col("_left") == 1) | (F.col("_right") == 1))
    grp = [*by, "_lvl", "_pre"]
    per_risk = sided.groupBy(*grp, "_r").agg(F.sum("_left").alias("_l"), F.sum("_right").alias("_rr"))
    cum = running_sums(per_risk, grp, ["_r"], {"_rr": "_rcum"})
    counted = cum.groupBy(*by).agg(
        F.sum(F.col("_l") * (F.col("_rcum") - F.col("_rr"))).alias("concordant"),
        F.sum(F.col("_l") * F.col("_rr")).alias("tied"))
    rows = base.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"))
    out = rows.join(pairs, by, "left").join(counted, by, "left").fillna(0, subset=["pairs", "concordant", "tied"])
    valid = (F.col("pairs") > 0) & (F.col("rows") >= min_rows)
    c = F.when(valid, (F.col("concordant") + 0.5 * F.col("tied")) / F.col("pairs"))
    return out.select(*by, "rows", F.col("pairs").cast("bigint").alias("pairs"),
                      F.col("concordant").cast("bigint").alias("concordant"),
                      F.col("tied").cast("bigint").alias("tied"), c.cast("double").alias("c_index"))


def confusion_at(df: DataFrame, by: Sequence[str], thresholds: Sequence[float], label: str = "label",
                 score: str = "risk") -> DataFrame:
    """tp, fp, tn, fn, sensitivity and specificity per group and threshold (positive when score >= t)."""
    by = list(by)
    parts = []
    for t in thresholds:
        pred = F.col(score) >= F.lit(float(t))
        pos = F.col(label) == 1
        parts.append(df.groupBy(*by).agg(
            F.count_if(pred & pos).alias("tp"), F.count_if(pred & ~pos).alias("fp"),
            F.count_if(~pred & ~pos).alias("tn"), F.count_if(~pred & pos).alias("fn"))
            .withColumn("threshold", F.lit(float(t))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*by, "threshold", "tp", "fp", "tn", "fn",
                      F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")).cast("double").alias("sensitivity"),
                      F.try_divide(F.col("tn"), F.col("tn") + F.col("fp")).cast("double").alias("specificity"))
