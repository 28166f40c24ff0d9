"""Model inputs: feature encoding, fitted imputation and scaling state, design matrices.

Fitting is separate from applying: every fitted state (medians, means and
deviations, category levels) is computed from training rows only and is a
small table with one row per feature or level, so validation and test rows
never shape it. Applying the state is a column projection over all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecurve.functions.clinical import CHAPTER_COLUMNS, gender_code
from carecurve.operators.gold import CATEGORY_COLUMNS, FEATURE_COLUMNS
from carecurve.plans.sequence import rank_select

#: Survival tasks: label columns and prediction grid (days).
TASKS = {
    "readmission": {"time": "readmission_time_days", "event": "readmission_event_30d",
                    "grid": tuple(float(d) for d in range(1, 31)), "horizon": "30d", "unit_days": 1.0},
    "mortality": {"time": "mortality_time_days", "event": "mortality_event_12m",
                  "grid": tuple(float(30 * k) for k in range(1, 13)), "horizon": "12m", "unit_days": 30.0},
}


def with_gender_code(df: DataFrame) -> DataFrame:
    return df.withColumn("gender_code", gender_code(F.col("gender")))


def feature_list(spark: SparkSession, features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """(position, feature) rows for the model feature list."""
    return spark.createDataFrame([(i + 1, f) for i, f in enumerate(features)], "position int, feature string")


def long_features(df: DataFrame, features: Sequence[str] = FEATURE_COLUMNS,
                  keep: Sequence[str] = ("hadm_id",)) -> DataFrame:
    """Unpivot feature columns to (keep..., feature, value double)."""
    cast = df.select(*keep, *[F.col(f).cast("double").alias(f) for f in features])
    return cast.unpivot(list(keep), list(features), "feature", "value")


def exact_medians(df: DataFrame, features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Exact median of each feature's non-NULL values (mean of the two middle values).

    Values are counted per (feature, value), ranked with distributed running
    counts and the middle rank(s) picked by a range join, so no group is ever
    collected into one task. All-NULL features get a NULL median.
    """
    spark = df.sparkSession
    long = long_features(df, features, keep=()).where(F.col("value").isNotNull() & ~F.isnan("value"))
    counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("c"))
    totals = counts.groupBy("feature").agg(F.sum("c").alias("n"))
    ranks = totals.select("feature", F.floor((F.col("n") + 1) / 2).cast("long").alias("rank")).unionByName(
        totals.select("feature", (F.floor(F.col("n") / 2) + 1).cast("long").alias("rank")))
    picked = rank_select(counts, ["feature"], "value", "c", ranks)
    med = picked.groupBy("feature").agg(F.avg("value").alias("median"))
    return feature_list(spark, features).join(med, "feature", "left").select("feature", "median")


def fill_values(medians: DataFrame) -> dict[str, float]:
    """Imputation fill per feature: 0 for chapter flags, else the median or 0.

    The fitted state holds one row per feature, so it is brought to the driver
    and applied as literals.
    """
    fills = {}
    for row in medians.collect():
        if row.feature in CHAPTER_COLUMNS or row.median is None:
            fills[row.feature] = 0.0
        else:
            fills[row.feature] = float(row.median)
    return fills


def impute(df: DataFrame, fills: dict[str, float], features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Replace NULL feature values with their fill; other values stay."""
    return df.withColumns({f: F.coalesce(F.col(f).cast("double"), F.lit(fills[f])) for f in features})


def fit_scaler(train: DataFrame, features: Sequence[str] = FEATURE_COLUMNS) -> dict[str, tuple[float, float]]:
    """Train mean and population standard deviation per feature (sd 0 becomes 1)."""
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"m__{f}"), F.stddev_pop(f).alias(f"s__{f}")]
    row = train.agg(*aggs).first()
    state = {}
    for f in features:
        mean = row[f"m__{f}"]
        sd = row[f"s__{f}"]
        mean = 0.0 if mean is None else float(mean)
        sd = 1.0 if sd is None or sd == 0 or sd != sd else float(sd)
        state[f] = (mean, sd)
    return state


def scale(df: DataFrame, state: dict[str, tuple[float, float]], features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Z-score each feature with its fitted mean and deviation."""
    return df.withColumns({f: (F.col(f) - F.lit(state[f][0])) / F.lit(state[f][1]) for f in features})


def category_levels(train: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Distinct non-NULL values, as stored, per category column among training rows."""
    long = train.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], list(columns), "column", "level")
    return long.where(F.col("level").isNotNull()).distinct()


def encode_categories(df: DataFrame, levels: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS) -> DataFrame:
    """One row per admission, category column and training level with a 0/1 indicator.

    A NULL or unseen value gives 0 on every level of its column.
    """
    from carecurve.plans.joins import lookup_join

    long = df.select("hadm_id", *[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        ["hadm_id"], list(columns), "column", "value")
    # Only five join keys (the column names): the level table is broadcast
    # when small, else the admissions are salted so no column lands on one task.
    joined = lookup_join(long, levels, ["column"], salt_from=["hadm_id"])
    return joined.select("hadm_id", "column", "level",
                         F.when(F.col("value") == F.col("level"), 1).otherwise(0).cast("int").alias("indicator"))


def task_rows(gold: DataFrame, task: str) -> DataFrame:
    """Gold rows usable for a task: labelled, and for mortality no death dated at or before discharge."""
    spec = TASKS[task]
    rows = gold.where(F.col(spec["time"]).isNotNull() & F.col(spec["event"]).isNotNull())
    if task == "mortality":
        rows = rows.where(F.col("death_at_or_before_discharge") != 1)
    return rows


def design_matrix(imputed_gold: DataFrame, features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """(task, hadm_id, split, time, event, features array) for every task."""
    parts = []
    for task, spec in TASKS.items():
        rows = task_rows(imputed_gold, task)
        parts.append(rows.select(F.lit(task).alias("task"), "hadm_id", "split",
                                 F.col(spec["time"]).cast("double").alias("time"),
                                 F.col(spec["event"]).cast("int").alias("event"),
                                 F.array(*[F.col(f).cast("double") for f in features]).alias("features")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sample_capped(df: DataFrame, fraction: float = 0.1, cap: int = 50000, seed: int = 42,
                  multiplier: int = 40503) -> DataFrame:
    """Seeded, partition-independent sample by an integer hash of ``hadm_id``, capped.

    ``h = ((hadm_id mod 2^32) * multiplier + seed) mod 2^32``; rows with
    ``h < fraction * 2^32`` are kept, the ``cap`` smallest (h, hadm_id) first.
    """
    modulus = 4294967296
    h = F.pmod(F.pmod(F.col("hadm_id"), F.lit(modulus)) * F.lit(multiplier) + F.lit(seed), F.lit(modulus))
    hashed = df.select("hadm_id", h.cast("bigint").alias("h"))
    kept = hashed.where(F.col("h") < F.lit(fraction * modulus))
    return kept.orderBy("h", "hadm_id").limit(cap)
