"""Joins to small lookup tables on keys with few distinct values.

Joining every row to a lookup on a low-cardinality key (a category column
name, a task) would, as a shuffle join, send all rows of one key to one
task. ``lookup_join`` counts the lookup first: up to ``max_broadcast_rows``
rows it is broadcast (no shuffle of the large side); beyond that the large
side is salted over ``buckets`` values and the lookup replicated once per
salt, so each key spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 100_000


def lookup_join(large: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner",
                max_broadcast_rows: int = MAX_BROADCAST_ROWS, buckets: int | None = None,
                salt_from: Sequence[str] | None = None) -> DataFrame:
    """Join ``large`` to ``lookup`` on ``keys``, broadcasting the lookup only below a checked size."""
    keys = list(keys)
    if lookup.count() <= max_broadcast_rows:
        return large.join(F.broadcast(lookup), keys, how)
    n = buckets or int(large.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) for c in (salt_from or large.columns)]
    salted = large.withColumn("_salt", F.pmod(F.xxhash64(*cols), F.lit(n)).cast("int"))
    replicated = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
