"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecurve.session import ensure_checkpoint_dir


#: Fewer links than this make a task, so that rounds on few links don't leave a file for every shuffle partition.
LINKS_PER_TASK = 1_000_000


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    """Per node ``u``, the lowest of itself and its neighbours ``v``."""
    return links.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Each linked node and the lowest node it can reach: columns node, component.

    Rounds of two steps hang nodes under ever lower ones until each component
    is a star: every node's higher neighbours move to its lowest neighbour,
    then its lower ones do. Rounds grow with the logarithm of a component's
    size, and each is a few joins; a busy node's rows are a join's rows and
    split like any other's. Links with a missing end count as none.
    """
    ensure_checkpoint_dir(links.sparkSession)
    pairs = links.dropna(subset=[a, b]).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    pairs = pairs.where("u <> v").distinct().checkpoint()
    seen = None
    rows = pairs.count()
    while True:
        def gathered(links: DataFrame, tasks: int = rows // LINKS_PER_TASK + 1) -> DataFrame:
            return links.coalesce(tasks)

        pairs = gathered(pairs)
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        higher = both.join(_lowest_neighbour(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = gathered(gathered(higher.where("u <> v")).distinct()).checkpoint()
        low = _lowest_neighbour(large)
        moved = large.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        nearer = moved.unionByName(low.select("u", F.col("m").alias("v"))).where("u <> v")
        pairs = gathered(gathered(nearer).distinct()).checkpoint()
        rows, total = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if (rows, total) == seen:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = rows, total
