"""Session construction and the shared output folder.

Jobs that persist tables write under the folder the cluster names in
``spark.checkpoint.dir`` (a location every executor can reach). The setting is
read from the running session; only when it is unset do we fall back to a
folder below the SQL warehouse, which is also shared storage on a cluster.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

#: Settings every job relies on: adaptive execution re-plans joins at run time
#: (broadcasting a side only when its measured size is under the threshold) and
#: splits skewed join partitions, even when that costs an extra shuffle before a
#: following aggregation (one admission may hold a large share of chart rows);
#: the session clock is UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "carecurve",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Return a session with the settings above (local use and tests)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the context.

    The cluster's ``spark.checkpoint.dir`` wins; when it is unset the folder
    defaults to ``<warehouse>/_checkpoints``.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def shared_root(spark: SparkSession) -> str:
    """The folder under which carecurve writes its tables."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/") + "/carecurve"
    return ensure_checkpoint_dir(spark) + "/carecurve"


def output_path(spark: SparkSession, source_root: str, name: str) -> str:
    """Stable output folder for table ``name`` built from ``source_root``.

    The folder depends only on the input location and the table name, so a
    rerun overwrites the same table instead of adding a new one.
    """
    tag = hashlib.sha1(source_root.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/{tag}/{name}"


def ship_with_tasks(module) -> None:
    """Pickle ``module``'s functions by value so Python workers need no install.

    Modules whose functions run inside tasks (``mapInPandas`` bodies) call this
    at import time; on a cluster the package may equally be shipped with
    ``--py-files``.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)
