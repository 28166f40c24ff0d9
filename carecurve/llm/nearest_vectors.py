"""Exact top-k search by inner product with a KD-tree per shard.

Candidates are dealt to shards by id, so equal or crowded vectors spread
evenly. Each shard is split at medians into leaves with tight bounding boxes.
A query's best possible score in a box bounds what the leaf can hold; leaves
are visited best bound first, until none can beat the query's k-th score so far.
A first round searches one shard per query; the k-th score found there goes
with the query to all other shards, where it prunes leaves from the start.

Queries meet every shard in blocks, as exact search asks for; a task holds one
shard and one block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carecurve.session import ensure_checkpoint_dir

LEAF = 256
SHARD_VECTORS = 16_384
BLOCK_QUERIES = 8_192
_NONE = np.iinfo(np.int64).min


def whole_vector(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component, or null if the vector or a component is missing or not finite."""
    def unusable(x: Column) -> Column:
        x = x.cast("double")
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    return F.when(vector.isNotNull() & ~F.exists(vector, unusable),
                  F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    lists = column.combine_chunks()
    lengths = np.asarray(lists.value_lengths())
    rows = np.zeros((len(lists), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = np.asarray(lists.flatten())
    return rows


def split_at_medians(vectors: np.ndarray) -> list[np.ndarray]:
    """The rows of each leaf: halves along the widest side, down to ``LEAF`` rows."""
    leaves, open_nodes = [], [np.arange(len(vectors))]
    while open_nodes:
        rows = open_nodes.pop()
        if len(rows) <= LEAF:
            leaves.append(rows)
            continue
        inside = vectors[rows]
        side = int(np.argmax(inside.max(axis=0) - inside.min(axis=0)))
        order = rows[np.argpartition(inside[:, side], len(rows) // 2)]
        open_nodes += [order[:len(rows) // 2], order[len(rows) // 2:]]
    return leaves


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
           floors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best candidates of each query in one shard that reach its floor: query row, id and score."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    n = len(ids)
    # Doubles are exact, and fast, as long as no inner product can reach 2**53.
    size = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * vectors.shape[1]
    kind = np.float64 if size < 2 ** 53 else np.int64
    vectors, queries = vectors.astype(kind), queries.astype(kind)
    leaves = split_at_medians(vectors)
    low = np.stack([vectors[rows].min(axis=0) for rows in leaves])
    high = np.stack([vectors[rows].max(axis=0) for rows in leaves])
    bounds = (np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T).astype(np.int64)
    visits = np.argsort(-bounds, axis=1, kind="stable")
    # Score and place by id in one number: higher is better, ties go to the smaller id.
    best = np.full((len(queries), k), _NONE)
    floors = floors.copy()
    for turn in range(len(leaves)):
        leaf = visits[:, turn]
        open_queries = np.flatnonzero(bounds[np.arange(len(queries)), leaf] >= floors)
        if not len(open_queries):
            break
        by_leaf = open_queries[np.argsort(leaf[open_queries], kind="stable")]
        for group in np.split(by_leaf, np.flatnonzero(np.diff(leaf[by_leaf])) + 1):
            rows = leaves[leaf[group[0]]]
            scores = (queries[group] @ vectors[rows].T).astype(np.int64)
            ranked = scores * n + (n - 1 - rows)
            ranked[(scores < floors[group, None]) | (ids[rows] == query_ids[group, None])] = _NONE
            merged = np.concatenate([best[group], ranked], axis=1)
            best[group] = -np.partition(-np.maximum(merged, _NONE + 1), k - 1, axis=1)[:, :k]
            last = best[group].min(axis=1)
            floors[group] = np.where(last > _NONE + 1, np.maximum(floors[group], last // n), floors[group])
    row, column = np.nonzero(best > _NONE + 1)
    found = best[row, column]
    return row, ids[n - 1 - found % n], found // n


def _search_shard(k: int, width: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)] * 3
        if len(candidates) and len(queries):
            query_ids = np.asarray(queries["query_id"])
            row, ids, scores = search(np.asarray(candidates["id"]), _matrix(candidates["v"], width), query_ids,
                                      _matrix(queries["query"], width), np.asarray(queries["reached"]), k)
            found = [query_ids[row], ids, scores]
        return pa.table([pa.array(f) for f in found], names=["query_id", "found_id", "score"])

    return run


def top_k(vectors: DataFrame, is_query: Column, k: int, id: str = "vec_id", vector: str = "embedding",
          scale: int = 64) -> DataFrame:
    """Each query's ``k`` best other vectors by inner product of whole-number components.

    Returns query_id, rank (from 1), the id column and score; ties go to the
    smaller id. Vectors that are missing or hold missing or non-finite
    components take no part, nor do rows without an id. A shorter vector counts
    as filled up with zeros.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    usable = vectors.select(F.col(id).alias("id"), whole_vector(F.col(vector), scale).alias("v"), is_query.alias("asks"))
    usable = usable.where("id IS NOT NULL AND v IS NOT NULL").checkpoint()
    n, asking, width = usable.agg(F.count("*"), F.count_if("asks"), F.max(F.size("v"))).first()
    shards, blocks = 1 + n // SHARD_VECTORS, 1 + asking // BLOCK_QUERIES
    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    block = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int")
    stored = usable.select("id", "v", shard.alias("shard"))
    queries = usable.where("asks").select(F.col("id").alias("query_id"), F.col("v").alias("query"), block.alias("block"))
    home = F.pmod("block", F.lit(shards))

    def searched(candidates: DataFrame, asked: DataFrame) -> DataFrame:
        pairs = candidates.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
        return pairs.applyInArrow(_search_shard(k, width or 0), "query_id long, found_id long, score long")

    def everywhere(rows: DataFrame, name: str, count: int) -> DataFrame:
        return rows.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(count - 1))))

    copies = everywhere(stored, "block", blocks)
    at_home = queries.withColumns({"shard": home, "reached": F.lit(_NONE // 2)})
    first = searched(copies.where(F.col("shard") == home), at_home).checkpoint()
    if shards > 1:
        reached = first.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("n"))
        reached = reached.where(F.col("n") >= k).select("query_id", "least")
        asked = queries.join(reached, "query_id", "left").withColumn("reached", F.coalesce("least", F.lit(_NONE // 2)))
        elsewhere = everywhere(asked, "shard", shards).where(F.col("shard") != home)
        first = first.unionByName(searched(copies.where(F.col("shard") != home), elsewhere))
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "found_id")
    ranked = first.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("found_id").alias(id), "score")
