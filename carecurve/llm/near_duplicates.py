"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document is its set of five-word shingles. Documents with equal sets form a
class and are dealt with once. Each class gets a MinHash signature, and the
forest is several sorted orders of the signatures, each beginning at another
place of the signature and going on around it. Near-duplicates share a long
common prefix in some order, so they are neighbours there.

An order is range-partitioned, so even a third of all documents with almost
the same signature is spread over many tasks. A region is a stretch of an order
whose members share their first ``MIN_DEPTH`` values. In a region of at most
``WINDOW`` members all are compared by signature; in a denser one each member
is compared with the ``WINDOW`` members around it, which share the longest
prefixes with it: the depth adapts to the region. A member passes on its most
alike neighbours in every order, and these links are confirmed on the full
shingle sets.

Links are confirmed in two steps: first each class's best link, then those that
still join different components, so that a large group of copies costs a link
or two per member instead of one per pair.

Members that were not compared with their whole region, or had more alike
neighbours than they passed on, can have links that are still missing. These
are found by an exact join: two sets that are similar enough share one of their
rarest shingles, so every pair of different components that does is looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from carecurve.llm.components import connected_components
from carecurve.llm.text_arrays import Chunk, byte_chunks, lower_ascii, mix, span_hashes, words
from carecurve.plans.joins import lookup_join
from carecurve.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
#: Least similarity of a link, in hundredths.
MIN_PERCENT = 75
ORDERS = 16
VALUES_PER_ORDER = 4
SIGNATURE = ORDERS * VALUES_PER_ORDER
MIN_DEPTH = 3
WINDOW = 256
#: Neighbours that a member passes on per order, and the least share of equal
#: signature values they need. Of 64 values a pair at 0.75 has fewer than half
#: equal once in some hundred thousand cases.
PASSED_ON = 8
MIN_AGREEMENT = SIGNATURE // 2

#: Up to so many ids of linked documents are broadcast to pick their texts; more are joined.
MAX_BROADCAST_IDS = 1_000_000

#: Share of the joined sets in which common shingles are looked for, and the least
#: count and share of all shingles there that make one common. This sets only the
#: order of shingles, on which the work of the exact join depends but not its result.
SAMPLE_SHARE, MIN_SAMPLED, MIN_SAMPLED_SHARE = 0.02, 4, 1e-6

_U64 = np.uint64
_SEEDS = mix(np.arange(1, 2 * SIGNATURE + 1, dtype=_U64) * _U64(0x9E3779B97F4A7C15))
_FACTORS = (_SEEDS[:SIGNATURE] >> _U64(32)).astype(np.uint32) | np.uint32(1)
_ADDED = (_SEEDS[SIGNATURE:] >> _U64(32)).astype(np.uint32)


def shingle_sets(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text of a chunk, and where each text's begin.

    A shingle is a hash of 50 bits; each text's are sorted.
    """
    starts, ends = words(chunk)
    hashes = span_hashes(lower_ascii(chunk.data), starts, ends)
    bounds = np.searchsorted(starts, chunk.offsets)
    counts = np.diff(bounds)
    texts = len(counts)
    lengths = np.maximum(counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(texts), lengths)
    begins = np.concatenate([[0], np.cumsum(lengths)])
    first = bounds[owner] + np.arange(len(owner)) - begins[owner]
    shingles = np.zeros(len(owner), _U64)
    padded = np.append(hashes, np.zeros(SHINGLE_WORDS, _U64))
    for i in range(SHINGLE_WORDS):
        inside = i < counts[owner]
        shingles = mix(shingles + np.where(inside, padded[first + i], _U64(0)) + _U64(i + 1))
    # The text's number in the high bits: one sort orders every text's shingles.
    keys = np.unique(owner.astype(_U64) << _U64(50) | shingles >> _U64(14))
    return keys & _U64((1 << 50) - 1), np.searchsorted(keys, np.arange(texts + 1, dtype=_U64) << _U64(50))


def signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of MinHash values (uint32) per text that has shingles."""
    begins = bounds[:-1][np.diff(bounds) > 0]
    values = (mix(shingles) >> _U64(32)).astype(np.uint32)
    rows = np.empty((len(begins), SIGNATURE), np.uint32)
    for i in range(SIGNATURE if len(begins) else 0):
        rows[:, i] = np.minimum.reduceat(values * _FACTORS[i] + _ADDED[i], begins)
    return rows


def set_keys(shingles: np.ndarray, bounds: np.ndarray) -> list[bytes | None]:
    """The identity (128 bits) of each text's shingle set, null for an empty set."""
    counts = np.diff(bounds)
    begins = bounds[:-1][counts > 0]
    sums = [np.add.reduceat(mix(shingles + _U64(salt)), begins) if len(begins) else np.zeros(0, _U64)
            for salt in (1 << 60, 1 << 61)]
    packed, place = np.stack(sums, axis=1), np.cumsum(counts > 0) - 1
    return [packed[p].tobytes() if c else None for p, c in zip(place, counts)]


def rarest(shingles: np.ndarray, bounds: np.ndarray, common: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first shingles of every set, rarest first, and how many each set has of them.

    They are so many that two sets of which neither has one of the other's can't
    be similar enough. ``common``: sorted common shingles; ``ranks``: their order
    from 1 on. The others come before them, by hash.
    """
    counts = np.diff(bounds)
    owner = np.repeat(np.arange(len(counts)), counts)
    if len(common):
        at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        rank = np.where(common[at] == shingles, ranks[at], 0)
        shingles = shingles[np.argsort(owner * (len(common) + 1) + rank, kind="stable")]
    lengths = np.where(counts > 0, counts + 1 + -MIN_PERCENT * counts // 100, 0)
    return shingles[np.arange(len(owner)) - bounds[owner] < lengths[owner]], lengths


@arrow_udf(StructType().add("n_shingles", LongType()).add("set_key", BinaryType()).add("signature", BinaryType()))
def describe(texts: pa.Array) -> pa.Array:
    """Size, identity and signature of each text's shingle set; the last two are null for an empty set."""
    sizes, keys, rows = [], [], []
    for chunk in byte_chunks(texts):
        shingles, bounds = shingle_sets(chunk)
        counts = np.diff(bounds)
        signed, place = signatures(shingles, bounds), np.cumsum(counts > 0) - 1
        sizes.append(counts)
        keys += set_keys(shingles, bounds)
        rows += [signed[p].tobytes() if c else None for p, c in zip(place, counts)]
    sizes = pa.array(np.concatenate([*sizes, np.zeros(0, np.int64)]).astype(np.int64))
    return pa.StructArray.from_arrays([sizes, pa.array(keys, pa.binary()), pa.array(rows, pa.binary())],
                                      ["n_shingles", "set_key", "signature"])


@arrow_udf(StructType().add("set_key", BinaryType()).add("shingles", ArrayType(LongType())))
def keyed_shingles(texts: pa.Array) -> pa.Array:
    """The identity and the sorted distinct shingles of each text's set."""
    keys, values, sizes = [], [np.zeros(0, _U64)], [np.zeros(1, np.int64)]
    for chunk in byte_chunks(texts):
        shingles, bounds = shingle_sets(chunk)
        keys += set_keys(shingles, bounds)
        values.append(shingles)
        sizes.append(np.diff(bounds))
    offsets = np.cumsum(np.concatenate(sizes)).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values).astype(np.int64)))
    return pa.StructArray.from_arrays([pa.array(keys, pa.binary()), lists], ["set_key", "shingles"])


# Else a filter on its result would make a second pass, with Python workers of its own.
keyed_shingles = keyed_shingles.asNondeterministic()


@arrow_udf(ArrayType(BinaryType()))
def turned(signature: pa.Array) -> pa.Array:
    """The signature as it reads in each order.

    The first ``MIN_DEPTH`` values, which bound the regions, are whole and
    big-endian, so that bytes sort like values. Then comes the last byte of
    every value, which is enough to compare by.
    """
    rows = np.stack([np.frombuffer(s, np.uint32) for s in signature.to_pylist()])
    heads = [np.roll(rows, -VALUES_PER_ORDER * t, axis=1)[:, :MIN_DEPTH].astype(">u4").view(np.uint8) for t in range(ORDERS)]
    tails = [np.roll(rows, -VALUES_PER_ORDER * t, axis=1).astype(np.uint8) for t in range(ORDERS)]
    orders = [np.concatenate([head, tail], axis=1) for head, tail in zip(heads, tails)]
    flat = [orders[t][i].tobytes() for i in range(len(rows)) for t in range(ORDERS)]
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * ORDERS), pa.array(flat, pa.binary()))


def _alike(values: np.ndarray, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Links between the members of one region, which come sorted: ids, ids and equal values.

    A member that may have more links than these comes linked to itself.
    """
    n = len(ids)
    for start in range(0, n, WINDOW):
        rows = slice(start, min(start + WINDOW, n))
        around = slice(0, n) if n <= WINDOW else slice(max(0, start - WINDOW // 2), min(n, start + WINDOW + WINDOW // 2))
        equal = np.zeros((rows.stop - rows.start, around.stop - around.start), np.uint8)
        for i in range(SIGNATURE):
            equal += values[rows, i, None] == values[None, around, i]
        own = np.arange(len(equal))
        equal[own, own + rows.start - around.start] = 0
        more = ids[rows][(n > WINDOW) | ((equal >= MIN_AGREEMENT).sum(axis=1) > PASSED_ON)]
        yield more, more, np.zeros(len(more), np.uint8)
        top = min(PASSED_ON, equal.shape[1])
        best = np.argpartition(-equal.astype(np.int16), top - 1, axis=1)[:, :top]
        agreed = np.take_along_axis(equal, best, axis=1)
        row, column = np.nonzero(agreed >= MIN_AGREEMENT)
        yield ids[rows][row], ids[around][best[row, column]], agreed[row, column]


def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate links from one sorted stretch of an order: rows of ordinal, turned signature and id.

    A region that goes on in the next batch is carried over, up to the window
    that later members need. The first and the last region may go on in another
    stretch, so their members come linked to themselves, too.
    """
    head = 1 + 4 * MIN_DEPTH
    carried_rows, carried_ids = np.zeros((0, head + SIGNATURE), np.uint8), np.zeros(0, np.int64)

    def links(rows: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero(np.any(rows[1:, :head] != rows[:-1, :head], axis=1)) + 1
        bounds = np.concatenate([[0], edges, [len(rows)]])
        found = [link for a, b in zip(bounds[:-1], bounds[1:]) if b - a > 1 for link in _alike(rows[a:b, head:], ids[a:b])]
        a, b, agreed = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in range(3))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(agreed.astype(np.int32))], ["a", "b", "agreed"])

    def at_edge(rows: np.ndarray, ids: np.ndarray, edge: int) -> pa.RecordBatch:
        own = pa.array(ids[np.all(rows[:, :head] == rows[edge, :head], axis=1)])
        return pa.RecordBatch.from_arrays([own, own, pa.array(np.zeros(len(own), np.int32))], ["a", "b", "agreed"])

    begun = False
    for batch in batches:
        if not batch.num_rows:
            continue
        turned_rows = np.frombuffer(b"".join(batch.column("turned").to_pylist()), np.uint8).reshape(batch.num_rows, -1)
        rows = np.column_stack([np.asarray(batch.column("ordinal")).astype(np.uint8), turned_rows])
        rows, ids = np.concatenate([carried_rows, rows]), np.concatenate([carried_ids, np.asarray(batch.column("id"))])
        if not begun:
            yield at_edge(rows, ids, 0)
            begun = True
        open_region = int(np.argmax(np.all(rows[:, :head] == rows[-1, :head], axis=1)))
        if len(rows) - open_region > 4 * WINDOW:
            yield links(rows, ids)
            open_region = len(rows) - WINDOW
        elif open_region:
            yield links(rows[:open_region], ids[:open_region])
        carried_rows, carried_ids = rows[open_region:], ids[open_region:]
    if len(carried_ids):
        yield at_edge(carried_rows, carried_ids, -1)
        yield links(carried_rows, carried_ids)


def _confirmed(links: DataFrame, sets: DataFrame) -> DataFrame:
    """The links whose full shingle sets are similar enough."""
    def side(name: str) -> DataFrame:
        return sets.select(F.col("id").alias(name), F.col("shingles").alias(f"{name}_set"))

    shared = F.size(F.array_intersect("a_set", "b_set"))
    total = F.size("a_set") + F.size("b_set") - shared
    both = links.join(side("a"), "a").join(side("b"), "b")
    return both.where(100 * shared >= MIN_PERCENT * total).select("a", "b")


def _shingles_of(documents: DataFrame, classes: DataFrame, links: DataFrame) -> DataFrame:
    """The shingle sets (node, shingles) of the classes that links (a, b) name."""
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    ends = classes.select("set_key", "id", "node").join(nodes, "node", "left_semi").checkpoint()
    texts = lookup_join(documents, ends.select("id").distinct(), ["id"], "left_semi",
                        max_broadcast_rows=MAX_BROADCAST_IDS, salt_from=["id"])
    # An id may have other texts too; those have other keys.
    sets = texts.select(keyed_shingles("text").alias("s")).select("s.*").dropDuplicates(["set_key"])
    return sets.join(ends, "set_key").select(F.col("node").alias("id"), "shingles").checkpoint()


def _common_shingles(sets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that are common in a sample, sorted, and their ranks by count from 1 on."""
    sampled = sets.sample(SAMPLE_SHARE, seed=1).select(F.explode("shingles").alias("shingle"))
    counts = sampled.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").checkpoint()
    total = counts.agg(F.sum("n")).first()[0] or 0
    rows = counts.where(F.col("n") >= max(MIN_SAMPLED, MIN_SAMPLED_SHARE * total)).toArrow().sort_by("shingle")
    ranks = np.empty(len(rows), np.int64)
    ranks[np.argsort(np.asarray(rows["n"]), kind="stable")] = np.arange(1, len(rows) + 1)
    return np.asarray(rows["shingle"]).astype(_U64), ranks


def _rarest_of(order) -> Column:
    @arrow_udf(ArrayType(LongType()))
    def first(sets: pa.Array) -> pa.Array:
        lengths = np.asarray(sets.value_lengths()).astype(np.int64)
        found, kept = rarest(np.asarray(sets.flatten()).astype(_U64), np.concatenate([[0], np.cumsum(lengths)]), *order.value)
        offsets = np.concatenate([[0], np.cumsum(kept)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.astype(np.int64)))

    return first("shingles")


def _missed(sets: DataFrame, components: DataFrame) -> DataFrame:
    """All pairs (a, b) of different components that can be similar enough by their rarest shingles.

    Similar sets have similar sizes, and the shingles before their first common
    one bound what they can share. So a shingle's place in the larger set tells
    which sizes the smaller one can have, and only those are joined.
    """
    order = sets.sparkSession.sparkContext.broadcast(_common_shingles(sets))
    firsts = sets.select(F.col("id").alias("node"), F.size("shingles").cast("long").alias("n"), _rarest_of(order).alias("rarest"))
    rooted = firsts.join(components, "node", "left").select("node", F.coalesce("component", "node").alias("root"), "n", "rarest").checkpoint()
    places = rooted.select("node", "root", "n", F.posexplode("rarest").alias("place", "shingle"))
    met = (places.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high"))
           .where("low < high").select("shingle").checkpoint())
    met = F.broadcast(met) if met.count() <= MAX_BROADCAST_IDS else met
    places = places.join(met, "shingle", "left_semi").checkpoint()

    whole = 100 + MIN_PERCENT

    def size_class(size: str) -> Column:
        return F.floor(20 * F.log(F.expr(size))).cast("int")

    most = f"least(n, (100 * n - {whole} * place) div {MIN_PERCENT})"
    least = f"({MIN_PERCENT} * n + 99) div 100"
    larger = places.where(f"{most} >= {least}").withColumn("size", F.explode(F.sequence(size_class(least), size_class(most))))
    smaller = places.where(f"(100 * n - {whole} * place) div {MIN_PERCENT} >= n").withColumn("size", size_class("n"))

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("shingle", "size", F.col("root").alias(f"{name}_root"), F.col("node").alias(name),
                           F.col("n").alias(f"{name}_n"), (F.col("n") - F.col("place")).alias(f"{name}_left"))

    a, b = side(larger, "a"), side(smaller, "b")
    # Components meet first, so that members of the same one never do.
    roots = (a.select("shingle", "size", "a_root").distinct().join(b.select("shingle", "size", "b_root").distinct(), ["shingle", "size"])
             .where("a_root <> b_root"))
    pairs = (roots.join(a, ["shingle", "size", "a_root"]).join(b, ["shingle", "size", "b_root"])
             .where("a_n > b_n OR (a_n = b_n AND a < b)")
             .where(f"{whole} * least(a_left, b_left) >= {MIN_PERCENT} * (a_n + b_n)"))
    # What they share up to the last common place, and at most all that is left after it.
    possible = pairs.groupBy("a", "b", "a_n", "b_n").agg((F.count("*") + F.min(F.least("a_left", "b_left")) - 1).alias("shared"))
    return possible.where(f"{whole} * shared >= {MIN_PERCENT} * (a_n + b_n)").select("a", "b").checkpoint()


def _grouped(documents: DataFrame) -> DataFrame:
    """The groups of documents (id, text), a row each: id, set_key, n_shingles, component_id and kept."""
    ensure_checkpoint_dir(documents.sparkSession)
    described = documents.select("id", F.monotonically_increasing_id().alias("row"), describe("text").alias("d"))
    described = described.select("id", "row", "d.*").checkpoint()
    # A class is known by the number of its first row, as an id may have rows in several classes.
    classes = (described.where("set_key IS NOT NULL AND id IS NOT NULL").groupBy("set_key")
               .agg(F.min(F.struct("id", "row")).alias("lowest"), F.first("signature").alias("signature"))
               .select("set_key", "lowest.id", F.col("lowest.row").alias("node"), "signature"))
    orders = classes.select(F.col("node").alias("id"), F.posexplode(turned("signature")).alias("ordinal", "turned"))
    ranged = orders.repartitionByRange("ordinal", "turned").sortWithinPartitions("ordinal", "turned", "id")
    found = (ranged.mapInArrow(neighbours, "a long, b long, agreed int")
             .groupBy("a", "b").agg(F.max("agreed").alias("agreed")).checkpoint())
    sets = _shingles_of(documents, classes, found)
    links, unsure = found.where("a <> b"), found.where("a = b").select(F.col("a").alias("id"))

    each_way = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"), "agreed"))
    best = each_way.groupBy("a").agg(F.max(F.struct("agreed", F.col("b").alias("other"))).alias("m"))
    best = best.select(F.least("a", "m.other").alias("a"), F.greatest("a", "m.other").alias("b")).distinct()
    first = _confirmed(best, sets).checkpoint()
    joined = connected_components(first)

    def root(name: str) -> DataFrame:
        return joined.select(F.col("node").alias(name), F.col("component").alias(f"{name}_root"))

    apart = (links.join(best, ["a", "b"], "left_anti").join(root("a"), "a", "left").join(root("b"), "b", "left")
             .where(F.coalesce("a_root", "a") != F.coalesce("b_root", "b")).select("a", "b"))
    confirmed = first.unionByName(_confirmed(apart, sets)).checkpoint()
    components = connected_components(confirmed)
    more = _confirmed(_missed(sets.join(unsure, "id", "left_semi"), components), sets).checkpoint()
    if not more.isEmpty():
        components = connected_components(confirmed.unionByName(more))

    # The lowest node of a component isn't in its own list.
    components = components.unionByName(components.select(F.col("component").alias("node"), "component").distinct())
    # The row to keep of each component is the first one with its lowest id.
    linked = classes.select("id", "node").join(components, "node")
    lowest = linked.groupBy("component").agg(F.min(F.struct("id", "node")).alias("lowest"))
    of_class = (classes.select("set_key", "id", "node").join(components.join(lowest, "component"), "node", "left")
                .select("set_key", F.coalesce("lowest", F.struct("id", "node")).alias("lowest")))
    has_id = F.col("id").isNotNull()
    return described.drop("signature").join(of_class, "set_key", "left").select(
        "id", "set_key", "n_shingles",
        F.when(has_id, F.coalesce("lowest.id", "id")).alias("component_id"),
        F.coalesce(F.when(has_id, F.col("row") == F.col("lowest.node")), F.lit(True)).alias("kept"))


def near_duplicate_groups(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's shingle count and near-duplicate component.

    Returns (id, n_shingles, component_id, kept): the component is the lowest
    id that links lead to, the document's own if it has none; kept marks one
    row with that id. Missing texts and texts without words have no shingles
    and no links. Rows that repeat an id are documents like any others, with
    the same text or not. A row without an id has no component and is kept.
    """
    groups = _grouped(documents.select(F.col(id).alias("id"), F.col(text).alias("text")))
    return groups.select(F.col("id").alias(id), "n_shingles", "component_id", "kept")


def without_near_duplicates(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near-duplicates, and those without any; all columns stay."""
    groups = _grouped(documents.select(F.col(id).alias("id"), F.col(text).alias("text"))).checkpoint()
    dropped = groups.where("NOT kept").select("id").distinct()
    # Whole rows are one column here, so that no column of theirs can clash with another.
    rows = documents.select(F.struct("*").alias("document"), F.col(id).alias("id"))
    others = rows.join(dropped, "id", "left_anti").select("document.*")
    # Ids with rows of both kinds: there the text decides, and one row of each kept text stays.
    mixed = groups.where("kept").join(dropped, "id").select("id", F.col("set_key").alias("kept_key")).distinct().checkpoint()
    if mixed.isEmpty():
        return others
    keyed = documents.select(F.struct("*").alias("document"), F.col(id).alias("id"), keyed_shingles(text)["set_key"].alias("set_key"))
    again = keyed.join(mixed.withColumnRenamed("id", "kept_id"), (F.col("id") == F.col("kept_id")) & F.col("set_key").eqNullSafe(F.col("kept_key")), "left_semi")
    once = again.where("set_key IS NOT NULL").dropDuplicates(["id", "set_key"])
    return others.unionByName(once.unionByName(again.where("set_key IS NULL")).select("document.*"))
