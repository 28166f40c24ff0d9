"""Word probabilities of texts by a hierarchical Pitman-Yor model over all words.

Each preceding word has a restaurant in which the words after it are seated, and
all restaurants share one parent, so a word not seen in a context falls back to
how many contexts have it. Tables are sampled by Gibbs sweeps of the
Chinese-restaurant process; predictive probabilities are made from averages over
the sweeps after burn-in.

Every occurrence of a word goes to one bucket: words are dealt by their hash and
frequent ones also by the word before them, so no bucket outgrows a task. A
bucket is stored as one row of sorted arrays, and each pass over the buckets
seats its words again, knowing how many tables all buckets opened in each
restaurant in the pass before. No vocabulary leaves the cluster. What all tasks
share has a fixed size: the state of ``RESTAURANTS`` restaurants, which the
preceding words choose by hash (rare ones may meet in one), and the words too
frequent for a bucket, at most ``MAX_FREQUENT``.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StructField, StructType

from carecurve.llm.text_arrays import Chunk, byte_chunks, lower_ascii, mix, release_memory, span_hashes, words
from carecurve.session import ensure_checkpoint_dir, shared_root

RESTAURANT_BITS = 20
RESTAURANTS = 1 << RESTAURANT_BITS
#: The restaurants' states are added up in so many blocks.
BLOCKS = 64
BUCKET_TOKENS = 2_000_000
MAX_FREQUENT = 1 << 17
#: At most 4096 texts are in a chunk.
TEXT_BITS = 12
PASSES, SWEEPS, BURN_IN = 2, 6, 2
STRENGTH = 0.1
#: The hash that stands for the end of a text. No word has it but by chance of one in 2**64.
END = 1
SEED = 11


def tokens(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of each text with one end after them, and where each text begins."""
    starts, ends = words(chunk)
    hashes = span_hashes(lower_ascii(chunk.data), starts, ends).astype(np.int64)
    bounds = np.searchsorted(starts, chunk.offsets)
    return np.insert(hashes, bounds[1:], END), bounds + np.arange(len(bounds))


def restaurant(before: np.ndarray) -> np.ndarray:
    """The restaurant of each preceding word."""
    return (mix(before.astype(np.uint64)) >> np.uint64(64 - RESTAURANT_BITS)).astype(np.int64)


def place_in(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Where each value lies in the sorted array ``known``; its length for a value that isn't there."""
    at = np.searchsorted(known, values)
    if not len(known):
        return at
    return np.where(known[np.minimum(at, len(known) - 1)] == values, at, len(known))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in training texts, and in all."""
    for batch in batches:
        trained, done = ~np.asarray(batch.column("held_out").to_numpy(zero_copy_only=False), bool), 0
        for chunk in byte_chunks(batch.column("text")):
            found, begins = tokens(chunk)
            own = np.repeat(trained[done:done + len(begins) - 1], np.diff(begins))
            done += len(begins) - 1
            word, place = np.unique(found, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(word), pa.array(np.bincount(place[own], minlength=len(word))), pa.array(np.bincount(place))],
                ["word", "count", "seen"])


def _edges(*sorted_keys: np.ndarray) -> np.ndarray:
    """Where a new combination of keys begins, and the end."""
    new = np.ones(len(sorted_keys[0]) + 1, bool)
    new[1:-1] = np.any([k[1:] != k[:-1] for k in sorted_keys], axis=0)
    return np.flatnonzero(new)


def _lists(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.astype(kind.to_pandas_dtype())))


DEALT = ("bucket int, chunk long, words array<long>, runs array<int>, places array<int>, times array<int>")


def _deal(buckets: int, frequent: np.ndarray, schema: pa.Schema):
    """Rows of each chunk's occurrences by bucket, and one row that lists its texts."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = TaskContext.get().partitionId() << 24
        for batch in batches:
            held, done = np.asarray(batch.column("held_out").to_numpy(zero_copy_only=False), np.int64), 0
            for chunk in byte_chunks(batch.column("text")):
                found, begins = tokens(chunk)
                texts = len(begins) - 1
                text = np.repeat(np.arange(texts), np.diff(begins))
                before = restaurant(np.concatenate([[END], found[:-1]]))
                is_frequent = place_in(frequent, found) < len(frequent)
                bucket = (mix(found.astype(np.uint64) + np.where(is_frequent, before + 1, 0).astype(np.uint64))
                          % np.uint64(buckets)).astype(np.int64)
                place = before << TEXT_BITS | text
                order = np.lexsort((place, found, bucket))
                bucket, found, place = bucket[order], found[order], place[order]
                # Equal pairs of words in a text are one entry, words are listed once.
                entry = _edges(bucket, found, place)
                times = np.diff(entry) << 1 | held[done:done + texts][place[entry[:-1]] & ((1 << TEXT_BITS) - 1)]
                bucket, found, place = bucket[entry[:-1]], found[entry[:-1]], place[entry[:-1]]
                word, own = _edges(bucket, found), _edges(bucket)
                own_words = np.searchsorted(word, own)
                yield _filled(schema, len(own) - 1, {
                    "bucket": pa.array(bucket[own[:-1]], pa.int32()), "chunk": pa.array(np.full(len(own) - 1, key)),
                    "words": _lists(found[word[:-1]], own_words, pa.int64()), "runs": _lists(np.diff(word), own_words, pa.int32()),
                    "places": _lists(place.astype(np.uint32).view(np.int32), own, pa.int32()), "times": _lists(times, own, pa.int32())})
                one = pa.array([0, texts], pa.int32())
                yield _filled(schema, 1, {
                    "bucket": pa.array([key % buckets], pa.int32()), "chunk": pa.array([key]),
                    "ids": pa.ListArray.from_arrays(one, batch.column("id").slice(done, texts)),
                    "held": pa.ListArray.from_arrays(one, batch.column("held_out").slice(done, texts)),
                    "lengths": _lists(np.diff(begins), np.array([0, texts]), pa.int64())})
                done += texts
                key += 1

    return deal


def _filled(schema: pa.Schema, rows: int, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """A batch of ``schema`` that is null but for ``columns``."""
    return pa.RecordBatch.from_arrays(
        [columns[f.name].cast(f.type) if f.name in columns else pa.nulls(rows, f.type) for f in schema], schema=schema)


def _gather(schema: pa.Schema):
    """Make one row of each bucket's occurrences, sorted by word and restaurant; rows that list texts pass through."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = defaultdict(list)
        for batch in batches:
            lists = batch.filter(batch.column("ids").is_valid())
            if len(lists):
                yield _filled(schema, len(lists), {name: lists.column(name) for name in ("chunk", "ids", "held", "lengths")})
            rest = batch.filter(batch.column("words").is_valid())
            buckets = np.asarray(rest.column("bucket"))
            for bucket in np.unique(buckets):
                rows = rest.filter(pa.array(buckets == bucket))
                sizes = np.asarray(rows.column("places").value_lengths())
                found = np.repeat(np.asarray(rows.column("words").flatten()), np.asarray(rows.column("runs").flatten()))
                place = np.asarray(rows.column("places").flatten()).view(np.uint32)
                text = np.repeat(np.asarray(rows.column("chunk")), sizes) << TEXT_BITS | place & ((1 << TEXT_BITS) - 1)
                parts[bucket].append((found, (place >> TEXT_BITS).astype(np.int32), text, np.asarray(rows.column("times").flatten())))
        while parts:
            found, before, text, times = (np.concatenate(x) for x in zip(*parts.popitem()[1]))
            order = np.lexsort((before, found))
            found, before, times = found[order], before[order], times[order]
            texts, at = np.unique(text, return_inverse=True)
            pair = _edges(found, before)
            word = _edges(found[pair[:-1]])
            columns = {"words": found[pair[:-1]][word[:-1]], "pairs": np.diff(word), "restaurants": before[pair[:-1]],
                       "entries": np.diff(pair), "texts": texts, "at": at[order], "times": times}
            yield _filled(schema, 1, {name: _lists(x, np.array([0, len(x)]), schema.field(name).type.value_type)
                                      for name, x in columns.items()})
            del found, before, text, times, order, texts, at, pair, word, columns
            release_memory()

    return gather


STORED = ("words array<long>, pairs array<int>, restaurants array<int>, entries array<int>, texts array<long>, "
          "at array<int>, times array<int>")


def seat(customers: np.ndarray, new_table: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Sample how many tables each dish's customers sit at.

    ``new_table`` is the weight with which a customer opens another table of
    its dish: (strength + discount * tables of the restaurant) * the parent's
    probability. The first 64 customers arrive one by one, later ones in blocks
    of a 64th of those seated, whose share of new tables hardly changes meanwhile.
    """
    tables = np.minimum(customers, 1).astype(np.int64)
    active, seated = np.flatnonzero(customers > 1), 1
    while len(active):
        size = max(1, seated // 64)
        weight = new_table[active]
        share = weight / (weight + seated - discount * tables[active])
        arriving = np.minimum(size, customers[active] - seated)
        tables[active] += random.random(len(active)) < share if size == 1 else random.binomial(arriving, share)
        seated += size
        active = active[customers[active] > seated]
    return tables


class State(NamedTuple):
    """What one pass over all buckets leaves for the next one."""

    discount: float
    parent_discount: float
    #: Tables per restaurant.
    tables: np.ndarray
    #: Customers and tables of the parent, in all and by frequent word.
    sent: float
    parent_tables: float
    frequent_sent: np.ndarray
    frequent_tables: np.ndarray
    #: One over the number of words, with one for all unknown ones.
    base: float

    def parent(self, sent: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """The parent's probability of words with these customers and tables."""
        shared = (STRENGTH + self.parent_discount * self.parent_tables) * self.base
        return (sent - self.parent_discount * tables + shared) / (self.sent + STRENGTH)


class Bucket:
    """The occurrences of one bucket's words."""

    def __init__(self, row: pa.RecordBatch, frequent: np.ndarray):
        def values(name: str) -> np.ndarray:
            return np.asarray(row.column(name).flatten())

        self.words, self.restaurants, self.entries = values("words"), values("restaurants"), values("entries")
        self.word = np.repeat(np.arange(len(self.words)), values("pairs"))
        times = values("times")
        trained = np.where(times & 1, 0, times >> 1)
        self.counts = np.add.reduceat(trained, np.cumsum(self.entries) - self.entries)
        self.frequent = place_in(frequent, self.words)
        self.is_frequent = self.frequent < len(frequent)

    def per_word(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.word, values, len(self.words))

    def seatings(self, state: State) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tables of each pair, and customers and tables of each word in the parent, averaged over the sweeps.

        The same state gives the same samples, so a later pass can make them again.
        """
        random = np.random.default_rng([SEED, int(self.words[0]) & 0xFFFFFFFF, len(self.word)])
        opening = STRENGTH + state.discount * state.tables[self.restaurants]
        frequent = self.frequent[self.is_frequent]
        tables = np.minimum(self.counts, 1)
        above = np.zeros(len(self.words))
        sums = [np.zeros(len(self.word)), np.zeros(len(self.words)), np.zeros(len(self.words))]
        for sweep in range(SWEEPS):
            sent = self.per_word(tables)
            above = seat(sent.astype(np.int64), np.full(len(sent), (STRENGTH + state.parent_discount * state.parent_tables) * state.base),
                         state.parent_discount, random)
            chance = state.parent(sent, above)
            # A frequent word's customers are in many buckets.
            chance[self.is_frequent] = state.parent(state.frequent_sent[frequent], state.frequent_tables[frequent])
            tables = seat(self.counts, opening * chance[self.word], state.discount, random)
            if sweep >= BURN_IN:
                for total, values in zip(sums, (tables, self.per_word(tables), above)):
                    total += values / (SWEEPS - BURN_IN)
        return tuple(sums)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1)
            release_memory()


TOTALS = "block int, at array<int>, customers array<double>, tables array<double>"


def _survey(shared) -> Callable:
    """Sums of customers and tables: blocks of restaurants, then the frequent words (-1), then everything else (-2)."""
    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, state = shared.value
        customers, opened = np.zeros(RESTAURANTS), np.zeros(RESTAURANTS)
        sent, seen, rest = np.zeros(len(frequent)), np.zeros(len(frequent)), np.zeros((2, 3))
        for row in _rows(batches):
            bucket = Bucket(row, frequent)
            if state is None:
                # At first each pair has one table; how many occur once and twice gives the discounts.
                tables = np.minimum(bucket.counts, 1)
                own, above = bucket.per_word(tables), np.minimum(bucket.per_word(tables), 1)
                rest[:, 1] += np.sum(bucket.counts == 1), np.sum(bucket.counts == 2)
                rest[:, 2] += np.sum(own == 1), np.sum(own == 2)
            else:
                tables, own, above = bucket.seatings(state)
            customers += np.bincount(bucket.restaurants, bucket.counts, RESTAURANTS)
            opened += np.bincount(bucket.restaurants, tables, RESTAURANTS)
            sent += np.bincount(bucket.frequent[bucket.is_frequent], own[bucket.is_frequent], len(frequent))
            rest[:, 0] += own[~bucket.is_frequent].sum(), above[~bucket.is_frequent].sum()
        size = RESTAURANTS // BLOCKS
        parts = [(b, customers[b * size:(b + 1) * size], opened[b * size:(b + 1) * size]) for b in range(BLOCKS)]
        for block, first, second in (*parts, (BLOCKS, sent, seen), (BLOCKS + 1, *rest)):
            some = np.flatnonzero((first != 0) | (second != 0))
            ends = np.array([0, len(some)])
            yield pa.RecordBatch.from_arrays(
                [pa.array([block], pa.int32()), _lists(some, ends, pa.int32()), _lists(first[some], ends, pa.float64()),
                 _lists(second[some], ends, pa.float64())], ["block", "at", "customers", "tables"])

    return survey


def _add_up(size: int):
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros((2, size)))
        for row in _rows(batches):
            total, at = sums[row.column("block")[0].as_py()], np.asarray(row.column("at").flatten())
            total[0, at] += np.asarray(row.column("customers").flatten())
            total[1, at] += np.asarray(row.column("tables").flatten())
        for block, total in sums.items():
            ends = np.array([0, size])
            yield pa.RecordBatch.from_arrays(
                [pa.array([block], pa.int32()), _lists(np.arange(size), ends, pa.int32()), _lists(total[0], ends, pa.float64()),
                 _lists(total[1], ends, pa.float64())], ["block", "at", "customers", "tables"])

    return add_up


def surveyed(buckets: DataFrame, frequent: np.ndarray, state: State | None, distinct: int) -> tuple[np.ndarray, State]:
    """Pass over all buckets: customers per restaurant, and the next state."""
    shared = buckets.sparkSession.sparkContext.broadcast((frequent, state))
    size = max(RESTAURANTS // BLOCKS, len(frequent), 3)
    # The state of all restaurants and frequent words, 20 MB at most, comes to the driver.
    rows = (buckets.mapInArrow(_survey(shared), TOTALS).repartitionById(BLOCKS + 2, F.col("block"))
            .mapInArrow(_add_up(size), TOTALS).toArrow())
    sums = {b: (np.asarray(c.values), np.asarray(t.values)) for b, c, t in zip(rows["block"].to_pylist(), rows["customers"], rows["tables"])}
    nothing = (np.zeros(size), np.zeros(size))
    parts = [sums.get(b, nothing) for b in range(BLOCKS)]
    customers, tables = (np.concatenate([p[i][:RESTAURANTS // BLOCKS] for p in parts]) for i in range(2))
    sent = sums.get(BLOCKS, nothing)[0][:len(frequent)]
    once, twice = sums.get(BLOCKS + 1, nothing)
    if state is None:
        discount, parent_discount = (float(np.clip(once[i] / max(1, once[i] + 2 * twice[i]), 0.1, 0.95)) for i in (1, 2))
        above = np.minimum(sent, 1)
    else:
        discount, parent_discount = state.discount, state.parent_discount
        opening = (STRENGTH + parent_discount * state.parent_tables) * state.base
        above = seat(np.rint(sent).astype(np.int64), np.full(len(sent), opening), parent_discount, np.random.default_rng(SEED))
    return customers, State(discount, parent_discount, tables, once[0] + sent.sum(), twice[0] + above.sum(), sent, above, 1 / (distinct + 1))


SCORED = "chunk long, places array<short>, known array<int>, base array<double>, score array<float>"


def _score(shared) -> Callable:
    """What each bucket's words add to the scores of the texts that hold them, in a row for each chunk."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, frequent_counts, customers, before, state, total = shared.value
        for row in _rows(batches):
            bucket = Bucket(row, frequent)
            tables, sent, above = bucket.seatings(before)
            at = bucket.frequent[bucket.is_frequent]
            sent[bucket.is_frequent], above[bucket.is_frequent] = state.frequent_sent[at], state.frequent_tables[at]
            counts = bucket.per_word(bucket.counts)
            counts[bucket.is_frequent] = frequent_counts[at]
            own = bucket.counts - state.discount * tables
            opening = STRENGTH + state.discount * state.tables[bucket.restaurants]
            chance = (own + opening * state.parent(sent, above)[bucket.word]) / (customers[bucket.restaurants] + STRENGTH)
            base = np.log10((counts + 0.1) * state.base / (total * state.base + 0.1))
            times, place = np.asarray(row.column("times").flatten()) >> 1, np.asarray(row.column("at").flatten())
            texts = np.asarray(row.column("texts").flatten())
            sums = [np.bincount(place, times * np.repeat(values, bucket.entries), len(texts))
                    for values in ((counts > 0)[bucket.word], base[bucket.word], np.log10(chance))]
            ends = _edges(texts >> TEXT_BITS)
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts[ends[:-1]] >> TEXT_BITS), _lists(texts & ((1 << TEXT_BITS) - 1), ends, pa.int16()),
                 _lists(sums[0], ends, pa.int32()), _lists(sums[1], ends, pa.float64()), _lists(sums[2], ends, pa.float32())],
                ["chunk", "places", "known", "base", "score"])

    return score


def _combine(schema: pa.Schema):
    """Add up the parts of each text's scores."""
    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, lists = defaultdict(lambda: np.zeros((3, 1 << TEXT_BITS))), {}
        for batch in batches:
            for i, chunk in enumerate(batch.column("chunk").to_pylist()):
                if batch.column("ids")[i].is_valid:
                    lists[chunk] = [batch.column(name)[i].values for name in ("ids", "held", "lengths")]
                    sums[chunk] = sums[chunk][:, :len(lists[chunk][0])].copy()
                else:
                    places = np.asarray(batch.column("places")[i].values)
                    for total, name in zip(sums[chunk], ("known", "base", "score")):
                        total[places] += np.asarray(batch.column(name)[i].values)
        for chunk, (ids, held, lengths) in lists.items():
            known, base, score = sums.pop(chunk)[:, :len(ids)]
            yield pa.RecordBatch.from_arrays(
                [ids.cast(schema.field(0).type), held, lengths, pa.array(known.astype(np.int64)), pa.array(base), pa.array(score)],
                schema=schema)

    return combine


def word_scores(documents: DataFrame, held_out: Column, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text with a model of the texts that aren't held out.

    Returns a row for each given one: id, held_out, n_tokens, n_known (tokens
    seen in training), train_tokens, base_score (additive smoothing) and score
    (this model), both log10 probabilities of the whole text. A missing text is
    empty: one token, the end. Ids may repeat or be missing. A text counts as
    held out where ``held_out`` is null.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    texts = documents.select(F.col(id).alias("id"), F.coalesce(held_out, F.lit(True)).alias("held_out"), F.col(text).alias("text"))
    vocabulary = (texts.select("held_out", "text").mapInArrow(_count_words, "word long, count long, seen long")
                  .groupBy("word").agg(F.sum("count").alias("count"), F.sum("seen").alias("seen")).checkpoint())
    total, distinct, seen = (x or 0 for x in vocabulary.agg(F.sum("count"), F.count_if(F.col("count") > 0), F.sum("seen")).first())
    often = vocabulary.where(F.col("seen") >= max(BUCKET_TOKENS // 8, seen // MAX_FREQUENT)).toArrow().sort_by("word")
    frequent, frequent_counts = np.asarray(often["word"]), np.asarray(often["count"])

    lists = [StructField("ids", ArrayType(texts.schema["id"].dataType)), StructField("held", ArrayType(BooleanType())),
             StructField("lengths", ArrayType(LongType()))]
    dealt = StructType(StructType.fromDDL(DEALT).fields + lists)
    stored = StructType([StructField("chunk", LongType()), *lists, *StructType.fromDDL(STORED).fields])
    buckets = 1 + seen // BUCKET_TOKENS
    folder = f"{shared_root(spark)}/words-{uuid.uuid4().hex}"
    (texts.mapInArrow(_deal(buckets, frequent, to_arrow_schema(dealt)), dealt).repartitionById(buckets, F.col("bucket"))
     .mapInArrow(_gather(to_arrow_schema(stored)), stored).write.option("compression", "zstd").parquet(folder))
    table = spark.read.schema(stored).parquet(folder)
    occurrences = table.where("words IS NOT NULL").select(*StructType.fromDDL(STORED).names)

    customers, state = surveyed(occurrences, frequent, None, distinct)
    before = state
    for _ in range(PASSES):
        before, (_, state) = state, surveyed(occurrences, frequent, state, distinct)
    shared = spark.sparkContext.broadcast((frequent, frequent_counts, customers, before, state, total))
    parts = occurrences.mapInArrow(_score(shared), SCORED)
    listed = table.where("ids IS NOT NULL").select("chunk", "ids", "held", "lengths")
    result = StructType([StructField("id", texts.schema["id"].dataType), *StructType.fromDDL(
        "held_out boolean, n_tokens long, n_known long, base_score double, score double").fields])
    scored = (listed.unionByName(parts, allowMissingColumns=True).repartition("chunk")
              .mapInArrow(_combine(to_arrow_schema(result)), result))
    return scored.select(F.col("id").alias(id), "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                         "base_score", "score")
