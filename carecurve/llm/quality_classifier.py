"""Quality selection by importance resampling on hashed n-grams.

Two generative models of hashed byte n-grams give each document a log weight:
its probability as target text (labelled good) over its probability as raw
text. An n-gram counts once per document, however often it is repeated. Raw text is a mixture of the labelled groups, each with a model of its
own, so a document of mostly ordinary words that also holds the words of a bad
group is still told apart. Documents are then drawn without replacement by
weight: the Gumbel top-k trick adds noise to the log weights and keeps the k
highest, where k is the number of documents that are more likely target text
than not.

The models are fitted on at most ``MAX_LABELLED`` labelled documents; every
document is scored, whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from carecurve.llm.text_arrays import Chunk, byte_chunks
from carecurve.session import ensure_checkpoint_dir

NGRAM_BYTES = 4
#: With at most 4096 texts in a chunk, text and bucket fit in 32 bits together.
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
MAX_LABELLED = 50_000
#: A group's rates are drawn towards those of all labelled text as if so many
#: more of its documents had held each n-gram at the common rate.
PRIOR_COUNT = 5.0
#: Log rates this close to 0 count as 0. The n-grams of a text aren't
#: independent: many faint signs of one language or topic would add up.
FAINT_RATE = 1.0
SEED = 17


def ngram_buckets(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of each text's byte n-grams, and where those of each text begin."""
    data, texts = chunk.data.astype(np.uint32), len(chunk.offsets) - 1
    codes = np.zeros(max(0, len(data) - NGRAM_BYTES + 1), np.uint32)
    for i in range(NGRAM_BYTES):
        codes = codes << np.uint32(8) | data[i:i + len(codes)]
    buckets = (codes * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)
    owner = np.repeat(np.arange(texts, dtype=np.uint32), np.diff(chunk.offsets))
    inside = owner[:len(codes)] == owner[NGRAM_BYTES - 1:]
    keys = np.unique(owner[:len(codes)][inside] << np.uint32(BUCKET_BITS) | buckets[inside])
    begins = np.searchsorted(keys, np.arange(texts + 1, dtype=np.uint64) << np.uint64(BUCKET_BITS))
    return keys & np.uint32(BUCKETS - 1), begins


def _count_groups(batches):
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        groups = np.asarray(batch.column("group"))
        for group in np.unique(groups):
            counts = totals.setdefault(int(group), np.zeros(BUCKETS, np.int64))
            for chunk in byte_chunks(batch.column("text").filter(pa.array(groups == group))):
                counts += np.bincount(ngram_buckets(chunk)[0], minlength=BUCKETS)
    for group, counts in totals.items():
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(found), group)), pa.array(found), pa.array(counts[found])], ["group", "bucket", "count"])


class QualityModel:
    """Log rates of the n-gram buckets in each labelled group, relative to all labelled text, and the groups' shares of raw text."""

    def __init__(self, rates: np.ndarray, shares: np.ndarray, target: int | None):
        self.rates, self.shares, self.target = rates, shares, target

    @classmethod
    def fit(cls, documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> "QualityModel":
        """Fit on labelled documents: target text has quality 1 and isn't toxic.

        Rows whose labels are missing don't count. Without target documents, or
        with nothing else, the model gives every document the same weight.
        """
        group = (F.when(F.col("quality") > 0, 0).otherwise(1) + F.when(F.col("toxic") > 0, 2).otherwise(0)).cast("long")
        chosen = (labels.dropna(subset=["doc_id", "quality", "toxic"]).dropDuplicates(["doc_id"])
                  .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
                  .select(F.col("doc_id").alias("_labelled"), group.alias("group")).checkpoint())
        shares = {r["group"]: r["count"] for r in chosen.groupBy("group").count().collect()}
        if 0 not in shares or len(shares) < 2:
            return cls(np.zeros((0, BUCKETS), np.float32), np.ones(1), None)
        texts = documents.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_labelled"))
        # At most one number per group and bucket reaches the driver.
        counted = (texts.select("group", "text").mapInArrow(_count_groups, "group long, bucket long, count long")
                   .groupBy("group", "bucket").agg(F.sum("count").alias("count")).toArrow())
        order = sorted(shares)
        counts = np.zeros((len(order), BUCKETS))
        rows = np.searchsorted(order, np.asarray(counted.column("group").combine_chunks()))
        counts[rows, np.asarray(counted.column("bucket").combine_chunks())] = np.asarray(counted.column("count").combine_chunks())
        numbers = np.array([shares[g] for g in order], float)
        expected = counts.sum(axis=0) * (numbers / numbers.sum())[:, None]
        rates = np.log((counts + PRIOR_COUNT) / (expected + PRIOR_COUNT))
        rates = np.sign(rates) * np.maximum(np.abs(rates) - FAINT_RATE, 0)
        return cls(rates.astype(np.float32), numbers / numbers.sum(), order.index(0))

    @property
    def target_share(self) -> float:
        """Share of target documents among the labelled ones."""
        return 1.0 if self.target is None else float(self.shares[self.target])

    def log_weight(self, text: Column | str) -> Column:
        """Log of a text's probability as target text over that as raw text; a missing text is empty and has 0."""
        rates, shares, target = self.rates, self.shares, self.target

        @arrow_udf("double")
        def log_weight(texts: pa.Array) -> pa.Array:
            weights = [np.zeros(0)]
            for chunk in byte_chunks(texts):
                scores = np.zeros((len(shares), len(chunk.offsets) - 1))
                if target is None:
                    weights.append(scores[0])
                    continue
                buckets, begins = ngram_buckets(chunk)
                some = np.diff(begins) > 0
                for g, rate in enumerate(rates):
                    if some.any():
                        scores[g, some] = np.add.reduceat(rate[buckets], begins[:-1][some], dtype=np.float64)
                mixed = scores + np.log(shares)[:, None]
                top = mixed.max(axis=0)
                weights.append(scores[target] - top - np.log(np.exp(mixed - top).sum(axis=0)))
            return pa.array(np.concatenate(weights))

        return log_weight(text)


def drawn_score(log_weight: Column, id: Column, seed: int = SEED) -> Column:
    """The log weight with Gumbel noise that depends only on the row's id and ``seed``."""
    uniform = (F.pmod(F.xxhash64(id, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return log_weight - F.log(-F.log(uniform))


def top_k_cut(scores: DataFrame, score: str, k: int, passes: int = 4, bins: int = 4096) -> float:
    """The score from which on at least ``k`` rows lie, by counting in ever finer bins.

    Rows closer to the cut than the last bin's width count as tied and stay
    together. No row is sorted or sent to the driver.
    """
    low, high = scores.agg(F.min(score), F.max(score)).first()
    if low is None or k >= scores.count():
        return float("-inf")
    above = 0
    for _ in range(passes):
        width = (high - low) / bins
        if width <= 0 or low + width == low:
            break
        place = F.least(F.floor((F.col(score) - low) / width), F.lit(bins - 1))
        inside = scores.where((F.col(score) >= low) & (F.col(score) <= high)).groupBy(place.alias("bin")).count()
        for row in sorted(inside.collect(), key=lambda r: -r["bin"]):
            if above + row["count"] >= k:
                break
            above += row["count"]
        low, high = low + row["bin"] * width, low + (row["bin"] + 1) * width
    return low


def quality_scores(documents: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text") -> tuple[DataFrame, QualityModel, float]:
    """Every document's log weight and drawn score, with the model and the cut that they lead to."""
    ensure_checkpoint_dir(documents.sparkSession)
    model = QualityModel.fit(documents.select(F.col(id).alias("doc_id"), F.col(text).alias("text")), labels)
    scores = documents.select(F.col(id).alias(id), model.log_weight(text).alias("log_weight"))
    scores = scores.withColumn("drawn_score", drawn_score(F.col("log_weight"), F.col(id))).checkpoint()
    k = scores.where(F.exp("log_weight") * model.target_share >= 0.5).count()
    return scores, model, top_k_cut(scores, "drawn_score", k)


def quality_decisions(documents: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: id, log_weight, drawn_score and kept."""
    scores, _, cut = quality_scores(documents, labels, id, text)
    return scores.withColumn("kept", F.col("drawn_score") >= cut)


def good_documents(documents: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that are drawn; all columns stay. Texts are scored again instead of shuffled."""
    _, model, cut = quality_scores(documents, labels, id, text)
    return documents.where(drawn_score(model.log_weight(text), F.col(id)) >= cut - 1e-9)
