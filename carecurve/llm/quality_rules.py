"""Quality rules: text statistics and the perplexity of a character model.

Spark counts the character n-grams of all documents, per language. They make a
modified Kneser-Ney model for each language. A document is rejected if its
perplexity lies outside its language's band, which the perplexities of all
documents of the language set: text that is too surprising is junk, text that is
too predictable repeats itself.

A text must not vouch for itself, so one occurrence of every n-gram is taken
off: an n-gram that occurs nowhere else counts as never seen.

Every n-gram counts. The model is made in parts: n-grams with the same middle
character share their contexts, so a task needs only these, and the language's
single characters. The few n-grams that make up most of all text are
looked up in memory, the others by a join.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from carecurve.llm.text_arrays import Chunk, byte_chunks, mix, runs, span_hashes, to_code_points, words
from carecurve.session import ensure_checkpoint_dir

ORDER = 3
#: Every Unicode character has a code of its own; three of them fit in a 64-bit integer.
SYMBOL_BITS = 21
#: N-grams that are at least this share of all text are looked up in memory: at most 2 million,
#: however large the corpus. Rarer ones are joined.
COMMON_SHARE = 5e-7
#: A language's model is made in so many parts.
MODEL_PARTS = 64
#: A band reaches from the median down and up by so many times the distance of
#: the quartile there. Above it is wider: numbers, names and quotes in another
#: language make good text more surprising, but nothing makes it predictable.
BAND_BELOW = 8.0
BAND_ABOVE = 24.0
#: Quartiles count as at least this far from the median, for languages with few or like documents.
MIN_SPREAD = 0.04
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"


def ngram_codes(characters: Chunk) -> np.ndarray:
    """The code of the n-gram that ends at each character; a text begins as if after line ends."""
    own = characters.data.astype(np.int64)
    codes = own.copy()
    starts = characters.offsets[:-1]
    for back in range(1, ORDER):
        before = np.full(len(own), 10, np.int64)
        before[back:] = own[:len(own) - back]
        for place in range(back):
            early = starts + place
            before[early[early < characters.offsets[1:]]] = 10
        codes |= before << (back * SYMBOL_BITS)
    return codes


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch.column("group")).to_pylist():
            for chunk in byte_chunks(batch.column("text").filter(pc.equal(batch.column("group"), language))):
                codes, counts = np.unique(ngram_codes(to_code_points(chunk)), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(codes), pa.string()), pa.array(codes), pa.array(counts)],
                                                 ["group", "code", "count"])


class KneserNey:
    """Interpolated modified Kneser-Ney probabilities, as sorted arrays of n-gram codes per order."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray, characters: tuple[np.ndarray, np.ndarray] | None = None,
                 discounts: list[np.ndarray] | None = None):
        """``codes``: distinct n-grams of the highest order, sorted; ``counts``: how often each occurs.

        If these are all n-grams with some middle characters, not all of a
        language, ``characters`` has the language's single characters with the
        number of different ones before each, and ``discounts`` those of every order.
        """
        levels = [(codes.astype(np.int64), counts.astype(float))]
        for order in range(ORDER - 1, 0, -1):
            # A shorter n-gram counts as often as it follows another symbol.
            shorter, kinds = np.unique(levels[0][0] & ((1 << order * SYMBOL_BITS) - 1), return_counts=True)
            levels.insert(0, (shorter, kinds.astype(float)))
        if characters is not None:
            levels[0] = characters
        self.levels = []
        for order, (codes, counts) in enumerate(levels):
            contexts, place = np.unique(codes >> SYMBOL_BITS, return_inverse=True)
            total = np.bincount(place, counts)
            known = self.discounts([np.sum(counts == i) for i in range(1, 5)]) if discounts is None else discounts[order]
            cut = known[np.minimum(counts, 3).astype(int)]
            left = np.bincount(place, cut) / total
            own = (counts - cut) / total[place] + left[place] * self.probability(
                codes & ((1 << len(self.levels) * SYMBOL_BITS) - 1), len(self.levels))
            self.levels.append((codes, own, contexts, left))

    @staticmethod
    def discounts(seen: Sequence[int]) -> np.ndarray:
        """Discounts of n-grams seen 0, 1, 2 and more times, from how many were seen 1 to 4 times."""
        n = [1, *(max(1, int(number)) for number in seen)]
        y = n[1] / (n[1] + 2 * n[2])
        raw = [0, 1 - 2 * y * n[2] / n[1], 2 - 3 * y * n[3] / n[2], 3 - 4 * y * n[4] / n[3]]
        return np.array([0.0] + [min(max(d, 0.05), i - 0.05) for i, d in enumerate(raw)][1:])

    def probability(self, codes: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Probability of each n-gram's last symbol after the ones before it."""
        if order == 0:
            return np.full(len(codes), 1 / (1 << SYMBOL_BITS))
        known, own, contexts, left = self.levels[order - 1]
        if not len(known):
            return self.probability(codes & ((1 << (order - 1) * SYMBOL_BITS) - 1), order - 1)
        at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
        result, missing = own[at], known[at] != codes
        rest = codes[missing]
        place = np.minimum(np.searchsorted(contexts, rest >> SYMBOL_BITS), len(contexts) - 1)
        weight = np.where(contexts[place] == rest >> SYMBOL_BITS, left[place], 1.0)
        result[missing] = weight * self.probability(rest & ((1 << (order - 1) * SYMBOL_BITS) - 1), order - 1)
        return result


def fit_perplexity(documents: DataFrame) -> DataFrame:
    """Every n-gram of (group, text) with its count and surprise, the negative log probability by its group's model."""
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    middle = F.shiftright("code", SYMBOL_BITS).bitwiseAND((1 << SYMBOL_BITS) - 1)
    counted = (documents.mapInArrow(_count_ngrams, "group string, code long, count long")
               .groupBy("group", (middle % MODEL_PARTS).alias("part"), "code").agg(F.sum("count").alias("count")).checkpoint())

    def how_many(count: Column) -> Column:
        return F.array(*[F.count_if(count == i) for i in range(1, ORDER + 2)])

    seen = counted.where("count > 1")
    pairs = seen.groupBy("group", F.col("code").bitwiseAND((1 << 2 * SYMBOL_BITS) - 1).alias("code")).agg(F.count("*").alias("kinds"))
    singles = (pairs.groupBy("group", F.col("code").bitwiseAND((1 << SYMBOL_BITS) - 1).alias("code"))
               .agg(F.count("*").alias("kinds")).toArrow().sort_by([("group", "ascending"), ("code", "ascending")]))
    of_pairs = {row["group"]: row["n"] for row in pairs.groupBy("group").agg(how_many(F.col("kinds")).alias("n")).collect()}
    of_triples = {row["group"]: row["n"] for row in seen.groupBy("group").agg(how_many(F.col("count") - 1).alias("n")).collect()}
    languages = {}
    for group in of_triples:
        own = singles.filter(pc.equal(singles["group"], group))
        kinds = np.asarray(own["kinds"]).astype(float)
        languages[group] = (np.asarray(own["code"]), kinds), [KneserNey.discounts(n) for n in (
            [np.sum(kinds == i) for i in range(1, 5)], of_pairs[group], of_triples[group])]
    shared = spark.sparkContext.broadcast(languages)

    def surprises(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("code")
        codes, counts = np.asarray(rows["code"]), np.asarray(rows["count"])
        nothing = np.zeros(0, np.int64)
        characters, discounts = shared.value.get(rows["group"][0].as_py(), ((nothing, nothing), [KneserNey.discounts([0] * 4)] * ORDER))
        # One occurrence is taken off, so that no text vouches for itself.
        model = KneserNey(codes[counts > 1], counts[counts > 1] - 1, characters, discounts)
        return rows.select(["group", "code", "count"]).append_column("surprise", pa.array(-np.log(model.probability(codes))))

    return (counted.groupBy("group", "part")
            .applyInArrow(surprises, "group string, code long, count long, surprise double").checkpoint())


def text_statistics(chunk: Chunk) -> dict[str, np.ndarray]:
    """Counts per text: words, characters in words, symbols, repeated lines, and words in repeated windows of three."""
    texts = len(chunk.offsets) - 1

    def per_text(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marks)])[chunk.offsets])

    starts, ends = words(chunk)
    bounds = np.searchsorted(starts, chunk.offsets)
    owner = np.repeat(np.arange(texts), np.diff(bounds))
    space = (chunk.data == 32) | ((chunk.data >= 9) & (chunk.data <= 13))
    line_starts, line_ends = runs(chunk.data != 10, chunk.offsets)
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    line_owner = chunk.owner(line_starts)
    lines = mix(span_hashes(chunk.data, line_starts, line_ends) ^ mix(line_owner.astype(np.uint64) + np.uint64(1)))
    first_lines = np.unique(lines, return_index=True)[1]

    hashes = span_hashes(chunk.data, starts, ends)
    repeated = np.zeros(len(starts), bool)
    if len(starts) > 2:
        windows = np.flatnonzero(owner[2:] == owner[:-2])
        keys = mix(owner[windows].astype(np.uint64) + np.uint64(1))
        for i in range(3):
            keys = mix(keys + hashes[windows + i])
        _, place, found = np.unique(keys, return_inverse=True, return_counts=True)
        again = windows[found[place] > 1]
        for i in range(3):
            repeated[again + i] = True
    return {
        "n_words": np.diff(bounds),
        "word_chars": per_text(((chunk.data & 0xC0) != 0x80) & ~space),
        "n_symbols": per_text(np.isin(chunk.data, list(SYMBOLS))),
        "n_dup_lines": np.bincount(line_owner, minlength=texts) - np.bincount(line_owner[first_lines], minlength=texts),
        "n_repeat_words": np.bincount(owner[repeated], minlength=texts),
    }


STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measured_texts(documents: DataFrame, surprises: DataFrame) -> DataFrame:
    """(id, group, text) as id, group, the text statistics and log_perplexity per character (null for an empty text)."""
    total = surprises.agg(F.sum("count")).first()[0] or 0
    is_common = F.col("count") >= total * COMMON_SHARE
    found = surprises.where(is_common).select("group", "code", "surprise").toArrow().sort_by([("group", "ascending"), ("code", "ascending")])
    common = {}
    for group in pc.unique(found["group"]).to_pylist():
        own = found.filter(pc.equal(found["group"], group))
        common[group] = np.asarray(own["code"]), np.asarray(own["surprise"])
    shared = documents.sparkSession.sparkContext.broadcast(common)

    def look_up(group: str, codes: np.ndarray) -> np.ndarray:
        """The surprise of every n-gram; not a number for those that aren't common."""
        known, surprise = shared.value.get(group, (np.zeros(0, np.int64),) * 2)
        if not len(known):
            return np.full(len(codes), np.nan)
        distinct, place = np.unique(codes, return_inverse=True)
        at = np.minimum(np.searchsorted(known, distinct), len(known) - 1)
        return np.where(known[at] == distinct, surprise[at], np.nan)[place]

    @arrow_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
               "characters long, surprise double, rare array<long>")
    def measure(texts: pa.Array, groups: pa.Array) -> pa.Array:
        coded = groups.dictionary_encode()
        own, names = np.asarray(coded.indices), coded.dictionary.to_pylist()
        found = {name: [np.zeros(0, np.int64)] for name in (*STATISTICS, "characters", "surprise", "rare", "n_rare")}
        done = 0
        for chunk in byte_chunks(texts):
            for name, values in text_statistics(chunk).items():
                found[name].append(values)
            characters = to_code_points(chunk)
            lengths = np.diff(characters.offsets)
            language = own[done:done + len(lengths)]
            done += len(lengths)
            codes, by_character = ngram_codes(characters), np.repeat(language, lengths)
            scores = np.zeros(len(codes))
            for x in np.unique(language[lengths > 0]):
                scores[by_character == x] = look_up(names[x], codes[by_character == x])
            rare = np.isnan(scores)
            sums, some = np.zeros(len(lengths)), lengths > 0
            if some.any():
                sums[some] = np.add.reduceat(np.where(rare, 0.0, scores), characters.offsets[:-1][some])
            found["characters"].append(lengths)
            found["surprise"].append(sums)
            found["rare"].append(codes[rare])
            found["n_rare"].append(np.diff(np.concatenate([[0], np.cumsum(rare)])[characters.offsets]))
        whole = {name: np.concatenate(values) for name, values in found.items()}
        arrays = [pa.array(whole[name].astype(np.int64)) for name in (*STATISTICS, "characters")]
        ends = np.concatenate([[0], np.cumsum(whole["n_rare"])]).astype(np.int32)
        arrays += [pa.array(whole["surprise"].astype(float)), pa.ListArray.from_arrays(ends, pa.array(whole["rare"].astype(np.int64)))]
        return pa.StructArray.from_arrays(arrays, [*STATISTICS, "characters", "surprise", "rare"])

    # Ids may repeat, so rows get a number of their own.
    measured = (documents.select(F.monotonically_increasing_id().alias("row"), "id", "group", measure("text", "group").alias("m"))
                .select("row", "id", "group", "m.*").checkpoint())
    rest = (measured.select("row", "group", F.explode("rare").alias("code"))
            .join(surprises.where(~is_common).select("group", "code", "surprise"), ["group", "code"])
            .groupBy("row").agg(F.sum("surprise").alias("rest")))
    whole = F.col("surprise") + F.coalesce("rest", F.lit(0.0))
    return (measured.join(rest, "row", "left")
            .select("id", "group", *STATISTICS, F.when(F.col("characters") > 0, whole / F.col("characters")).alias("log_perplexity"))
            .checkpoint())


def base_failed() -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def perplexity_bands(measured: DataFrame) -> dict[str, tuple[float, float]]:
    """Lowest and highest log perplexity per language, from all documents that pass the base rules."""
    quartiles = F.percentile_approx("log_perplexity", [0.25, 0.5, 0.75], 10_000).alias("q")
    rows = measured.where(~base_failed()).groupBy("group").agg(quartiles).collect()
    return {r["group"]: (r["q"][1] - BAND_BELOW * max(r["q"][1] - r["q"][0], MIN_SPREAD),
                         r["q"][1] + BAND_ABOVE * max(r["q"][2] - r["q"][1], MIN_SPREAD)) for r in rows if r["q"]}


def within_rules(bands: dict[str, tuple[float, float]]) -> Column:
    """Whether a measured row passes the base rules and lies in its language's band."""
    inside = F.lit(False)
    for group, (low, high) in bands.items():
        inside = inside | ((F.col("group") == group) & F.col("log_perplexity").between(low, high))
    return ~base_failed() & F.coalesce(inside, F.lit(False))


def rule_decisions(documents: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """One row per document: id, the statistics, log_perplexity, base_failed and kept.

    A missing text is empty and fails the base rules. Texts without a language
    form a group of their own.
    """
    texts = documents.select(F.col(id).alias("id"), F.coalesce(F.col(lang), F.lit("")).alias("group"), F.col(text).alias("text"))
    measured = measured_texts(texts, fit_perplexity(texts.select("group", "text")))
    judged = measured.withColumns({"base_failed": base_failed(), "kept": within_rules(perplexity_bands(measured))})
    return judged.select(F.col("id").alias(id), *STATISTICS, "log_perplexity", "base_failed", "kept")


def documents_within_rules(documents: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The documents that the rules keep; all columns stay.

    Language and text alone decide, so documents are found again by these.
    """
    key = F.struct(F.coalesce(F.col(lang), F.lit("")).alias("lang"), F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256)).alias("digest"))
    decided = rule_decisions(documents.select(key.alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")), "key")
    passed = decided.where("kept").select(F.col("key").alias("_passed")).distinct()
    return documents.join(passed, key == F.col("_passed"), "left_semi")
