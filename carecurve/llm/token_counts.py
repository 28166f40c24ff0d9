"""Token counts of texts under a word-level BPE vocabulary, without making ids.

The vocabulary is a ``tokenizers`` JSON file of the kind whose normaliser
composes (NFC) and lower-cases, whose words drop white space and whose last
symbol of a word carries a word-end mark. Each word is merged pair by pair
(``pair_merging``); its count is its symbols less the merges made.

Texts are counted whole. Special strings inside a text count as one token
each, as the library does by default.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from carecurve.llm.pair_merging import SHIFT, merge_pairs, remembered
from carecurve.llm.text_arrays import byte_chunks, pre_tokens, to_code_points


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Bytes that print as themselves in Latin-1 do so; the others take, in order,
    the characters from U+0100 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def read_vocabulary(path: str) -> dict:
    """Plain values for a broadcast from a ``tokenizers`` JSON file; ``memo`` fills up in each Python worker."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    model, ids = stored["model"], stored["model"]["vocab"]
    end = model["end_of_word_suffix"] or ""
    merges = {}
    for rank, pair in enumerate(model["merges"]):
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        merges[ids[left] << SHIFT | ids[right]] = rank << SHIFT | ids[left + right]
    return {"merges": merges, "memo": [{}, {}],
            "inner": [ids[c] for c in byte_characters()], "last": [ids[c + end] for c in byte_characters()],
            "special": [t["content"] for t in stored["added_tokens"]]}


class Counter:
    """Counts the tokens of Arrow arrays with the state of ``read_vocabulary``."""

    def __init__(self, state: dict):
        self.__dict__ = state

    def count_word(self, word: bytes) -> int:
        """Tokens of one word: initial symbols less merges."""
        symbols = [self.inner[b] for b in word]
        symbols[-1] = self.last[word[-1]]
        return len(symbols) - merge_pairs(symbols, self.merges)

    def normalised(self, text: str) -> tuple[str, int]:
        """The text as the vocabulary sees it, and how many special strings were taken out of it."""
        special = 0
        if "<" in text:
            for mark in self.special:
                parts = text.split(mark)
                special += len(parts) - 1
                text = " ".join(parts)
        # Lower case of each character by itself: no word-final sigma.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower(), special

    def count(self, texts: pa.Array) -> pa.Array:
        """The number of tokens of each text; 0 for a missing one."""
        pairs = [self.normalised(text or "") for text in texts.to_pylist()]
        counts = []
        for chunk in byte_chunks(pa.array([text for text, _ in pairs], pa.large_string())):
            points = to_code_points(chunk)
            starts, ends = pre_tokens(points, joined_space=False, single_numbers=True)
            found, places = remembered(self.memo, points.data, starts, ends, self.count_word)
            sums = np.concatenate([[0], np.cumsum(np.array(found, np.int64)[places])])
            counts.append(np.diff(sums[np.searchsorted(starts, points.offsets)]))
        special = np.array([n for _, n in pairs], np.int64)
        return pa.array(np.concatenate([*counts, np.zeros(0, np.int64)]) + special)


def token_count(spark: SparkSession, vocabulary_path: str, text: Column | str) -> Column:
    """The token count of ``text`` as a column (long); 0 for a missing text.

    The vocabulary is read on the driver and broadcast: its size is that of
    the file and doesn't depend on the texts.
    """
    shared = spark.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    @arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return Counter(shared.value).count(texts)

    return count(text)


def with_token_counts(documents: DataFrame, vocabulary_path: str, limit: int, text: str = "text") -> DataFrame:
    """Add n_bytes (UTF-8 length), n_tokens and over_limit (more than ``limit`` tokens).

    A missing text counts as empty. Columns of these names are replaced.
    """
    counted = documents.withColumns({
        "n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"),
        "n_tokens": token_count(documents.sparkSession, vocabulary_path, text)})
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
