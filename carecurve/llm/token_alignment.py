"""Align the tokens that two tokenizers cut the same text into.

Both lists of token ends are sorted places in the same bytes. Merging them
shows which tokens overlap, and the places where tokens of both end cut the
text into groups that both tokenizers agree on.

The merge runs along a path of equal steps: a binary search on each diagonal
finds how many ends of either list come before it, which divides the path into
independent pieces of the same length, whatever the lists look like. All pieces
are merged side by side; those that a group reaches across are stitched by
running totals.

How often a pair of ids is linked is counted over the whole corpus. Pairs that
hold a noticeable share of all links are few, so they are broadcast; all other
pairs are joined by a shuffle in which none of them is large.
"""

from __future__ import annotations

import os
import re
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carecurve.llm.text_arrays import (Chunk, byte_chunks, pre_tokens, span_hashes, to_code_points,
                                       with_columns_by_chunk)

#: So many steps of the merge make up a piece.
PIECE = 64
#: A pair with more than one in so many links counts as frequent, so there are fewer than this.
FREQUENT = 50_000
#: A Python worker remembers the tokens of about so many distinct pieces of text.
KNOWN_PIECES = 500_000

SPACE_MARK = "▁"
#: The columns that alignment adds.
ADDED = T.StructType([
    T.StructField("n_a", T.IntegerType()),
    T.StructField("n_b", T.IntegerType()),
    T.StructField("groups", T.ArrayType(T.StructType([
        T.StructField(side, T.ArrayType(T.IntegerType())) for side in ("a", "b")]))),
    T.StructField("links", T.ArrayType(T.StructType([
        T.StructField(part, T.IntegerType()) for part in ("a", "b", "n")]))),
])


# Merging ---------------------------------------------------------------------

def first_list_share(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many of the first ``d`` ends of the merged lists are from ``a``, for each diagonal ``d``.

    Of equal ends, that of ``a`` comes first.
    """
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (searching := low < high).any():
        middle = (low + high) // 2
        more = a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonals - 1 - middle, 0, len(b) - 1)]
        low = np.where(searching & more, middle + 1, low)
        high = np.where(searching & ~more, middle, high)
    return low


def overlaps(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of overlapping tokens, by place, and whether both end there.

    ``a`` and ``b`` hold the ends of tokens that cover the same bytes.
    """
    total = len(a) + len(b)
    if not total:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0, bool)
    begins = np.arange(0, total, PIECE)
    i = first_list_share(a, b, begins)
    j = begins - i
    last = max(a[-1], b[-1]) + 1
    a, b = np.append(a, last), np.append(b, last)
    shape = PIECE, len(begins)
    in_a, in_b = np.empty(shape, np.int64), np.empty(shape, np.int64)
    linked, closing = np.empty(shape, bool), np.empty(shape, bool)
    for step in range(PIECE):
        ends_a, ends_b = a[i], b[j]
        from_a = ends_a <= ends_b
        in_a[step], in_b[step] = i, j
        closing[step] = ends_a == ends_b
        # After equal ends, that of b closes nothing more; the end of a may lie in the piece before.
        linked[step] = from_a | (a[i - 1] != ends_b)
        i = np.minimum(i + from_a, len(a) - 1)
        j = np.minimum(j + ~from_a, len(b) - 1)
    kept = linked.T.ravel()
    kept[total:] = False
    return in_a.T.ravel()[kept], in_b.T.ravel()[kept], closing.T.ravel()[kept]


# Tokens ----------------------------------------------------------------------

class Tokens(NamedTuple):
    """Tokens of several texts, one after another."""

    ids: np.ndarray
    counts: np.ndarray


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if visible, else one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class _Tokenizer:
    """Encodes pieces of texts that can be encoded apart, and remembers a bounded number of them."""

    def __init__(self, table: list[bytes]):
        self.table = pa.array(table, pa.large_binary())
        self.lengths = np.array([len(token) for token in table])
        self.known = np.zeros(0, np.uint64)
        self.known_ids = pa.array([], pa.large_list(pa.int32()))

    def encode(self, points: Chunk) -> Tokens:
        starts, ends = self.cut(points)
        keys, first, places = np.unique(span_hashes(points.data, starts, ends), return_index=True, return_inverse=True)
        new = ~np.isin(keys, self.known, assume_unique=True)
        if len(self.known) > KNOWN_PIECES:
            kept = np.isin(self.known, keys, assume_unique=True)
            self.known, self.known_ids = self.known[kept], self.known_ids.filter(pa.array(kept))
        pieces = [points.data[start:end].tobytes().decode("utf-32-le")
                  for start, end in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]
        ids = self.ids_of(pieces)
        known = np.concatenate([self.known, keys[new]])
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.known_ids = pa.concat_arrays([self.known_ids, _lists(ids)]).take(pa.array(order))
        lists = self.known_ids.take(pa.array(np.searchsorted(self.known, keys)[places]))
        upto = np.asarray(lists.offsets)[np.searchsorted(starts, points.offsets)]
        return Tokens(np.asarray(lists.flatten()), np.diff(upto))

    def joined(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all tokens."""
        tokens = self.table.take(pa.array(ids))
        return np.frombuffer(tokens.buffers()[2] or b"", np.uint8)[:self.lengths[ids].sum()]


def _lists(rows: list[list[int]]) -> pa.LargeListArray:
    offsets = np.concatenate([[0], np.cumsum([len(row) for row in rows])])
    values = np.fromiter(chain.from_iterable(rows), np.int32, int(offsets[-1]))
    return pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), pa.array(values))


class ByteLevelTokenizer(_Tokenizer):
    """A byte-level BPE vocabulary in the format of the library tokenizers; special strings are ordinary text."""

    def __init__(self, definition: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition.decode())
        self.tokenizer.encode_special_tokens = True
        letters = _byte_letters()
        names = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        super().__init__([bytes(letters[c] for c in name) if all(c in letters for c in name) else name.encode()
                          for name in names])

    def cut(self, points: Chunk) -> tuple[np.ndarray, np.ndarray]:
        return pre_tokens(points, joined_space=True, single_numbers=False)

    def ids_of(self, pieces: list[str]) -> list[list[int]]:
        return [encoded.ids for encoded in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]


class PieceTokenizer(_Tokenizer):
    """A SentencePiece model that puts a space before the text.

    No piece goes on behind a space that follows another character, so texts
    are cut before such spaces. Models with such pieces are refused.
    """

    def __init__(self, definition: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=definition)
        names = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        if any(re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", name) for name in names):
            raise ValueError("the model has pieces that span several words")
        self.lone_space = [names.index(SPACE_MARK)]
        super().__init__([bytes([int(name[3:5], 16)]) if self.processor.is_byte(i)
                          else name.replace(SPACE_MARK, " ").encode() for i, name in enumerate(names)])

    def cut(self, points: Chunk) -> tuple[np.ndarray, np.ndarray]:
        spaces = points.data == 32
        begins = spaces.copy()
        begins[1:] &= ~spaces[:-1]
        begins[points.offsets[:-1][np.diff(points.offsets) > 0]] = True
        starts = np.flatnonzero(begins)
        return starts, np.append(starts[1:], len(spaces))[:len(starts)]

    def ids_of(self, pieces: list[str]) -> list[list[int]]:
        """The ids of pieces that begin with a space, which the model adds itself, but not to an empty text."""
        encoded = self.processor.encode([piece[1:] for piece in pieces], num_threads=1)
        return [ids or self.lone_space for ids in encoded]


# Alignment -------------------------------------------------------------------

class Aligner:
    """Two tokenizers, built from their files' contents where they are first used."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        self.definitions = byte_level, pieces
        self.built: list[_Tokenizer] = []

    def __getstate__(self):
        return {"definitions": self.definitions, "built": []}

    def tokenizers(self) -> list[_Tokenizer]:
        if not self.built:
            self.built += [ByteLevelTokenizer(self.definitions[0]), PieceTokenizer(self.definitions[1])]
        return self.built

    def align(self, texts: pa.Array) -> list[pa.Array]:
        """The columns of ``ADDED`` for every text."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        nothing, space = (pa.scalar(part, pa.large_string()) for part in ("", " "))
        spaced = pc.if_else(pc.equal(texts, nothing), nothing, pc.binary_join_element_wise(space, texts, nothing))
        parts = [self.align_chunk(chunk) for chunk in byte_chunks(spaced)]
        return [pa.concat_arrays(column) for column in zip(*parts)]

    def align_chunk(self, chunk: Chunk) -> list[pa.Array]:
        tokenizers, points = self.tokenizers(), to_code_points(chunk)
        sides = [tokenizer.encode(points) for tokenizer in tokenizers]
        sizes = np.diff(chunk.offsets)
        owners = np.arange(len(sizes))
        same = np.ones(len(sizes), bool)
        for tokenizer, (ids, counts) in zip(tokenizers, sides):
            same &= np.bincount(np.repeat(owners, counts), tokenizer.lengths[ids], len(sizes)) == sizes
        for tokenizer, (ids, counts) in zip(tokenizers, sides):
            # Among texts of the right length, those with another byte somewhere.
            given, offsets = chunk.data[np.repeat(same, sizes)], np.cumsum(sizes[same])
            other = np.flatnonzero(tokenizer.joined(ids[np.repeat(same, counts)]) != given)
            differing = np.unique(np.searchsorted(offsets, other, side="right"))
            same[np.flatnonzero(same)[differing]] = False
        ids = [side.ids[np.repeat(same, side.counts)] for side in sides]
        counts = [np.where(same, side.counts, 0) for side in sides]
        ends = [np.cumsum(tokenizer.lengths[own]) for tokenizer, own in zip(tokenizers, ids)]

        in_a, in_b, closing = overlaps(*ends)
        # A group ends with a token of each side; a text ends with a group.
        last = np.flatnonzero(closing)
        lists = [pa.ListArray.from_arrays(pa.array(np.concatenate([[0], inside[last] + 1]), pa.int32()), pa.array(own))
                 for inside, own in zip((in_a, in_b), ids)]
        through = np.concatenate([[0], np.cumsum(counts[0])])
        groups = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(in_a[last], through), pa.int32()),
            pa.StructArray.from_arrays(lists, ["a", "b"]))

        # Equal links of a text become one with their number.
        owner = np.repeat(owners, counts[0])[in_a]
        keys = owner << 40 | ids[0][in_a].astype(np.int64) << 20 | ids[1][in_b]
        keys, number = np.unique(keys, return_counts=True)
        low = (1 << 20) - 1
        links = pa.StructArray.from_arrays(
            [pa.array(part.astype(np.int32)) for part in (keys >> 20 & low, keys & low, number)], ["a", "b", "n"])
        links = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(keys >> 40, np.arange(len(sizes) + 1)), pa.int32()), links)
        return [*(pa.array(number, pa.int32()) for number in counts), groups, links]


def read_whole(path: str) -> bytes:
    """A small file of the driver's machine."""
    with open(path, "rb") as file:
        return file.read()


def with_alignment(documents: DataFrame, byte_level: str, pieces: str, text: str = "text") -> DataFrame:
    """Add ``n_a``, ``n_b``, ``groups`` and ``links`` of the tokens that two tokenizers give each text.

    ``byte_level`` is a byte-level BPE file (A) and ``pieces`` a SentencePiece
    model (B); both read the text with a space before it. ``groups`` lists the
    ids of A and B between places where tokens of both end. ``links`` lists the
    pairs of ids whose tokens overlap, and how often they do in the text.

    A missing or empty text has no tokens here, nor has one whose tokens don't
    give back its bytes. Columns already named like the new ones are replaced;
    all others stay as they are. Texts are taken in bounded portions, so memory
    grows only with the longest text.
    """
    shared = documents.sparkSession.sparkContext.broadcast(Aligner(read_whole(byte_level), read_whole(pieces)))
    return with_columns_by_chunk(documents, text, ADDED, lambda texts: shared.value.align(texts))


def link_support(links: DataFrame, key: str, folder: str) -> DataFrame:
    """Per ``key``: ``n_links``, and how well the corpus supports them.

    ``count_sum`` adds up, over all links, how often their two ids are linked
    anywhere; ``n_best`` counts the links whose id of A is, of all, linked most
    often with their id of B, ties included. Keys without links have no row.

    ``links`` holds the column ``links`` of ``with_alignment``. It is read
    three times, so it should be a stored table. The counts of all pairs are
    written to the new folder ``folder``.
    """
    single = links.select(key, F.inline("links"))
    pairs = single.groupBy("a", "b").agg(F.sum("n").alias("count"))
    pairs.write.parquet(folder)
    pairs = links.sparkSession.read.parquet(folder)
    # One row per id of B, so the vocabulary bounds its size.
    highest = pairs.groupBy("b").agg(F.max("count").alias("highest"))
    pairs = (pairs.join(F.broadcast(highest), "b")
             .select("a", "b", "count", (F.col("count") == F.col("highest")).cast("long").alias("best")))
    total = pairs.agg(F.sum("count")).first()[0] or 0
    is_frequent = F.col("count") * FREQUENT > total
    frequent = F.broadcast(pairs.where(is_frequent))
    supported = (single.join(frequent, ["a", "b"]).unionByName(
        single.join(frequent, ["a", "b"], "left_anti").join(pairs.where(~is_frequent), ["a", "b"])))
    return supported.groupBy(key).agg(
        F.sum("n").alias("n_links"), F.sum(F.col("n") * F.col("best")).alias("n_best"),
        F.sum(F.col("n") * F.col("count")).alias("count_sum"))


def group_list(groups: Column) -> Column:
    """Groups as text: ids joined by commas, A before B and a bar between them, groups joined by semicolons."""
    def ids(side: Column) -> Column:
        return F.array_join(side.cast("array<string>"), ",")

    return F.array_join(F.transform(groups, lambda g: F.concat(ids(g["a"]), F.lit("|"), ids(g["b"]))), ";")
