"""Byte-level BPE encoding and decoding of text columns.

A text is cut into pre-tokens: runs of letters, numbers or other characters. Each pre-token is looked up
in two tiers: a minimal perfect hash of the vocabulary gives the id of a
pre-token that is itself a token; any other pre-token is merged pair by pair
(``pair_merging``). Decoding joins the bytes of the ids.

Every text is encoded whole. A Python worker remembers the ids of a bounded
number of pre-tokens, so its memory doesn't depend on the corpus.
"""

from __future__ import annotations

import base64
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from carecurve.llm.pair_merging import SHIFT, merge_pairs, remembered
from carecurve.llm.text_arrays import byte_chunks, pre_tokens, to_code_points, with_columns_by_chunk

_U64 = (1 << 64) - 1
_GOLDEN = 0x9E3779B97F4A7C15


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _slot(key: int, displacement: int, size: int) -> int:
    """Where a key of a shared bucket lies; a lone key's slot is stored itself, as -1 - slot."""
    if displacement < 0:
        return -1 - displacement
    return ((key ^ displacement * _GOLDEN & _U64) * _GOLDEN & _U64) % size


def build_perfect_hash(tokens: list[bytes]) -> tuple[list[int], list[int]]:
    """Place n distinct tokens in n slots, without gaps, by hash and displace.

    Returns the displacement of each bucket and, per slot, the index of its
    token. Crowded buckets choose first, trying displacements until all their
    tokens fall on free slots; the buckets of one token take what is left.
    """
    size = len(tokens)
    keys = [xxhash.xxh3_64_intdigest(token) for token in tokens]
    buckets: list[list[int]] = [[] for _ in range(size // 3 + 1)]
    for i, key in enumerate(keys):
        buckets[key % len(buckets)].append(i)
    displacements, slots = [0] * len(buckets), [-1] * size
    order = sorted(range(len(buckets)), key=lambda b: -len(buckets[b]))
    free = iter(range(size))
    for b in order:
        members = buckets[b]
        if len(members) == 1:
            slot = next(s for s in free if slots[s] < 0)
            displacements[b], slots[slot] = -1 - slot, members[0]
        elif members:
            d = 0
            while True:
                chosen = [_slot(keys[i], d, size) for i in members]
                if len(set(chosen)) == len(chosen) and all(slots[s] < 0 for s in chosen):
                    break
                d += 1
            displacements[b] = d
            for i, slot in zip(members, chosen):
                slots[slot] = i
    return displacements, slots


class Vocabulary:
    """Token ids by bytes, merges by pair of ids, and the bytes of every id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = list(ranks)
        self.ids = list(ranks.values())
        self.displacements, self.slots = build_perfect_hash(self.tokens)
        self.byte_ids = [ranks[bytes([b])] for b in range(256)]
        self.merges = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    self.merges[left << SHIFT | right] = rank << SHIFT | rank

    def state(self) -> dict:
        """Plain values for a broadcast; ``memo`` fills up in each Python worker."""
        return vars(self) | {"memo": [{}, {}], "laid_out": {}}


class Encoder:
    """Encodes and decodes Arrow arrays with the state of a ``Vocabulary``."""

    def __init__(self, state: dict):
        self.__dict__ = state

    def whole(self, piece: bytes) -> int | None:
        """The id of ``piece`` if it is a token."""
        key = xxhash.xxh3_64_intdigest(piece)
        index = self.slots[_slot(key, self.displacements[key % len(self.displacements)], len(self.slots))]
        return self.ids[index] if self.tokens[index] == piece else None

    def ids_of(self, piece: bytes) -> bytes:
        """The ids of one pre-token as packed 32-bit integers."""
        token_id = self.whole(piece)
        if token_id is not None:
            return array("i", (token_id,)).tobytes()
        symbols = [self.byte_ids[b] for b in piece]
        merge_pairs(symbols, self.merges)
        return array("i", [s for s in symbols if s >= 0]).tobytes()

    def encode(self, texts: pa.Array) -> pa.Array:
        """The token ids of every text; none for an empty or missing one."""
        counts, values = [np.zeros(1, np.int64)], []
        for chunk in byte_chunks(texts):
            points = to_code_points(chunk)
            starts, ends = pre_tokens(points, joined_space=True, single_numbers=False)
            found, places = remembered(self.memo, points.data, starts, ends, self.ids_of)
            ids = np.frombuffer(b"".join(found), np.int32)
            bounds = np.concatenate([[0], np.cumsum([len(f) >> 2 for f in found])])
            lists = pa.LargeListArray.from_arrays(pa.array(bounds, pa.int64()), pa.array(ids)).take(pa.array(places))
            values.append(lists.flatten())
            upto = np.asarray(lists.offsets)[np.searchsorted(starts, points.offsets)]
            counts.append(np.diff(upto))
        offsets = np.cumsum(np.concatenate(counts)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.concat_arrays(values or [pa.array([], pa.int32())]))

    def table(self) -> pa.Array:
        """The bytes of every id, and none for one more."""
        if "table" not in self.laid_out:
            by_id = dict(zip(self.ids, self.tokens))
            self.laid_out["table"] = pa.array([by_id.get(i, b"") for i in range(max(by_id) + 2)], pa.large_binary())
        return self.laid_out["table"]

    def lengths(self) -> np.ndarray:
        """How many bytes each id stands for."""
        return np.asarray(pc.binary_length(self.table()))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes that each list of ids stands for; ids outside the vocabulary stand for none."""
        table = self.table()
        filled = pc.fill_null(ids, pa.scalar([], ids.type))
        flat = np.asarray(pc.fill_null(filled.flatten(), -1))
        flat = np.where((flat < 0) | (flat > len(table) - 1), len(table) - 1, flat)
        tokens = table.take(pa.array(flat))
        ends = np.frombuffer(tokens.buffers()[1], np.int64)
        lengths = np.asarray(pc.list_value_length(filled))
        bounds = ends[np.concatenate([[0], np.cumsum(lengths)])].astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(bounds), tokens.buffers()[2]])


class ByteBpe:
    """Column functions for one vocabulary, whose rank file is read on the driver.

    The vocabulary is broadcast: its size is that of the file and doesn't
    depend on the texts.
    """

    def __init__(self, spark: SparkSession, ranks_path: str):
        self.shared = spark.sparkContext.broadcast(Vocabulary(read_ranks(ranks_path)).state())

    def encode(self, text: Column | str) -> Column:
        """Token ids as array<int>; a missing or empty text has none. Special tokens are ordinary text."""
        shared = self.shared

        @arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            return Encoder(shared.value).encode(texts)

        return encode(text)

    def decode(self, ids: Column | str) -> Column:
        """The bytes that the ids stand for, as binary; a missing array stands for no bytes."""
        shared = self.shared

        @arrow_udf("binary")
        def decode(ids: pa.Array) -> pa.Array:
            return Encoder(shared.value).decode(ids)

        return decode(ids)


def with_token_ids(documents: DataFrame, bpe: ByteBpe, text: str = "text",
                   ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add the token ids of ``text`` and the bytes decoded from them; other columns stay as they are.

    Both come from one pass over the texts. Columns already named ``ids`` or
    ``decoded`` are replaced.
    """
    shared = bpe.shared

    def code(texts: pa.Array) -> list[pa.Array]:
        encoder = Encoder(shared.value)
        encoded = encoder.encode(texts)
        return [encoded, encoder.decode(encoded)]

    added = StructType([StructField(ids, ArrayType(IntegerType())), StructField(decoded, BinaryType())])
    return with_columns_by_chunk(documents, text, added, code)
