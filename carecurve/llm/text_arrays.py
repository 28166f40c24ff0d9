"""Texts as NumPy arrays: words, pre-tokens and their hashes without a loop per word.

A column of texts is taken in chunks of whole texts, about ``CHUNK_BYTES``
each, so the arrays stay small; one longer text is a chunk of its own. A span
of symbols is identified by a 64-bit hash, computed for all spans of a chunk at
once from running sums.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20
#: At most so many texts go in a chunk.
CHUNK_TEXTS = 1 << 12

_BASE = 0x9E3779B97F4A7C15 | 1
_U64 = np.uint64


class Chunk(NamedTuple):
    """Texts one after another: ``data[offsets[i]:offsets[i + 1]]`` is text ``i``."""

    data: np.ndarray
    offsets: np.ndarray

    def owner(self, places: np.ndarray) -> np.ndarray:
        """Which text each place of ``data`` belongs to."""
        return np.searchsorted(self.offsets, places, side="right") - 1


def release_memory() -> None:
    """Give memory that is free back to the system.

    Python workers live on between tasks and stages. What they keep, though
    free, would be missing to Spark and to later stages.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def byte_chunks(texts: pa.Array) -> Iterator[Chunk]:
    """The UTF-8 bytes of ``texts``, in order, in chunks of whole texts; null counts as empty.

    Free memory is released before the first chunk and after the last one.
    """
    release_memory()
    yield from _byte_chunks(texts)
    release_memory()


def _byte_chunks(texts: pa.Array) -> Iterator[Chunk]:
    filled = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(filled.buffers()[1], np.int64)[filled.offset:filled.offset + len(filled) + 1]
    data = np.frombuffer(filled.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(filled):
        last = int(np.searchsorted(bounds, bounds[first] + CHUNK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), first + CHUNK_TEXTS, len(filled))
        yield Chunk(data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last


def with_columns_by_chunk(documents: DataFrame, text: str, added: StructType,
                          compute: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """Add the columns ``added``, computed from ``text``.

    ``compute`` takes the texts of a chunk at a time, and its rows are passed on
    before the next chunk, so memory grows only with the longest text. Columns
    already named like the new ones are replaced; all others stay as they are.
    """
    documents = documents.drop(*added.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for chunk in byte_chunks(batch.column(text)):
                rows = batch.slice(at, len(chunk.offsets) - 1)
                at += len(rows)
                yield pa.RecordBatch.from_arrays([*rows.columns, *compute(rows.column(text))],
                                                 [*rows.schema.names, *added.names])

    return documents.mapInArrow(run, StructType(documents.schema.fields + added.fields))


def to_code_points(chunk: Chunk) -> Chunk:
    """The same texts as Unicode code points."""
    begins = np.concatenate([[0], np.cumsum((chunk.data & 0xC0) != 0x80)])
    points = np.frombuffer(chunk.data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    return Chunk(points, begins[chunk.offsets])


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """``data`` with A-Z as a-z and all else as it is."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(data.dtype)


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each longest run of ``inside`` that lies in one text."""
    edge = np.empty(len(inside) + 1, bool)
    edge[0], edge[-1] = True, True
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[offsets] = True
    places = np.flatnonzero(edge)
    kept = inside[places[:-1]]
    return places[:-1][kept], places[1:][kept]


def words(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word: a run of anything but space and the controls 9 to 13."""
    data = chunk.data
    return runs((data != 32) & ((data < 9) | (data > 13)), chunk.offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """A well-mixed one-to-one image of 64-bit values."""
    values = values ^ (values >> _U64(30))
    values = values * _U64(0xBF58476D1CE4E5B9)
    values ^= values >> _U64(27)
    values *= _U64(0x94D049BB133111EB)
    values ^= values >> _U64(31)
    return values


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    return tuple(np.concatenate([np.ones(1, _U64), np.cumprod(np.full(size, b, _U64))]) for b in (_BASE, inverse))


@cache
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=_U64) * _U64(_BASE))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``data[start:end]`` for each span, equal for equal content wherever it lies."""
    # Only the tables for chunks of usual size are kept; those for a very long text go with it.
    powers, inverses = (_powers if len(data) <= CHUNK_BYTES else _powers.__wrapped__)(max(len(data), CHUNK_BYTES))
    values = _byte_values()[data] if data.dtype == np.uint8 else mix((data.astype(_U64) + _U64(1)) * _U64(_BASE))
    sums = np.zeros(len(data) + 1, _U64)
    np.cumsum(values * powers[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(_U64))


SPACE, LETTER, NUMBER, OTHER = range(4)


@cache
def _kinds() -> np.ndarray:
    """The kind of every code point: white space, letter, number or other."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    every = "".join(chr(c) if not 0xD800 <= c < 0xE000 else "!" for c in range(0x110000))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for match in regex.finditer(pattern, every):
            kinds[match.start():match.end()] = kind
    return kinds


def pre_tokens(chunk: Chunk, joined_space: bool, single_numbers: bool) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the pre-tokens of texts in code points, as the public split patterns cut them.

    Letters, numbers and other characters form runs; 's 't 're 've 'm 'll 'd
    are cut off where an apostrophe begins a run. ``joined_space``: a space
    goes with the run after it and other white space forms pre-tokens too;
    else white space is left out. ``single_numbers``: each number character
    stands alone.
    """
    data, n = chunk.data, len(chunk.data)
    if not n:
        return np.zeros(0, int), np.zeros(0, int)
    kinds = _kinds()[data]
    first = np.zeros(n + 1, bool)
    first[chunk.offsets] = True
    begins = first[:-1].copy()
    begins[1:] |= kinds[1:] != kinds[:-1]
    if single_numbers:
        begins |= kinds == NUMBER
    # What follows a character in the same text.
    following = np.append(data[1:], 0)
    following[first[1:]] = 0
    lone = np.flatnonzero((data == ord("'")) & begins)
    if joined_space:
        # The last white space before a run stands apart from earlier ones, or goes with the run if it is a space.
        last = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & ~first[1:-1])
        begins[last] = True
        begins[last[data[last] == 32] + 1] = False
        lone = lone[begins[lone]]
    third = np.append(following[1:], 0)
    third[first[1:]] = 0
    second, third = following[lone], third[lone]
    length = np.zeros(len(lone), int)
    for ending in ("s", "t", "m", "d"):
        length[second == ord(ending)] = 2
    for a, b in ("re", "ve", "ll"):
        length[(second == ord(a)) & (third == ord(b))] = 3
    lone, length = lone[length > 0], length[length > 0]
    begins[lone + 1] = False
    ends = lone + length
    inside = ends < n
    begins[ends[inside]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], n)
    if not joined_space:
        kept = kinds[starts] != SPACE
        starts, ends = starts[kept], ends[kept]
    return starts, ends
