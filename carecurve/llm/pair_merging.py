"""Byte-pair merging with a heap over a linked list of symbols.

The symbols of one pre-token form a linked list. A heap holds the mergeable
adjacent pairs by rank, leftmost first on ties; the lowest pair is merged and
the two pairs around the new symbol enter the heap. An entry is stale, and
skipped, if the pair now at its place has another rank. A pre-token of n
symbols costs O(n log n), however long it is.
"""

from __future__ import annotations

from collections.abc import Callable
from heapq import heapify, heappop, heappush

import numpy as np

from carecurve.llm.text_arrays import span_hashes

#: A pair of symbols is one integer key, ``left << SHIFT | right``; a merge is
#: ``rank << SHIFT | merged symbol``.
SHIFT = 20
_LOW = (1 << SHIFT) - 1
_PLACE = 40


def merge_pairs(symbols: list[int], merges: dict[int, int]) -> int:
    """Merge ``symbols`` in place and return how many merges were made.

    Swallowed symbols become -1, so those left are the tokens, in order.
    """
    n = len(symbols)
    heap = []
    for i in range(n - 1):
        merge = merges.get(symbols[i] << SHIFT | symbols[i + 1])
        if merge is not None:
            heap.append(merge >> SHIFT << _PLACE | i)
    if not heap:
        return 0
    heapify(heap)
    after = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    done = 0
    while heap:
        entry = heappop(heap)
        i = entry & ((1 << _PLACE) - 1)
        j = after[i]
        if symbols[i] < 0 or j >= n:
            continue
        merge = merges.get(symbols[i] << SHIFT | symbols[j])
        if merge is None or merge >> SHIFT != entry >> _PLACE:
            continue
        merged = symbols[i] = merge & _LOW
        symbols[j] = -1
        done += 1
        k = after[i] = after[j]
        if k < n:
            before[k] = i
            merge = merges.get(merged << SHIFT | symbols[k])
            if merge is not None:
                heappush(heap, merge >> SHIFT << _PLACE | i)
        h = before[i]
        if h >= 0:
            merge = merges.get(symbols[h] << SHIFT | merged)
            if merge is not None:
                heappush(heap, merge >> SHIFT << _PLACE | h)
    return done


#: A memo has two parts of at most so many pre-tokens each.
MEMO_ENTRIES = 250_000


def remembered(memo: list[dict], data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               make: Callable[[bytes], object]) -> tuple[list, np.ndarray]:
    """``make`` of each distinct pre-token's UTF-8 bytes, and which of them each pre-token has.

    ``data`` holds code points. Results are kept in the newer part of ``memo``;
    when that is full it becomes the older part, whose entries are dropped
    unless they are asked for again.
    """
    hashes, first, places = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    newer, older = memo
    found = []
    for key, start, end in zip(hashes.tolist(), starts[first].tolist(), ends[first].tolist()):
        result = newer.get(key)
        if result is None:
            result = older.get(key)
            if result is None:
                result = make(data[start:end].tobytes().decode("utf-32-le").encode())
            if len(newer) >= MEMO_ENTRIES:
                memo[:] = newer, older = {}, newer
            newer[key] = result
        found.append(result)
    return found, places
