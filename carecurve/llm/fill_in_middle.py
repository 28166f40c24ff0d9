"""Rearrange texts so that a model learns to fill in a missing middle.

Two cuts divide a text into prefix, middle and suffix. The middle moves to the
end, and a marker stands before each piece, so that a model reading from left
to right sees both sides of the gap first. Form ``psm`` gives prefix, suffix,
middle, and form ``spm`` suffix, prefix, middle. A share of the texts stays
``plain``, and so does every text that is empty or holds a marker itself: what
was rearranged can always be put together again.

Cuts and form follow from a hash of the seed and the document's id, so they
stay the same in every run and on every partition.

The rearranging works on whole batches of texts as Arrow arrays: the characters
of all texts form one flat array; each gets the number of its text and its
place there; the characters of each role are filtered out, gathered in lists
again, and joined.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from carecurve.llm.text_arrays import Chunk, byte_chunks

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"


def _character_lists(chunk: Chunk) -> pa.LargeListArray:
    """Each text as the list of its characters; the characters are views of the same bytes."""
    begins = np.flatnonzero((chunk.data & 0xC0) != 0x80)
    bounds = np.append(begins, len(chunk.data)).astype(np.int64)
    characters = pa.Array.from_buffers(
        pa.large_string(), len(begins), [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(chunk.data))])
    return pa.LargeListArray.from_arrays(pa.array(np.searchsorted(begins, chunk.offsets), pa.int64()), characters)


def _pieces(chunk: Chunk, first_cut: pa.Array, second_cut: pa.Array) -> list[pa.Array]:
    """The prefix, middle and suffix of every text."""
    texts = _character_lists(chunk)
    characters, parents = pc.list_flatten(texts), pc.list_parent_indices(texts)
    ordinals = pc.subtract(pa.array(np.arange(len(characters))), texts.offsets.take(parents))
    behind_first = pc.greater_equal(ordinals, first_cut.take(parents))
    behind_second = pc.greater_equal(ordinals, second_cut.take(parents))
    roles = [
        (pc.invert(behind_first), first_cut),
        (pc.and_not(behind_first, behind_second), pc.subtract(second_cut, first_cut)),
        (behind_second, pc.subtract(pc.list_value_length(texts), second_cut)),
    ]
    pieces = []
    for chosen, lengths in roles:
        offsets = pa.array(np.concatenate([[0], np.cumsum(np.asarray(lengths))]), pa.int64())
        lists = pa.LargeListArray.from_arrays(offsets, characters.filter(chosen))
        pieces.append(pc.binary_join(lists, pa.scalar("", pa.large_string())))
    return pieces


def rearrange(texts: pa.Array, first_cut: pa.Array, second_cut: pa.Array, form: pa.Array) -> pa.Array:
    """Each text in its form, cut before the characters numbered ``first_cut`` and ``second_cut``."""
    done, at = [], 0
    for chunk in byte_chunks(texts):
        size = len(chunk.offsets) - 1
        prefix, middle, suffix = _pieces(chunk, first_cut.slice(at, size), second_cut.slice(at, size))
        forms = form.slice(at, size)
        first, second, third, nothing = (pa.scalar(m, pa.large_string()) for m in (PREFIX, SUFFIX, MIDDLE, ""))
        orders = [pc.binary_join_element_wise(*parts, third, middle, nothing)
                  for parts in ((first, prefix, second, suffix), (second, suffix, first, prefix))]
        moved = pc.if_else(pc.equal(forms, PSM), *orders)
        done.append(pc.if_else(pc.equal(forms, PLAIN), texts.slice(at, size).cast(pa.large_string()), moved))
        at += size
    return pa.concat_arrays(done).cast(pa.string()) if done else pa.array([], pa.string())


def fill_in_middle(documents: DataFrame, id: str = "doc_id", text: str = "text", seed: int = 1,
                   plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """Add each text's ``form``, ``rearranged`` text, and the lengths ``prefix_chars`` and ``middle_chars``.

    ``plain_percent`` of the texts stay plain, and ``spm_percent`` of the
    others put the suffix first. A missing text counts as empty, a missing id
    as an empty one; rows with equal ids and texts are rearranged alike. The
    lengths are null for plain texts. Columns already named like the new ones
    are replaced; all others stay as they are.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    size = F.char_length(whole)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id).cast("string"), F.lit(""))), 256)
    first, second, for_plain, for_order = (
        F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4))
    cuts = first % (size + 1), second % (size + 1)
    begin, end = F.least(*cuts), F.greatest(*cuts)
    held = whole.contains(PREFIX) | whole.contains(SUFFIX) | whole.contains(MIDDLE)
    form = (F.when((size == 0) | held | (for_plain % 100 >= 100 - plain_percent), PLAIN)
            .when(for_order % 100 < spm_percent, SPM).otherwise(PSM))

    @arrow_udf("string")
    def rearranged(texts: pa.Array, begins: pa.Array, ends: pa.Array, forms: pa.Array) -> pa.Array:
        return rearrange(texts, begins, ends, forms)

    return documents.withColumns({
        "form": form,
        "prefix_chars": F.when(form != PLAIN, begin),
        "middle_chars": F.when(form != PLAIN, end - begin),
        "rearranged": rearranged(whole, begin, end, form)})


def restored(rearranged: Column | str, form: Column | str) -> Column:
    """The text that ``fill_in_middle`` rearranged."""
    given, form = (F.col(c) if isinstance(c, str) else c for c in (rearranged, form))
    return (F.when(form == PSM, F.regexp_replace(given, f"(?s)^{PREFIX}(.*){SUFFIX}(.*){MIDDLE}(.*)$", "$1$3$2"))
            .when(form == SPM, F.regexp_replace(given, f"(?s)^{SUFFIX}(.*){PREFIX}(.*){MIDDLE}(.*)$", "$2$3$1"))
            .otherwise(given))
