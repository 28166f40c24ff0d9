"""Format conversations for training, with a loss mask aligned to the tokens.

A whole conversation is rendered as one string and encoded once, with the place
of every token in it. The texts that the model is to learn are sorted spans of
that string; a binary search of the tokens' places turns them into a mask.

Turns are marked by control strings, which are tokens of their own. Control
strings inside a text are escaped: ``<|`` gets a backslash between its two
characters, and ``<\\|``, which stands for itself nowhere else, another one.

A conversation is one training example and becomes one row.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from carecurve.llm.byte_bpe import ByteBpe, Encoder

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
CONTROLS = (START, MIDDLE, END)
LEARNED_ROLE = "assistant"

_SPLIT = re.compile("(" + "|".join(map(re.escape, CONTROLS)) + ")")


def escaped(text: Column) -> Column:
    """The text without control strings; ``unescaped`` gives it back."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def rendered(turns: Column) -> Column:
    """One string for an array of (role, text)."""
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit(START), escaped(t["role"]), F.lit(MIDDLE), escaped(t["text"]), F.lit(END))), "")


def turns_of(formatted: Column) -> Column:
    """The array of (role, text) that ``rendered`` made the string of."""
    parts = F.filter(F.split(formatted, re.escape(END)), lambda part: part != "")
    return F.transform(parts, lambda part: F.struct(
        unescaped(F.substring_index(F.substring_index(part, MIDDLE, 1), START, -1)).alias("role"),
        unescaped(F.substring_index(part, MIDDLE, -1)).alias("text")))


def encode_with_places(encoder: Encoder, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per rendered conversation its token ids, and the byte at which each begins; one more for the end.

    Control strings have the ids after the vocabulary's highest, in the order of ``CONTROLS``.
    The pieces between them are encoded together, for all conversations at once.
    """
    split = [_SPLIT.split(text) for text in texts]
    lists = encoder.encode(pa.array([piece for pieces in split for piece in pieces[::2]], pa.string()))
    ids, bounds = np.asarray(lists.flatten()), np.asarray(lists.offsets)
    lengths, first = encoder.lengths()[ids], len(encoder.lengths()) - 1
    found, done = [], 0
    for pieces in split:
        own = bounds[done:done + len(pieces[::2]) + 1]
        done += len(own) - 1
        inside, places = slice(own[0], own[-1]), own[1:-1] - own[0]
        controls = [first + CONTROLS.index(c) for c in pieces[1::2]]
        sizes = np.insert(lengths[inside], places, [len(c) for c in pieces[1::2]])
        found.append((np.insert(ids[inside], places, controls), np.concatenate([[0], np.cumsum(sizes)])))
    return found


def learned_spans(text: str) -> np.ndarray:
    """First and last byte (not included) of each text of the learned role, in order."""
    data, opening = text.encode(), (START + LEARNED_ROLE + MIDDLE).encode()
    starts = [m.end() for m in re.finditer(re.escape(opening), data)]
    return np.array([(s, data.index(END.encode(), s)) for s in starts], np.int64).reshape(-1, 2)


def format_conversations(conversations: DataFrame, bpe: ByteBpe) -> DataFrame:
    """One row per conversation: conv_id, formatted, token_ids and loss_mask (one boolean per token).

    Rows (conv_id, turn, role, text) are taken by turn, equal turns by role and
    text; repeated rows are turns like any others. Missing roles and texts are
    empty. Rows without a conv_id form one conversation without an id.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    formatted = conversations.groupBy("conv_id").agg(rendered(F.sort_array(F.collect_list(row))).alias("formatted"))
    shared = bpe.shared

    @arrow_udf("token_ids array<int>, loss_mask array<boolean>")
    def encoded(texts: pa.Array) -> pa.Array:
        encoder = Encoder(shared.value)
        all_ids, masks = [], []
        rendered_texts = texts.to_pylist()
        for text, (ids, places) in zip(rendered_texts, encode_with_places(encoder, rendered_texts)):
            change = np.zeros(len(ids) + 1, np.int64)
            # Control strings bound every text, so tokens begin exactly where spans begin and end.
            first, last = np.searchsorted(places, learned_spans(text)).T
            np.add.at(change, first, 1)
            np.add.at(change, last, -1)
            all_ids.append(ids)
            masks.append(np.cumsum(change[:-1]) > 0)
        return pa.StructArray.from_arrays([pa.array(all_ids, pa.list_(pa.int32())), pa.array(masks, pa.list_(pa.bool_()))],
                                          ["token_ids", "loss_mask"])

    return formatted.withColumn("_e", encoded("formatted")).select("conv_id", "formatted", "_e.token_ids", "_e.loss_mask")


def learned_texts(token_ids: Column | str, loss_mask: Column | str, bpe: ByteBpe) -> Column:
    """The texts under the loss mask, one for each unbroken run of it, unescaped."""
    shared = bpe.shared

    @arrow_udf("array<string>")
    def texts(ids: pa.Array, masks: pa.Array) -> pa.Array:
        encoder = Encoder(shared.value)
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(ids))])
        marked = np.asarray(masks.flatten().cast(pa.int8()))
        # A run begins where the mask does, or where a conversation begins under it.
        before = np.concatenate([[0], marked])[:-1]
        after = np.concatenate([marked, [0]])[1:]
        before[bounds[:-1][bounds[:-1] < len(marked)]] = 0
        after[bounds[1:][bounds[1:] > 0] - 1] = 0
        starts, ends = np.flatnonzero(marked & ~before & 1), np.flatnonzero(marked & ~after & 1) + 1
        learned = np.asarray(ids.flatten())[marked > 0]
        runs = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(ends - starts)]), pa.int32()), pa.array(learned))
        places = pa.array(np.searchsorted(starts, bounds), pa.int32())
        return pa.ListArray.from_arrays(places, encoder.decode(runs).cast(pa.string()))

    return F.transform(texts(token_ids, loss_mask), unescaped)


def conversation_digests(conversations: DataFrame, bpe: ByteBpe) -> DataFrame:
    """What the formatted conversations hold when read back: turns, and the text under the loss mask.

    Returns conv_id, n_turns, turns_sha256 (of role, line end, text, line end
    per turn), loss_chars, loss_sha256 and formatted_chars.
    """
    formatted = format_conversations(conversations, bpe)
    read = formatted.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
                            turns_of(F.col("formatted")).alias("turns"),
                            F.array_join(learned_texts("token_ids", "loss_mask", bpe), "").alias("learned"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       "formatted_chars")
