"""Find passwords, keys and tokens in texts, by all rules in one pass over the bytes.

All rules form one automaton that reads a text from its last byte to its first
and tells at which bytes a match of which rule begins. From there the rule's
own automaton reads on to the match's end. Matches of one rule don't overlap,
as a search from left to right finds them; those of different rules may.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from carecurve.llm.automaton import Automaton
from carecurve.llm.text_arrays import byte_chunks


class Rule(NamedTuple):
    """A kind of secret: ``head`` announces it, ``secret`` is the secret itself, of ``least`` characters or more.

    A match that is too short is dropped, but nothing else of its rule is looked for inside it.
    """

    kind: str
    head: str
    secret: str
    least: int = 1
    any_case: bool = False


GENERAL_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?""", r"[A-Za-z0-9+/_.=\-]+", 8,
         any_case=True),
    Rule("access", "", r"AKIA[A-Z0-9]+", 16),
    # The length is part of the pattern here, so that short runs of these letters don't begin a match.
    Rule("hex", "", r"[0-9a-f]{32,}", 32),
)
#: Published formats of keys and tokens that name their issuer or purpose.
ISSUED_RULES = (
    Rule("private_key", "", r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY-----"),
    Rule("repository", "", r"gh[oprsu]_[A-Za-z0-9]+", 40),
    Rule("chat", "", r"xox[abeprs]-[A-Za-z0-9\-]+", 15),
    Rule("payment", "", r"[rs]k_live_[A-Za-z0-9]+", 24),
    Rule("cloud", "", r"AIza[A-Za-z0-9_\-]+", 39),
    Rule("web_token", "", r"eyJ[A-Za-z0-9_\-]+\.eyJ[A-Za-z0-9_\-]+\.[A-Za-z0-9_\-]+"),
    Rule("url_password", r"://[A-Za-z0-9_.~%\-]+:", r"[A-Za-z0-9_.~%!$&*+,;=\-]+@", 2),
)
RULES = GENERAL_RULES + ISSUED_RULES

SPANS = "array<struct<kind string, start int, end int>>"


class Scanner:
    """The compiled rules."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        cases = [rule.any_case for rule in rules]
        self.begins = Automaton([rule.head + rule.secret for rule in rules], cases, backwards=True, anywhere=True)
        self.whole = [Automaton([rule.head + rule.secret], [rule.any_case]) for rule in rules]
        self.heads = [Automaton([rule.head], [rule.any_case]) for rule in rules]

    def spans(self, data: bytes) -> list[tuple[int, int, int]]:
        """Start, number of the rule, and end of each secret, sorted; places count bytes."""
        states = self.begins.states(data)[::-1]
        places = np.flatnonzero(states >= self.begins.matching)
        found = []
        done = [0] * len(self.rules)
        for begin, state in zip(places.tolist(), (states[places] // self.begins.width).tolist()):
            for number in self.begins.found[state]:
                if begin < done[number]:
                    continue
                end = done[number] = self.end(self.whole[number], data, begin)
                if end - self.end(self.heads[number], data, begin) >= self.rules[number].least:
                    found.append((begin, number, end))
        return found

    @staticmethod
    def end(automaton: Automaton, data: bytes, begin: int) -> int:
        """Where the longest match from ``begin`` ends."""
        size = 256
        while True:
            end = automaton.longest(data[begin:begin + size].translate(automaton.columns), 0)
            if end < size or begin + size >= len(data):
                return begin + end
            size *= 4

    def scan(self, texts: pa.Array) -> pa.Array:
        """The secrets of every text; places count characters."""
        numbers, begins, ends, counts = [], [], [], [np.zeros(1, np.int64)]
        for chunk in byte_chunks(texts):
            # A byte that no text and no rule has stands between the texts.
            data = np.insert(chunk.data, chunk.offsets[1:-1], 0xFF)
            offsets = chunk.offsets + np.arange(len(chunk.offsets))
            begin, number, end = np.array(self.spans(data.tobytes()), np.int64).reshape(-1, 3).T
            owner = np.searchsorted(offsets, begin, side="right") - 1
            characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            first = characters[offsets[owner]]
            numbers.append(number)
            begins.append(characters[begin] - first)
            ends.append(characters[end] - first)
            counts.append(np.bincount(owner, minlength=len(offsets) - 1))
        kinds = pa.array([rule.kind for rule in self.rules], pa.string())
        number, begin, end = (np.concatenate([np.zeros(0, np.int64), *part]) for part in (numbers, begins, ends))
        found = pa.StructArray.from_arrays(
            [kinds.take(pa.array(number)), pa.array(begin, pa.int32()), pa.array(end, pa.int32())],
            ["kind", "start", "end"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()), found)


def secrets(spark: SparkSession, text: Column | str, rules: tuple[Rule, ...] = RULES) -> Column:
    """The secrets in ``text``, by place: an array of their kind, start and end.

    Start and end count characters, and the end is the place behind the last
    one. Secrets that begin together come in the order of ``rules``. A missing
    or empty text has none. The compiled rules are broadcast; their size
    depends on the rules alone.
    """
    shared = spark.sparkContext.broadcast(Scanner(rules))

    @arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        return shared.value.scan(texts)

    return scan(text)


def with_secrets(documents: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add the column ``secrets``; one that is there already is replaced, all others stay as they are."""
    return documents.withColumn("secrets", secrets(documents.sparkSession, text, rules))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
