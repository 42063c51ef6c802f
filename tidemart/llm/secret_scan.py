"""Secrets in text: known shapes, and random strings told apart from identifiers.

Two character Markov models read each run of 12 or more identifier characters,
and the log-likelihood ratio says which of them the run looks like. One is
trained on ordinary text: the corpus without what the known shapes match, and
the source code of Python's standard library, so that a corpus of prose knows
names, paths and ruled lines too. The other is trained on secrets: the values
that the known shapes match, and even random strings, so that a corpus without
any secret works as well. In each model both samples weigh the same.
"""

from __future__ import annotations

import functools
import pathlib
import re
import sysconfig
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

ASSIGN = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE,
)
ASSIGN_WORDS = (b"passw", b"secret", b"token", b"api")
ASSIGN_CHARS = 12
ACCESS = re.compile(rb"AKIA[A-Z0-9]{14,}")
# Runs are whole: looking back saves a search from each of their later characters.
HEX = re.compile(rb"(?<![0-9a-f])[0-9a-f]{16,}")
RANDOM = re.compile(rb"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{12,}")
#: Spans are listed by start, then in this order.
KINDS = ("assign", "access", "hex", "random")

ALPHABET = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
STATES = len(ALPHABET)
#: State of each byte value, or ``STATES`` outside the alphabet.
STATE = np.full(256, STATES, np.int64)
STATE[np.frombuffer(ALPHABET, np.uint8)] = np.arange(STATES)
#: Natural log of the odds at which a run counts as random.
LEAST_ODDS = 10.0

MARK = b"[SECRET]"
SPANS = "array<struct<kind: string, start: long, end: long>>"

Span = tuple[int, int, int]  # start and end in bytes, and the place in KINDS


def known_secrets(text: bytes) -> list[Span]:
    """Matches of the known shapes, leftmost and not overlapping within a kind."""
    found: list[Span] = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        found += [(*m.span(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_CHARS]
    if b"AKIA" in text:
        found += [(*m.span(), 1) for m in ACCESS.finditer(text)]
    found += [(*m.span(), 2) for m in HEX.finditer(text)]
    return sorted(found, key=lambda span: (span[0], span[2]))


def secret_value(match: bytes, kind: int) -> bytes:
    """A match without the name that a value is assigned to."""
    return ASSIGN.fullmatch(match)[2] if kind == 0 else match


def blanked(text: bytes, spans: list[Span]) -> bytes:
    """The text with spaces in place of the spans."""
    if not spans:
        return text
    rest = bytearray(text)
    for start, end, _ in spans:
        rest[start:end] = b" " * (end - start)
    return bytes(rest)


def pair_counts(text: bytes) -> np.ndarray:
    """How often each state follows each other one, as a flat table."""
    states = STATE[np.frombuffer(text, np.uint8)]
    pairs = states[:-1] * (STATES + 1) + states[1:]
    return np.bincount(pairs, minlength=(STATES + 1) ** 2).reshape(STATES + 1, -1)[:-1, :-1].ravel()


def shares(counts: np.ndarray, usual: np.ndarray | float) -> np.ndarray:
    """How likely each state follows each other one: what a corpus shows, with
    ``usual`` shares for what it does not, and the usual shares, half each."""
    counts = counts.reshape(STATES, STATES)
    seen = (counts + STATES * usual) / (counts.sum(axis=1, keepdims=True) + STATES)
    return (seen + usual) / 2


@functools.cache
def code_shares() -> np.ndarray:
    """How likely each state follows each other one in the standard library's top-level modules."""
    modules = sorted(pathlib.Path(sysconfig.get_path("stdlib")).glob("*.py"))
    counts = sum((pair_counts(blanked(text, known_secrets(text)))
                  for text in map(pathlib.Path.read_bytes, modules)), np.zeros(STATES * STATES, np.int64))
    smooth = counts.reshape(STATES, STATES) + 1.0
    return smooth / smooth.sum(axis=1, keepdims=True)


def random_odds(ordinary: np.ndarray, secret: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of each transition, secret against ordinary, from
    their counts in a corpus."""
    return np.log(shares(secret, 1 / STATES)) - np.log(shares(ordinary, code_shares()))


def train(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Train both models on all texts; returns the table of ``random_odds``.

    The table has one number per pair of characters, whatever the corpus holds.
    A corpus without any such pair gives zeros, by which nothing looks random.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, STATES * STATES), np.int64)
        for batch in batches:
            for value in batch.column(0):
                if text := value.as_py():
                    known = known_secrets(text)
                    total[0] += pair_counts(blanked(text, known))
                    for start, end, kind in known:
                        total[1] += pair_counts(secret_value(text[start:end], kind))
        seen = np.flatnonzero(total.ravel())
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen), pa.array(total.ravel()[seen])], names=["transition", "times"]
        )

    counted = docs.select(F.col(text_col).cast("binary")).mapInArrow(
        count, "transition long, times long"
    )
    counts = np.zeros(2 * STATES * STATES)
    for row in counted.groupBy("transition").agg(F.sum("times").alias("times")).collect():
        counts[row.transition] = row.times
    return random_odds(*np.split(counts, 2)) if counts.any() else counts[:STATES * STATES].reshape(STATES, -1)


def all_secrets(text: bytes, odds: np.ndarray) -> list[Span]:
    """Known secrets, and random runs outside them."""
    found = known_secrets(text)
    for m in RANDOM.finditer(blanked(text, found)):
        states = STATE[np.frombuffer(m[0], np.uint8)]
        if odds[states[:-1], states[1:]].sum() >= LEAST_ODDS:
            found.append((*m.span(), len(KINDS) - 1))
    return sorted(found, key=lambda span: (span[0], span[2]))


def in_characters(text: bytes, places: set[int]) -> dict[int, int]:
    """Character offsets of byte offsets that do not split a character."""
    found, before, characters = {}, 0, 0
    for place in sorted(places):
        characters += len(text[before:place].decode("utf-8", "replace"))
        found[place], before = characters, place
    return found


def secrets(text: str, odds: np.ndarray) -> Column:
    """Column with the secrets of a text column, as kind, start and end in characters."""

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            text = value.as_py() or b""
            found = all_secrets(text, odds)
            at = in_characters(text, {place for span in found for place in span[:2]})
            rows.append([{"kind": KINDS[kind], "start": at[a], "end": at[b]}
                         for a, b, kind in found])
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        return pa.array(rows, pa.list_(kind))

    return spans(F.col(text).cast("binary"))


def masked(text: str, odds: np.ndarray) -> Column:
    """A text column with every secret replaced by a mark; null stays null."""

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            text = value.as_py()
            if text and (found := all_secrets(text, odds)):
                parts, at = [], 0
                for start, end, _ in found:
                    if start >= at:
                        parts += [text[at:start], MARK]
                    at = max(at, end)
                text = b"".join([*parts, text[at:]])
            rows.append(text)
        return pa.array(rows, pa.binary()).cast(pa.string())

    return mask(F.col(text).cast("binary"))


def find_secrets(
    docs: DataFrame, odds: np.ndarray, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The secrets of every document: ``id_col`` and ``secrets``, an array of
    ``kind``, ``start`` and ``end``.

    One row per input row: repeated rows and null ids stay, a null or empty
    text has no secrets, and other columns are ignored.
    """
    return docs.select(F.col(id_col), secrets(text_col, odds).alias("secrets"))
