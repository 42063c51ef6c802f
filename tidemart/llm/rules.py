"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements
and one bit per failed rule, so that a policy, which is a versioned set of
rules, applies later as a bit mask without reading a text again. So does the
question of what each rule of a policy costs.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tidemart.llm.columns import all_columns, quoted

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
    "n_upper", "n_letters",
)
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
UPPER = bytes(range(ord("A"), ord("Z") + 1))
LOWER = bytes(range(ord("a"), ord("z") + 1))
#: Bytes that continue a character in UTF-8.
CONTINUING = bytes(range(0x80, 0xC0))

#: Each rule fails where its condition over the measurements holds. A rule's
#: bit is its place here: append new rules, never move old ones.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 12 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_lines > 3 AND 10 * n_dup_lines > 4 * n_lines",
    "shouting": "10 * n_upper > 4 * n_letters",
}


class Policy(NamedTuple):
    """A named set of rules; the name carries the version."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base-1", ("too_few_words", "repeated_phrases"))
WEB_TEXT = Policy("web-text-1", tuple(RULES))


def repeated_words(words: list[bytes]) -> int:
    """Words inside any three-word window that occurs twice or more."""
    if len(words) < 4:
        return 0
    number = {word: k for k, word in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    pairs = ids[:-1] * len(number) + ids[1:]
    if len(number) >= 1 << 21:  # three numbers would not fit in 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(number) + ids[2:]
    _, of, times = np.unique(windows, return_inverse=True, return_counts=True)
    again = times[of] > 1
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[shift:shift + len(again)] |= again
    return int(inside.sum())


def measure(text: bytes) -> tuple[int, ...]:
    """The measurements of one text, in the order of ``MEASURES``."""

    def count(of: bytes) -> int:
        return len(text) - len(text.translate(None, of))

    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    upper = count(UPPER)
    return (
        len(words), len(text) - count(WHITE_SPACE) - count(CONTINUING), count(SYMBOLS),
        len(lines), len(lines) - len(set(lines)), repeated_words(words),
        upper, upper + count(LOWER),
    )


def measured(text: str) -> Column:
    """Struct column with the measurements of a text column; null counts as empty."""

    @F.arrow_udf(f"struct<{', '.join(f'{name}: long' for name in MEASURES)}>")
    def measures(texts: pa.Array) -> pa.Array:
        rows = np.array([measure(t.as_py() or b"") for t in texts], np.int64)
        columns = rows.reshape(-1, len(MEASURES)).T
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=list(MEASURES))

    # Spark repeats a deterministic function for each filter that uses its result.
    return measures.asNondeterministic()(F.col(text).cast("binary"))


def with_ledger(docs: DataFrame, text_col: str = "text", name: str = "ledger") -> DataFrame:
    """Add the struct column ``name``: the measurements and the long ``failures``.

    All rows and columns stay; a column already called ``name`` is replaced.
    A null text has no words and is measured as an empty one.
    """
    bits = [
        F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long")
        for bit, condition in enumerate(RULES.values())
    ]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    others = [F.col(f"row.{quoted(c)}").alias(c) for c in docs.columns if c != name]
    return (
        docs.select(F.struct(*all_columns(docs)).alias("row"), measured(text_col).alias("m"))
        .select("row", "m.*")
        .select(*others, F.struct(*MEASURES, failures.alias("failures")).alias(name))
    )


def passes(policy: Policy, name: str = "ledger") -> Column:
    """Whether a row of the ledger fails none of the policy's rules."""
    return F.col(f"{name}.failures").bitwiseAND(F.lit(policy.mask)) == 0


def ablation(ledger: DataFrame, policy: Policy, name: str = "ledger") -> DataFrame:
    """What each rule of a policy rejects, alone and with the others.

    Returns ``version``, ``rule``, ``failed`` (documents that fail the rule)
    and ``only_here`` (documents the policy would keep without it). Documents
    are first counted per pattern of failure bits, of which there are few.
    """
    bits = F.col(f"{name}.failures").bitwiseAND(F.lit(policy.mask)).alias("bits")
    patterns = ledger.select(bits).groupBy("bits").count()
    rules = F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(1 << list(RULES).index(rule)).cast("long").alias("bit"))
        for rule in policy.rules
    ])
    return (
        patterns.select("bits", "count", F.inline(rules))
        .groupBy(F.lit(policy.version).alias("version"), "rule")
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0))
            .alias("failed"),
            F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count")).otherwise(0))
            .alias("only_here"),
        )
    )
