"""Text checks and rewrites: money and count validation, masking, search."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money as the shop database writes it: digits, then optionally a point and
# one or two decimals. ``\z`` anchors at the true end of the text.
DECIMAL_TEXT = r"^[0-9]+(\.[0-9]{1,2})?\z"
# A plain non-negative integer.
PLAIN_INT_TEXT = r"^[0-9]+\z"


def decimal_text_ok(text: Column) -> Column:
    """True when ``text`` is a money amount; false for null, empty or other."""
    return F.coalesce(text.rlike(DECIMAL_TEXT), F.lit(False))


def plain_int_text_ok(text: Column) -> Column:
    """True when ``text`` is a plain non-negative integer."""
    return F.coalesce(text.rlike(PLAIN_INT_TEXT), F.lit(False))


def mask_prefix(text: Column, keep: int = 4, stars: int = 9) -> Column:
    """Keep the first ``keep`` characters and append ``stars`` asterisks.

    Shorter values keep what they have ('13' gives '13*********'); null stays
    null.
    """
    return F.concat(F.substring(text, 1, keep), F.lit("*" * stars))


def search_terms(keyword: str | None) -> list[str]:
    """The terms of a keyword: its maximal runs of non-white-space characters."""
    return (keyword or "").split()


def contains_all_terms(text: Column, keyword: str | None) -> Column:
    """True when ``text`` contains every term of ``keyword``, ignoring case.

    Both sides are lower-cased in Unicode by Spark. A keyword with no terms
    matches every row, a null text included; otherwise a null text never
    matches.
    """
    terms = sorted(set(search_terms(keyword)))
    if not terms:
        return F.lit(True)
    lowered = F.lower(text)
    checks = [lowered.contains(F.lower(F.lit(term))) for term in terms]
    return F.coalesce(reduce(lambda a, b: a & b, checks), F.lit(False))
