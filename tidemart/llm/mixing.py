"""Mixing sources to target weights.

Each source gets a target number of words. A document of a source is then
emitted as often as the source's words must repeat: the whole number of times,
plus one more copy with the probability that is left, decided by a hash of the
document so that reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemart.llm.columns import all_columns
from tidemart.sinks.scratch import Scratch

WORD = r"[^\x20\x09-\x0D]+"
#: Weights in the order of the sources, repeating.
WEIGHTS = (5, 2, 1)
#: Words to take, as a share of all words.
SHARE = 1.5
#: No source is repeated more often than this.
MOST_REPEATS = 2.0
SEED = 17
INDEX_BITS = 33  # monotonically_increasing_id counts within a partition below these


def word_count(text: str) -> Column:
    """Number of words of a text column; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_sizes(docs: DataFrame, source_col: str, scratch: Scratch) -> DataFrame:
    """``source``, its ``source_size`` and its ``place`` in code-point order, null last.

    There can be a great many sources. They are sorted in partitions, and a
    partition's sources are numbered from the number of those before it.
    """
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.sum("size").alias("source_size"))
    ordered = scratch.save(
        sizes.orderBy(F.col("source").asc_nulls_last()).withColumn(
            "row", F.monotonically_increasing_id())
    )
    part = F.shiftright("row", INDEX_BITS)
    parts = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    first = parts.select("part", F.coalesce(earlier, F.lit(0)).alias("first"))
    within = F.col("row") - F.shiftleft(part, INDEX_BITS)
    return ordered.withColumn("part", part).join(first, "part").select(
        "source", "source_size", (F.col("first") + within).alias("place")
    )


def with_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target``: ``share`` of all words, by weight, none above its limit.

    Targets are ``level * weight`` up to ``most`` times the source's size. The
    level rises as sources reach their limit and leave their excess to the
    others; each round reads the sources once and returns one row.
    """
    limit = most * F.col("source_size")
    level = 0.0
    while True:
        full = limit <= level * F.col("weight")
        row = sources.agg(
            F.sum("source_size").alias("words"),
            F.sum(F.when(full, limit)).alias("limited"),
            F.sum(F.when(~full, F.col("weight"))).alias("weight"),
        ).first()
        if not row.weight:
            break
        now = (share * row.words - (row.limited or 0.0)) / row.weight
        if now <= level:
            break
        level = now
    return sources.withColumn("target", F.least(limit, F.lit(level) * F.col("weight")).cast("double"))


def mix(
    docs: DataFrame,
    scratch: Scratch,
    share: float = SHARE,
    weights: tuple[int, ...] = WEIGHTS,
    most: float = MOST_REPEATS,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each document.

    Returns ``docs`` as the struct ``doc`` with ``size`` (words), ``source_size``,
    ``target`` (words to take from the source) and ``copies``. Documents without
    a source are a source of their own, the last. Documents without words are
    taken as the rate of their source says, which is once at least if it has no
    words at all. Repeated rows share their copies' outcome. An empty table
    gives an empty result.
    """
    sized = docs.select(
        F.struct(*all_columns(docs)).alias("doc"), word_count(text_col).alias("size"),
        F.col(source_col).alias("source"), F.xxhash64(F.lit(SEED), id_col, text_col).alias("hash"),
    )
    sizes = source_sizes(
        docs.select(source_col, word_count(text_col).alias("size")), source_col, scratch)
    weight = F.element_at(
        F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    targets = scratch.save(
        with_targets(sizes.withColumn("weight", weight), share, most).drop("place", "weight"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    chance = F.shiftrightunsigned("hash", 11) / F.lit(float(1 << 53))
    copies = F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("long")
    return (
        sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .withColumn("rate", rate)
        .select("doc", "size", "source_size", "target", copies.alias("copies"))
    )


def mixed_documents(docs: DataFrame, scratch: Scratch, **options) -> DataFrame:
    """The rows of ``docs``, each as often as ``mix`` takes it; options as there."""
    return (
        mix(docs, scratch, **options).where("copies > 0")
        .select("doc", F.explode(F.sequence(F.lit(1), "copies")))
        .select("doc.*")
    )
