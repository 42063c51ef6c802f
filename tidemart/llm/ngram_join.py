"""Groups of documents that share most of their word n-grams.

Two documents link if their sets of n-grams have a Jaccard similarity of at
least 0.8, and linked documents form groups. The join is partitioned vertically.
All n-grams have one global order, common ones last, and the order is cut into
fragments. A pair's overlap is counted in each fragment on its own, and the
counts are summed per pair, so no task needs a whole set, however long.

Which pairs to count comes from the start of the order. A pair that links must
share an n-gram among the first ones of both sets, and more of them the closer
the sets are in size. As common n-grams come last, a passage that many documents
share brings hardly any of them together.

Equal sets enter once. In a large group of near copies, each set is first
compared with one typical set that it shares many n-grams with. Only sets that
are still apart after that meet each other, so a group costs about as many
comparisons as it has members, not the square. Of those, pairs whose parities
differ too much to link are left out before anything is counted.

Lists of n-grams take far more room than anything else here. Each stored table that
holds them is removed as soon as no later step needs them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from tidemart.llm.bit_filter import bit_filter, holds
from tidemart.operators.components import connected_components
from tidemart.sinks.scratch import Scratch

#: Order values have 63 bits: whether the n-gram is common, then its hash.
COMMON = np.int64(1 << 62)
FRAGMENT_BITS = 4
#: An n-gram is common if it makes up one in so many of all.
COMMON_SHARE = 1 << 23
BLOCK_NGRAMS = 4_000_000
#: Bits of a set's parities, in words of 64.
PARITY_WORDS = 8
#: Places in the filter of sets to compare.
FILTER_BITS = 24
FACTOR = 0x9E3779B97F4A7C15


def ngram_hashes(text: bytes | None, size: int) -> np.ndarray:
    """The distinct n-grams of a text as sorted 62-bit hashes.

    Words are runs of bytes other than ASCII white space, with A-Z in lower
    case. A shorter text than an n-gram counts as one n-gram.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    n = max(1, len(words) - size + 1)
    mixed = np.zeros(n, np.uint64)
    for place in range(min(size, len(words))):
        mixed += hashes[place:place + n] * np.uint64(pow(FACTOR, place + 1, 1 << 64))
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(FACTOR)
    mixed ^= mixed >> np.uint64(29)
    return np.unique((mixed >> np.uint64(2)).view(np.int64))


def set_key(hashes: np.ndarray) -> bytes:
    """Names a set of n-grams."""
    return xxhash.xxh3_128_digest(hashes.tobytes())


def parities(hashes: np.ndarray) -> np.ndarray:
    """For each of a number of classes of n-grams, whether a set has an odd number of them.

    Two sets differ in at least as many n-grams as parities.
    """
    bits = 64 * PARITY_WORDS
    return np.packbits(np.bincount(hashes & (bits - 1), minlength=bits) & 1).view(np.int64)


def in_order(hashes: np.ndarray, common: np.ndarray) -> np.ndarray:
    """A set in the global order, common n-grams last."""
    if not len(common):
        return hashes
    at = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
    return np.sort(np.where(common[at] == hashes, hashes | COMMON, hashes))


def common_ngrams(texts: DataFrame, size: int, scratch: Scratch) -> np.ndarray:
    """N-grams that make up at least one in ``COMMON_SHARE`` of all, sorted.

    There are at most ``COMMON_SHARE`` of them, whatever the corpus. Each block of
    documents reports what it holds more than once. An n-gram that is common but
    never repeats in a block may be missed, which costs work but changes no
    result: any order finds the same pairs.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def report() -> pa.RecordBatch:
            ngrams, times = np.unique(np.concatenate(block), return_counts=True)
            often = times > 1
            return pa.RecordBatch.from_arrays(
                [pa.array(np.append(ngrams[often], -1)), pa.array(np.append(times[often], waiting))],
                names=["ngram", "times"])

        block, waiting = [], 0
        for batch in batches:
            for text in batch.column(0):
                block.append(ngram_hashes(text.as_py(), size))
                waiting += len(block[-1])
                if waiting >= BLOCK_NGRAMS:
                    yield report()
                    block, waiting = [], 0
        if waiting:
            yield report()

    counted = scratch.save(
        texts.mapInArrow(count, "ngram long, times long").groupBy("ngram").agg(F.sum("times").alias("times")))
    total = counted.where("ngram = -1").first()
    if not total:
        scratch.drop(counted)
        return np.zeros(0, np.int64)
    often = counted.where((F.col("ngram") >= 0) & (F.col("times") * COMMON_SHARE >= total.times))
    found = np.sort(often.select("ngram").toArrow().column(0).to_numpy())
    scratch.drop(counted)
    return found


def least_shared(a: Column | int, similarity: int) -> Column | int:
    """N-grams that a set of ``a`` shares at least with any set it links to."""
    return -(-a * similarity // 100)


def first_ngrams(text: str, size: int, similarity: int, common: np.ndarray) -> Column:
    """Column with a text's set: its ``key``, size ``n``, parities, and first n-grams in the order."""
    longs = pa.list_(pa.int64())
    kind = pa.struct([("key", pa.binary()), ("n", pa.int64()), ("odd", longs), ("first", longs)])

    @F.arrow_udf("struct<key: binary, n: long, odd: array<long>, first: array<long>>")
    def read(texts: pa.Array) -> pa.Array:
        keys, sizes, odd, firsts = [], [], [], [np.zeros(0, np.int64)]
        for text in texts:
            hashes = ngram_hashes(text.as_py(), size)
            n = len(hashes)
            keys.append(set_key(hashes) if n else None)
            sizes.append(n)
            odd.append(parities(hashes))
            firsts.append(in_order(hashes, common)[:n - least_shared(n, similarity) + 1] if n else hashes)
        ends = pa.array(np.cumsum(list(map(len, firsts))), pa.int32())
        lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(firsts)))
        return pa.StructArray.from_arrays(
            [pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()), pa.array(odd, longs), lists],
            fields=list(kind))

    return read(F.col(text).cast("binary"))


def fragments(texts: DataFrame, size: int, common: np.ndarray, needed: np.ndarray) -> DataFrame:
    """The sets whose place is in the filter ``needed``, cut into fragments."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, numbers, parts = [], [], []
            for text in batch.column(0):
                hashes = ngram_hashes(text.as_py(), size)
                key = set_key(hashes)
                if not len(hashes) or not holds(needed, np.array([int.from_bytes(key[:3])]))[0]:
                    continue
                ordered = in_order(hashes, common)
                of = ordered >> (63 - FRAGMENT_BITS)
                for part in np.split(ordered, np.flatnonzero(np.diff(of)) + 1):
                    keys.append(key)
                    numbers.append(int(part[0] >> (63 - FRAGMENT_BITS)))
                    parts.append(part)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.binary()), pa.array(numbers, pa.int32()),
                 pa.array(parts, pa.list_(pa.int64()))], names=["key", "fragment", "ngrams"])

    return texts.mapInArrow(cut, "key binary, fragment int, ngrams array<long>")


def linked(a: str, b: str, shared: str, similarity: int) -> Column:
    """Whether sets of ``a`` and ``b`` n-grams that share so many are similar enough."""
    return F.col(shared) * (100 + similarity) >= (F.col(a) + F.col(b)) * similarity


def could_link(a: str, b: str, shared: Column, similarity: int) -> Column:
    """Whether sets that share so many of their first n-grams could be similar enough.

    Past the end of the list that ends first, they share at most the rest of that set.
    """
    rest = F.ceil(F.greatest(a, b) * similarity / 100) - 1
    return (shared + rest) * (100 + similarity) >= (F.col(a) + F.col(b)) * similarity


def close_enough(a: str, b: str, odd_a: str, odd_b: str, similarity: int) -> Column:
    """Whether sets with these parities could be similar enough."""
    apart = sum(F.bit_count(F.get(odd_a, F.lit(k)).bitwiseXOR(F.get(odd_b, F.lit(k)))) for k in range(PARITY_WORDS))
    both = F.col(a) + F.col(b)
    return (both - apart) * (100 + similarity) >= 2 * both * similarity


def similar_sizes(a: Column, b: Column, similarity: int) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * similarity


def typical_pairs(lists: DataFrame, similarity: int) -> DataFrame:
    """Each set with the typical set that it shares most lists with.

    ``lists`` has a row for each ``ngram`` and ``number`` of a set, with ``n``
    and ``degree``, the number of its first n-grams that other sets have too.
    Edits make n-grams of their own, so the original among near copies leads.
    Each class of sizes has its own leader, and sets also meet the one of the
    class below, which ties the classes of one group together.
    """
    size_class = F.floor(F.log(100 / similarity, "n"))
    classed = lists.withColumn("class", size_class)
    leaders = classed.groupBy("ngram", "class").agg(F.max(F.struct("degree", "number", "n")).alias("leader"))
    met = (
        lists.withColumn("class", F.explode(F.array(size_class, size_class - 1)))
        .join(leaders, ["ngram", "class"])
        .where((F.col("number") != F.col("leader.number"))
               & similar_sizes(F.col("n"), F.col("leader.n"), similarity))
    )
    shared = met.groupBy(
        F.col("number").alias("a"), F.col("n").alias("n_a"),
        F.col("leader.number").alias("b"), F.col("leader.n").alias("n_b"), F.col("leader.degree").alias("degree"),
    ).agg(F.count("*").alias("shared")).where(could_link("n_a", "n_b", F.col("shared"), similarity))
    best = F.max(F.struct("shared", "degree", "b", "n_b")).alias("best")
    return shared.groupBy("a", "n_a").agg(best).select("a", "n_a", "best.b", "best.n_b")


def remaining_pairs(lists: DataFrame, similarity: int) -> DataFrame:
    """All pairs of sets of different groups that could link.

    Sets of a list's main group need not meet each other, only the others. Two
    sets share at most as many first n-grams as either shares with any set, and
    differ in at least as many n-grams as parities.
    """
    main = (
        lists.groupBy("ngram", "group").agg(F.count("*").alias("members"))
        .groupBy("ngram").agg(F.max(F.struct("members", "group")).alias("main"), F.count("*").alias("groups"))
        .where("groups > 1").select("ngram", F.col("main.group").alias("main"))
    )
    mixed = lists.join(main, "ngram").select("ngram", "number", "n", "odd", "degree", "group", "main")
    one = mixed.where("group != main").select(
        "ngram", F.col("number").alias("a"), F.col("n").alias("n_a"), F.col("degree").alias("degree_a"),
        F.col("odd").alias("odd_a"), F.col("group").alias("group_a"))
    other = mixed.select("ngram", F.col("number").alias("b"), F.col("n").alias("n_b"), "odd", "degree", "group", "main")
    once = (F.col("group") == F.col("main")) | (F.col("a") < F.col("b"))
    met = one.join(other, "ngram").where(
        (F.col("group_a") != F.col("group")) & once & similar_sizes(F.col("n_a"), F.col("n_b"), similarity)
        & could_link("n_a", "n_b", F.least("degree", "degree_a"), similarity)
        & close_enough("n_a", "n_b", "odd_a", "odd", similarity))
    # A pair can meet either way round, as lists differ in their main group.
    sides = [F.struct(F.col(x).alias("number"), F.col(n).alias("n")) for x, n in (("a", "n_a"), ("b", "n_b"))]
    pair = met.select(F.least(*sides).alias("one"), F.greatest(*sides).alias("other")).select(
        F.col("one.number").alias("a"), F.col("one.n").alias("n_a"),
        F.col("other.number").alias("b"), F.col("other.n").alias("n_b"))
    return (
        pair.groupBy("a", "n_a", "b", "n_b").agg(F.count("*").alias("shared"))
        .where(could_link("n_a", "n_b", F.col("shared"), similarity)).select("a", "n_a", "b", "n_b")
    )


def similar_groups(
    docs: DataFrame,
    scratch: Scratch,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = 5,
    similarity: int = 80,
) -> DataFrame:
    """Group documents by the Jaccard similarity, in percent, of their word n-grams.

    Returns ``id_col``, ``n_shingles`` (distinct n-grams) and ``component_id``,
    the smallest id reachable through links, one row per input row. A document
    without a word, or with a null text, links with nothing. Rows with a null id
    take part and get their group's smallest id, null if no member has one.
    Repeated rows stay repeated, other columns are ignored, and an empty table
    gives an empty result.
    """
    texts = docs.select(F.col(text_col).cast("binary").alias("text"))
    common = common_ngrams(texts, size, scratch)
    read = first_ngrams(text_col, size, similarity, common)
    rows = scratch.save(docs.select(F.col(id_col).alias("id"), read.alias("set")).select("id", "set.*"))
    sets = scratch.save(
        rows.where("n > 0").groupBy("key").agg(
            F.min("id").alias("least"), F.first("n").alias("n"), F.first("odd").alias("odd"),
            F.first("first").alias("first"))
        .withColumn("number", F.monotonically_increasing_id()))
    rows = scratch.narrow(rows, "id", "key", "n")

    postings = sets.select("number", "n", F.explode("first").alias("ngram"))
    several = postings.groupBy("ngram").agg(F.count("*").alias("sets")).where("sets > 1").select("ngram")
    shared = scratch.save(postings.join(several, "ngram"))
    sets = scratch.narrow(sets, "key", "number", "least", "n", "odd")
    degrees = shared.groupBy("number").agg(F.count("*").alias("degree"))
    lists = scratch.save(shared.join(degrees, "number"))
    scratch.drop(shared)

    def links(pairs: DataFrame) -> DataFrame:
        pairs = scratch.save(pairs)
        numbers = pairs.select(F.col("a").alias("number")).union(pairs.select("b")).distinct()
        wanted = scratch.save(sets.join(numbers, "number", "left_semi").select("key", "number"))
        place = F.conv(F.hex(F.substring("key", 1, 3)), 16, 10).cast("long")
        parts = fragments(texts, size, common, bit_filter(wanted.select(place), FILTER_BITS))
        once = parts.groupBy("key", "fragment").agg(F.first("ngrams").alias("ngrams"))
        parts = scratch.save(once.join(wanted, "key").drop("key"))
        of_a = parts.select(F.col("number").alias("a"), "fragment", F.col("ngrams").alias("in_a"))
        of_b = parts.select(F.col("number").alias("b"), "fragment", F.col("ngrams").alias("in_b"))
        overlaps = pairs.join(of_a, "a").join(of_b, ["b", "fragment"]).select(
            "a", "b", "n_a", "n_b", F.size(F.array_intersect("in_a", "in_b")).alias("shared"))
        total = overlaps.groupBy("a", "b", "n_a", "n_b").agg(F.sum("shared").alias("shared"))
        found = scratch.save(total.where(linked("n_a", "n_b", "shared", similarity)).select("a", "b"))
        for done in (pairs, wanted, parts):
            scratch.drop(done)
        return found

    def grouped(found: DataFrame) -> DataFrame:
        groups = connected_components(found, scratch)
        return scratch.save(groups.select(F.col("vertex").alias("number"), F.col("component").alias("group")))

    def in_groups(table: DataFrame, groups: DataFrame) -> DataFrame:
        return table.join(groups, "number", "left").withColumn("group", F.coalesce("group", "number"))

    found = links(typical_pairs(lists, similarity))
    apart = scratch.save(in_groups(lists, grouped(found)).join(sets.select("number", "odd"), "number"))
    scratch.drop(lists)
    more = links(remaining_pairs(apart, similarity))
    scratch.drop(apart)
    groups = grouped(found.union(more))

    members = scratch.save(in_groups(sets.select("key", "number", "least"), groups))
    smallest = scratch.save(members.groupBy("group").agg(F.min("least").alias("component_id")))
    of_key = scratch.save(members.join(smallest, "group").select("key", "component_id"))
    return rows.join(of_key, "key", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
