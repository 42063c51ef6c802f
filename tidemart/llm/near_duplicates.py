"""Near duplicates by SimHash, found through an index on byte positions.

Every text gets a 64-bit fingerprint of its word shingles. Fingerprints that
differ in few bits link, and linked fingerprints form groups. With at most four
differing bits, at most four of the eight bytes differ, so a linked pair shares
at least four bytes in place. The index therefore lists fingerprints under
three bytes and their places: the 20 triples below are chosen so that any four
places contain one of them, and no linked pair can be missed. (Lists under
single bytes would each hold a 256th of the corpus and grow with its square.)
Within a list, the shared bytes of each pair are tallied, pairs short of the
guaranteed number are dropped, and the rest are verified bit by bit.

Exact copies share a fingerprint and enter the index once. A long list is cut
into blocks that meet in separate tasks, and each block keeps only the links
that hold its groups together, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from tidemart.llm.columns import all_columns, quoted
from tidemart.operators.components import connected_components
from tidemart.sinks.scratch import Scratch

SEED = 42
PLACES = 8
# A triple of places is indexed if it lies in one of these groups, or has two
# places in a group and one in the next.
GROUPS = ((0, 1, 2), (3, 4, 5), (6, 7))
BLOCK = 1024


def place_triples() -> list[tuple[int, int, int]]:
    """The triples of byte places to index: every four places contain one."""
    group = {place: g for g, places in enumerate(GROUPS) for place in places}

    def indexed(triple: tuple[int, ...]) -> bool:
        of = [group[p] for p in triple]
        return any(of.count(g) == 3 or of.count(g) == 2 and (g + 1) % 3 in of for g in range(3))

    return [t for t in combinations(range(PLACES), 3) if indexed(t)]


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of one text; 0 if it has no word.

    Words are runs of bytes other than ASCII white space, with A-Z in lower
    case. A shorter text than a shingle counts as one shingle. Shingles are
    hashed in blocks, so memory does not grow with the text beyond its words.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    firsts, lasts = starts[:n].tolist(), ends[-n:].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        hashes = np.array(
            [xxhash.xxh64_intdigest(joined[a:b], SEED)
             for a, b in zip(firsts[at:at + (1 << 16)], lasts[at:at + (1 << 16)])],
            dtype="<u8",
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprint(text: str, shingle_words: int):
    """Column with the fingerprint of a text column, as a signed long."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = [text_fingerprint(t.as_py() or b"", shingle_words) for t in texts]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return fingerprints(F.col(text).cast("binary")).alias("fingerprint")


def block_links(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what lies within ``max_bits`` of each other in one block."""
    least_shared = PLACES - max_bits
    parent = list(range(len(members)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    links = []
    octets = members.view(np.uint8).reshape(-1, PLACES)
    for i in range(len(members) - 1):
        shared = (octets[i + 1:] == octets[i]).sum(axis=1)
        near = np.flatnonzero(shared >= least_shared) + i + 1
        for j in near[np.bitwise_count(members[near] ^ members[i]) <= max_bits].tolist():
            if (a := root(i)) != (b := root(j)):
                parent[b] = a
                links.append((i, j))
    return links


def fingerprint_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct fingerprints of a one-column table.

    Two fingerprints end up connected exactly if a chain of steps of at most
    ``max_bits`` bits leads from one to the other.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("the index finds pairs of at most 4 differing bits")

    def octet(place: int):
        return F.shiftrightunsigned("fingerprint", 8 * place).bitwiseAND(F.lit(255))

    keys = [
        F.lit(number << 24) + F.shiftleft(octet(x), 16) + F.shiftleft(octet(y), 8) + octet(z)
        for number, (x, y, z) in enumerate(place_triples())
    ]
    postings = fingerprints.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    lists = postings.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    # In a list of several blocks, every two blocks meet once.
    own = F.pmod(F.xxhash64("fingerprint"), "blocks").cast("int")
    met = (
        postings.join(lists.select("key", blocks.alias("blocks")), "key")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .groupBy("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            values = column.values.to_numpy()
            offsets = column.offsets.to_numpy()
            pairs = [np.empty((0, 2), np.int64)]
            for start, end in zip(offsets[:-1], offsets[1:]):
                if links := block_links(values[start:end].view(np.uint64), max_bits):
                    pairs.append(values[start:end][np.array(links)])
            found = np.concatenate(pairs)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"]
            )

    return met.mapInArrow(link, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame,
    scratch: Scratch,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_bits: int = 4,
) -> DataFrame:
    """Group documents whose fingerprints link, directly or through others.

    Returns ``id_col``, ``fingerprint`` (signed long) and ``component_id``, the
    smallest id of the group, one row per input row. A null text counts as
    empty; texts without a word have fingerprint 0 and link like any other.
    Rows with a null id take part and get their group's smallest id, which is
    null only if no member has one. Repeated rows stay repeated. Other columns
    are ignored. An empty table gives an empty result.
    """
    prints = scratch.save(
        docs.select(F.col(id_col).alias("id"), fingerprint(text_col, shingle_words))
    )
    distinct = scratch.save(prints.groupBy("fingerprint").agg(F.min("id").alias("least")))
    links = fingerprint_links(distinct.select("fingerprint"), max_bits)
    groups = connected_components(links, scratch).withColumnRenamed("vertex", "fingerprint")
    labelled = distinct.join(groups, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    # Stored, so that the join can split a large group.
    smallest = scratch.save(labelled.groupBy("component").agg(F.min("least").alias("component_id")))
    of_print = labelled.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(of_print, "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", "component_id"
    )


def without_near_duplicates(
    docs: DataFrame,
    scratch: Scratch,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_bits: int = 4,
) -> DataFrame:
    """One row of each near-duplicate group: the one with the smallest id.

    All columns stay. Repeated rows count as copies, and a row without an id
    stays only if its group has none with an id. The rows are stored once with
    a number each, as numbers given twice need not agree.
    """
    place = F.struct(F.col(id_col).isNull(), F.col(id_col), F.monotonically_increasing_id())
    rows = scratch.save(docs.select(place.alias("place"), F.struct(*all_columns(docs)).alias("doc")))
    texts = rows.select("place", F.col(f"doc.{quoted(text_col)}").alias("text"))
    groups = near_duplicate_groups(texts, scratch, "place", "text", shingle_words, max_bits)
    kept = groups.where("place = component_id").select(F.col("place.col3").alias("kept"))
    return rows.join(kept, F.col("place.col3") == F.col("kept"), "left_semi").select("doc.*")
