"""SimHash groups against all-pairs comparison, on texts made up for the test."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tidemart.llm.near_duplicates import fingerprint_links, near_duplicate_groups
from tidemart.operators.components import connected_components
from tidemart.sinks.scratch import Scratch


def plain_fingerprint(text: str | None, size: int = 4) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64)
               if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(values: dict, bits: int = 4) -> dict:
    """Smallest reachable id by repeated comparison of all pairs."""
    least = dict.fromkeys(values)
    least = {k: k for k in least}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (values[a] ^ values[b]).bit_count() <= bits and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "one"), (4, "ONE"), (5, "é" * 50_000)]
    for i in range(60):
        base = rng.choices(words, k=rng.randint(5, 400))
        rows.append((100 + 3 * i, " ".join(base)))
        base[rng.randrange(len(base))] = "changed"
        rows.append((101 + 3 * i, "  ".join(base)))
        rows.append((102 + 3 * i, " ".join(base).upper()))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clashing = docs.withColumns({"fingerprint": F.lit("x"), "component_id": F.lit(1), "id": F.lit(2)})
    found = near_duplicate_groups(clashing, Scratch(spark)).collect()
    prints = {i: plain_fingerprint(t) for i, t in rows}
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == plain_groups(prints)
    assert len(found) == len(rows)


def test_null_ids_repeated_rows_and_empty_table(spark):
    schema = "doc_id long, text string"
    rows = [(None, "a b c d e"), (7, "a b c d e"), (7, "a b c d e"), (None, "z")]
    found = near_duplicate_groups(spark.createDataFrame(rows, schema), Scratch(spark)).collect()
    assert sorted((str(r.doc_id), r.component_id) for r in found if r.component_id) == [
        ("7", 7), ("7", 7), ("None", 7)]
    assert len(found) == 4
    assert near_duplicate_groups(spark.createDataFrame([], schema), Scratch(spark)).count() == 0


def test_long_lists_are_compared_in_blocks(spark):
    """3,000 fingerprints share three bytes, so they meet in several blocks."""
    rng = np.random.default_rng(5)
    values = np.unique(rng.integers(0, 2**22, 3000, dtype=np.int64))
    table = spark.createDataFrame([(int(v),) for v in values], "fingerprint long")
    scratch = Scratch(spark)
    found = {r.vertex: r.component for r in
             connected_components(fingerprint_links(table, 4), scratch).collect()}
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 4
    label = np.arange(len(values))
    while True:
        now = np.array([label[row].min() for row in near])
        if (now == label).all():
            break
        label = now
    assert {int(v): found.get(int(v), int(v)) for v in values} == {
        int(v): int(values[k]) for v, k in zip(values, label)}
