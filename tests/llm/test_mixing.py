"""Source targets against plain water filling, and copies near their targets."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tidemart.llm.mixing import mix, mixed_documents
from tidemart.sinks.scratch import Scratch


def plain_targets(sizes: dict) -> dict:
    """Share by weight; what exceeds a limit is shared again among the others."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    left, free, target = 1.5 * sum(sizes.values()), set(sizes), dict.fromkeys(sizes, 0.0)
    while free and left > 1e-9:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if target[s] + unit * weight[s] >= 2 * sizes[s]}
        for s in free:
            more = min(unit * weight[s], 2 * sizes[s] - target[s])
            target[s] += more
            left -= more
        free -= full
    return target


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    names = ["b", "a", "B", "é", "z", "zz", "", None]
    return [(i, " ".join(["w"] * rng.randint(0, 40)), names[min(rng.randrange(16), 7)])
            for i in range(4000)]


def test_targets_and_copies(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns(
        {"size": F.lit("x"), "target": F.lit("y"), "of": F.lit("z")})
    found = mix(docs, Scratch(spark)).select("doc.doc_id", "doc.source", "size", "source_size",
                                             "target", "copies").collect()
    assert len(found) == len(rows)
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        targets[r.source] = r.target
        assert 0 <= r.copies <= 2
    assert targets == pytest.approx(plain_targets(sizes))
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, rel=0.12)
    again = mix(docs.repartition(5), Scratch(spark)).select("doc.doc_id", "copies").collect()
    assert dict(tuple(r) for r in again) == {r.doc_id: r.copies for r in found}


def test_emitted_rows_keep_their_columns(spark, rows):
    docs = spark.createDataFrame(rows[:500], "doc_id long, text string, source string")
    copies = {r.doc_id: r.copies for r in mix(docs, Scratch(spark)).select("doc.doc_id", "copies").collect()}
    emitted = mixed_documents(docs, Scratch(spark))
    assert emitted.columns == docs.columns
    counted = {r.doc_id: r["count"] for r in emitted.groupBy("doc_id").count().collect()}
    assert counted == {i: n for i, n in copies.items() if n}


def test_nulls_repeats_and_empty_table(spark):
    schema = "doc_id long, text string, source string"
    odd = [(None, None, None), (1, "a b", None), (1, "a b", None), (2, None, "s"), (3, "", "s")]
    found = mix(spark.createDataFrame(odd, schema), Scratch(spark)).collect()
    assert sorted((r.size, r.source_size, r.target) for r in found) == [
        (0, 0, 0.0), (0, 0, 0.0), (0, 4, 6.0), (2, 4, 6.0), (2, 4, 6.0)]
    assert mix(spark.createDataFrame([], schema), Scratch(spark)).count() == 0
