"""Connected components against a plain search over small random graphs."""

from __future__ import annotations

import random

import pytest

from tidemart.operators.components import connected_components
from tidemart.sinks.scratch import Scratch


def plain(edges):
    label = {v: v for e in edges for v in e}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


@pytest.mark.parametrize("kind", ["path", "star", "random"])
def test_components(spark, kind):
    rng = random.Random(1)
    edges = {
        "path": [(i, i + 1) for i in range(60)],
        "star": [(40, i) for i in range(80) if i != 40],
        "random": [(rng.randrange(120), rng.randrange(120)) for _ in range(90)],
    }[kind]
    edges = [e for e in edges if e[0] != e[1]]
    table = spark.createDataFrame(edges + edges[:3], "x long, y long")
    found = connected_components(table, Scratch(spark)).collect()
    assert {r.vertex: r.component for r in found} == plain(edges)
    assert len(found) == len(plain(edges))


def test_loops_nulls_and_no_edges(spark):
    table = spark.createDataFrame([(1, 1), (None, 2), (3, None)], "a long, b long")
    assert connected_components(table, Scratch(spark)).count() == 0
