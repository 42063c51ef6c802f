"""Exact top-k against brute force, with ties, odd vectors and small blocks."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemart.llm import vector_search
from tidemart.llm.vector_search import build_index, quantised, top_k
from tidemart.sinks.scratch import Scratch


def plain_top(rows: dict[int, list[int]], queries: list[int], k: int) -> list[tuple]:
    found = []
    for q in queries:
        scored = sorted((-sum(a * b for a, b in zip(rows[q], v)), i) for i, v in rows.items() if i != q)
        found += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("block_rows", [40, 10_000])
def test_top_k_matches_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 7)
    rng = np.random.default_rng(2)
    vectors = {i: rng.normal(0, 0.3, 12).tolist() for i in range(0, 600, 3)}
    for i in range(1, 300, 6):  # a third of all rows share one vector
        vectors[i] = vectors[0]
    vectors |= {2: [], 5: [0.0] * 12, 8: [1.5] * 3, 11: [-40.0, 25.0] * 6}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, v array<double>")
    scratch = Scratch(spark)
    rows = scratch.save(quantised(table.withColumns({"id": F.lit("x"), "part": F.lit(1)}), "vec_id", "v"))
    index = scratch.save(build_index(rows, block_rows))
    found = top_k(index, rows.where("id % 5 = 0"), 9).collect()
    plain = {i: [math.floor(64 * x) for x in v] for i, v in vectors.items()}
    assert sorted(map(tuple, found)) == plain_top(plain, [i for i in plain if i % 5 == 0], 9)


def test_fewer_rows_than_k_and_vectors_left_out(spark):
    rows = [(0, [1.0, 2.0]), (1, [0.5, -1.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]),
            (5, [float("inf"), 1.0]), (None, [1.0, 1.0])]
    vectors = quantised(spark.createDataFrame(rows, "vec_id long, v array<float>"), "vec_id", "v")
    found = top_k(build_index(vectors), vectors, 20).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 64 * 32 - 128 * 64), (1, 1, 0, 64 * 32 - 128 * 64)]
    none = vectors.where("id > 9")
    assert top_k(build_index(none), none, 20).count() == 0
