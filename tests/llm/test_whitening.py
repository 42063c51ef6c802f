"""Whitening against a plain computation, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemart.llm.whitening import whiten
from tidemart.sinks.scratch import Scratch

SCHEMA = "vec_id long, embedding array<float>"


def table(spark, vectors):
    rows = [(k, None if v is None else [None if c is None else float(c) for c in v])
            for k, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA)


def plain(vectors: np.ndarray, weigh_rows: bool, components: int):
    x = np.floor(np.asarray(vectors, np.float32).astype(float) * 64).astype(int) + 1_000_000
    fit, counts = np.unique(x, axis=0, return_counts=True)
    weights = counts if weigh_rows else np.ones(len(fit), int)
    n, sums = int(weights.sum()), weights @ fit
    centred = fit - sums / n
    e, v = np.linalg.eigh((centred * weights[:, None]).T @ centred / n)
    e, v = e[::-1], v[:, ::-1]
    deviation = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for row in x]
    return n, deviation, (x - sums / n) @ v[:, :components] / np.sqrt(e[:components]), e / e.sum()


@pytest.mark.parametrize("weigh_rows", [False, True])
def test_matches_plain_computation(spark, weigh_rows):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 6)) * [3, 2, 1.5, 1, 0.7, 0.4]
    vectors[100:200] = vectors[0]  # a vector that a third of the rows share
    odd = [None, [], [1, None, 0, 0, 0, 0], [float("nan")] * 6, [float("inf")] + [0] * 5]
    docs = table(spark, [*vectors, *odd]).withColumns({"x": F.lit("y"), "n": F.lit(1), "id": F.lit(2)})
    found = whiten(docs, Scratch(spark), components=4, weigh_rows=weigh_rows).collect()
    n, deviation, whitened, explained = plain(vectors, weigh_rows, 4)
    assert len(found) == 300 * 4
    got = np.zeros((300, 4))
    for r in found:
        assert (r.n, r.deviation) == (n, deviation[r.vec_id])
        assert r.explained == pytest.approx(explained[r.component - 1], rel=1e-9)
        assert 0 <= r.identity_error < 1e-9
        got[r.vec_id, r.component - 1] = r.whitened
    signs = np.sign((got * whitened).sum(axis=0))
    assert np.abs(got * signs - whitened).max() < 1e-8


def test_few_vectors_repeated_rows_and_null_ids(spark):
    scratch = Scratch(spark)
    assert whiten(table(spark, []), scratch).count() == 0
    assert whiten(table(spark, [[1, 2], [1, 2], None]), scratch).count() == 0
    # Two distinct vectors vary along one line, so there is one component.
    rows = [(None, [0.0, 0.0]), (7, [1.0, 1.0]), (7, [1.0, 1.0])]
    found = whiten(spark.createDataFrame(rows, SCHEMA), scratch).collect()
    assert sorted((str(r.vec_id), r.component, round(r.whitened, 9)) for r in found) == [
        ("7", 1, 1.0), ("7", 1, 1.0), ("None", 1, -1.0)]
    with pytest.raises(ValueError):
        whiten(table(spark, [[1], [1, 2]]), scratch)
