"""The byte model against a plain trie, and its accuracy on held-out text."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemart.llm.scoring import (
    DISCOUNT, ORDER, SHARED_BYTES, level, log_probabilities, score_texts,
)
from tests.conftest import data_dir
from tidemart.sinks.scratch import Scratch

PAD = 255


def plain_scores(training: list[bytes], texts: list[bytes]) -> list[float]:
    """Walk from the longest context down, excluding the bytes already seen."""
    trie = defaultdict(Counter)
    for text in training:
        stream = [PAD] * ORDER + list(text) + [PAD]
        for at in range(ORDER, len(stream)):
            for order in range(ORDER + 1):
                trie[tuple(stream[at - order:at])][stream[at]] += 1
    scores = []
    for text in texts:
        stream, score = [PAD] * ORDER + list(text) + [PAD], 0.0
        for at in range(ORDER, len(stream)):
            excluded: set[int] = set()
            for order in range(ORDER, -1, -1):
                seen = {b: n for b, n in trie[tuple(stream[at - order:at])].items() if b not in excluded}
                if not seen:
                    continue
                total = sum(seen.values())
                if stream[at] in seen:
                    score += math.log10((seen[stream[at]] - DISCOUNT) / total)
                    break
                score += math.log10(DISCOUNT * len(seen) / total)
                excluded |= seen.keys()
            else:
                score -= math.log10(256 - len(excluded))
        scores.append(score)
    return scores


def test_scores_match_a_plain_trie(spark):
    rng = random.Random(11)
    words = ["the", "then", "a", "An", "é", "xyz", "q"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(60)]
    rows = [(i, t, i % 4 == 0) for i, t in enumerate(texts)]
    rows += [(90, None, True), (91, "", None), (None, "a  THE\n", True), (None, "a  THE\n", True),
             (92, "zebra 漢", True), (93, "the " * 30_000, True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, out boolean").withColumns(
        {"score": F.lit("x"), "batch": F.lit("y"), "held_out": F.lit("z")})
    found = score_texts(docs, F.col("out"), Scratch(spark)).collect()
    normal = [" ".join((t or "").split()).encode().lower() for _, t, _ in rows]
    training = [t for t, (_, _, out) in zip(normal, rows) if not out]
    expected = plain_scores(training, normal)
    assert sorted(r.score for r in found) == pytest.approx(sorted(expected), rel=1e-9)

    counts = Counter(w for t in training for w in [*t.split(), b"\n"])
    total, distinct = sum(counts.values()), len(counts)
    by_id = {r.doc_id: r for r in found if r.doc_id is not None}
    for (number, _, out), text in zip(rows, normal):
        if number is None:
            continue
        tokens, r = [*text.split(), b"\n"], by_id[number]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (bool(out), len(tokens), total)
        assert r.n_known == sum(w in counts for w in tokens)
        assert r.base_score == pytest.approx(
            sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in tokens))


def test_probabilities_add_up_to_one():
    rng = np.random.default_rng(3)
    keys = rng.integers(97, 104, (400, ORDER + 1)) @ (1 << 8 * np.arange(ORDER, -1, -1))
    keys, times = np.unique(keys, return_counts=True)
    levels = [level(keys, times, order) for order in range(ORDER + 1)]
    assert SHARED_BYTES < ORDER
    for context in (0, int(keys[0] >> 8), int(keys[50] >> 8), (97 << 8) + 98):
        every = (context << 8) + np.arange(256)
        assert (10.0 ** log_probabilities(every, levels)).sum() == pytest.approx(1)


def test_held_out_documents_score_better_than_by_words(spark):
    """The word model gives every unknown word one small probability, however many
    there are, so only natural text with repeated words compares the two fairly."""
    docs = spark.read.parquet(os.path.join(data_dir("sf0.1"), "documents.parquet"))
    found = score_texts(docs, F.col("doc_id") % 10 == 0, Scratch(spark)).where("held_out")
    row = found.agg(F.sum("score").alias("score"), F.sum("base_score").alias("base")).first()
    assert row.score > 0.98 * row.base


def test_empty_table_and_nothing_to_learn_from(spark):
    schema = "doc_id long, text string"
    empty = score_texts(spark.createDataFrame([], schema), F.lit(False), Scratch(spark))
    assert empty.count() == 0
    alone = spark.createDataFrame([(1, "ab")], schema)
    row = score_texts(alone, F.lit(True), Scratch(spark)).first()
    assert row.score == pytest.approx(-3 * math.log10(256))
    assert (row.train_tokens, row.n_known) == (0, 0)
