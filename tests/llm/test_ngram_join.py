"""Similar groups against all-pairs comparison, on texts made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemart.llm import ngram_join
from tidemart.llm.ngram_join import (
    PARITY_WORDS, close_enough, linked, parities, remaining_pairs, similar_groups,
)
from tidemart.sinks.scratch import Scratch

WORDS = [f"w{i}" for i in range(400)]


def shingles(text: str | None, size: int = 5) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def plain_groups(rows: list) -> dict:
    """Smallest reachable id by comparing all pairs until nothing changes."""
    sets = {i: shingles(t) for i, t in rows}
    near = [(a, b) for a in sets for b in sets if a < b and sets[a]
            and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    least = {i: i for i in sets}
    while any(least[a] != least[b] for a, b in near):
        for a, b in near:
            least[a] = least[b] = min(least[a], least[b])
    return least


def check(spark, rows: list) -> dict:
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    clashing = docs.withColumns({"n": F.lit("x"), "key": F.lit(1), "id": F.lit(2), "component_id": F.lit(3)})
    found = similar_groups(clashing, Scratch(spark)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(shingles(t)) for i, t in rows}
    groups = {r.doc_id: r.component_id for r in found}
    assert groups == plain_groups(rows)
    return groups


def edited(rng: random.Random, words: list, edits: int) -> list:
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return words


def test_groups_match_all_pairs(spark):
    rng = random.Random(4)
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "one two"), (4, "ONE  two"), (5, "one two three"), (6, "é" * 50_000)]
    for i in range(60):
        base = rng.choices(WORDS, k=rng.randint(5, 300))
        for k in range(4):
            rows.append((100 + 10 * i + k, " ".join(edited(rng, base, k * len(base) // 60))))
        rows.append((104 + 10 * i, " ".join(base + rng.choices(WORDS, k=len(base) // rng.randint(3, 6)))))
    assert len(set(check(spark, rows).values())) < len(rows) - 60


@pytest.mark.parametrize("share", [1 << 23, 200])
def test_near_copies_chains_and_a_common_passage(spark, monkeypatch, share):
    """With a small share, the passage's n-grams count as common."""
    monkeypatch.setattr(ngram_join, "COMMON_SHARE", share)
    monkeypatch.setattr(ngram_join, "BLOCK_NGRAMS", 3000)
    rng = random.Random(5)
    base, passage = rng.choices(WORDS, k=200), rng.choices(WORDS, k=50)
    rows = [(i, " ".join(edited(rng, base, 1 + i % 2))) for i in range(150)]
    rows += [(200 + i, " ".join(passage + rng.choices(WORDS, k=rng.randint(5, 100)))) for i in range(100)]
    chain = rng.choices(WORDS, k=120)
    for i in range(30):  # each links with its neighbours, the ends share nothing
        rows.append((400 + i, " ".join(chain)))
        chain = chain[6:] + rng.choices(WORDS, k=6)
    groups = check(spark, rows)
    assert {groups[i] for i in range(150)} == {0}
    assert {groups[400 + i] for i in range(30)} == {400}


def test_shared_lists_add_up_whichever_group_is_the_main_one(spark):
    """Sets 1 and 2 share four n-grams; two are led by one group, two by the other."""
    odd = [0] * PARITY_WORDS
    rows = [(ngram, number, 20, 5, number, odd) for ngram in range(4) for number in (1, 2)]
    rows += [(ngram, 3 + ngram, 20, 1, 1 + ngram % 2, odd) for ngram in range(4)]
    lists = spark.createDataFrame(
        rows, "ngram long, number long, n long, degree long, group long, odd array<long>")
    assert [tuple(r) for r in remaining_pairs(lists, 80).collect()] == [(1, 20, 2, 20)]


def test_parities_rule_out_only_pairs_that_cannot_link(spark):
    rng = np.random.default_rng(5)
    rows = []
    for _ in range(400):
        n, changed = rng.integers(1, 900), rng.random() * 0.3
        a = rng.integers(0, 1 << 62, n)
        b = np.where(rng.random(n) < changed, rng.integers(0, 1 << 62, n), a)
        shared = len(np.intersect1d(a, b))
        rows.append((n.item(), n.item(), shared, parities(a).tolist(), parities(b).tolist()))
    pairs = spark.createDataFrame(rows, "a long, b long, shared long, odd_a array<long>, odd_b array<long>")
    found = pairs.select(
        linked("a", "b", "shared", 80).alias("linked"), close_enough("a", "b", "odd_a", "odd_b", 80).alias("close"))
    counts = {tuple(r[:2]): r[2] for r in found.groupBy("linked", "close").count().collect()}
    assert (True, False) not in counts and counts[True, True] > 50 and counts[False, False] > 50


def test_null_ids_repeated_rows_and_empty_table(spark):
    schema = "doc_id long, text string"
    rows = [(None, "a b c d e f"), (7, "a b c d e f"), (7, "a b c d e f"), (None, "z"), (None, None)]
    found = similar_groups(spark.createDataFrame(rows, schema), Scratch(spark)).collect()
    assert sorted((str(r.doc_id), r.component_id) for r in found if r.component_id) == [
        ("7", 7), ("7", 7), ("None", 7)]
    assert len(found) == 5
    assert similar_groups(spark.createDataFrame([], schema), Scratch(spark)).count() == 0


def test_no_list_of_ngrams_stays_stored(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, "A b c d e  f"), (3, "b c d e f g")], "doc_id long, text string")
    scratch = Scratch(spark)
    assert similar_groups(docs, scratch).count() == 3
    stored = {column for table in scratch.paths for column in table.columns}
    assert "key" in stored and not stored & {"ngram", "ngrams", "first"}
