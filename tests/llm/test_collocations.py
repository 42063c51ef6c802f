"""Collocations against plain counting, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidemart.llm import collocations as module
from tidemart.llm.collocations import BREAK, OVERLAP, chunks, collocations
from tidemart.sinks.scratch import Scratch

SCHEMA = "doc_id long, lang string, text string"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def plain(rows: list, least: int, most: int) -> list:
    counts, sizes = {}, Counter()
    for _, lang, text in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            found.update(tuple(words[i:i + n]) for n in (1, 2, 3, 4) for i in range(len(words) - n + 1))
    result = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in frequent.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    inside[p[i:i + n]] = max(inside[p[i:i + n]], a)
        rows = []
        for p, a in frequent.items():
            if 100 * inside[p] >= 80 * a:
                continue
            score, _, l, r = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]])
                                 for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:most], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score))
    return sorted(result)


@pytest.mark.parametrize("block", [1_000_000, 40])
def test_matches_plain_counting(spark, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK_WORDS", block)
    rng = random.Random(6)
    words = ["new", "York", "city", "of", "The", "in", "a", "São", "x", " ", " ", "B\x00", "-", "é" * 300]
    rows = [(0, None, None), (1, "en", ""), (2, "en", " .. ,\n"), (3, "fr", "new york"), (4, None, "a a a a a a")]
    for i in range(300):
        parts = [rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\r\n", "\x0b", "!?"])
                 for _ in range(rng.randint(0, 60))]
        rows.append((10 + i, rng.choice(["en", "en", "fr", None]), "".join(parts)))
    rows += [rows[20]] * 40
    rows.append((999, "en", "new york city of the " * 5000))
    docs = spark.createDataFrame(rows, SCHEMA).withColumns(
        {"phrase": F.lit(1), "times": F.lit(2), "chunk": F.lit("x"), "rank": F.lit(3)}).repartition(3)
    found = collocations(docs, Scratch(spark), least=5, most=60)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == plain(rows, 5, 60)


def test_chunks_own_every_word_once():
    rng = random.Random(7)
    words = [f"w{rng.randint(0, 50)}".encode() for _ in range(2000)]
    owned = [word for chunk in chunks(b" ".join(words)) for word in chunk.split()[:-OVERLAP]]
    assert owned == words
    assert len(chunks(b" ".join(words))) > 10
    assert chunks(None) == chunks(b" \t") == []
    assert chunks(b"a") == [b" ".join([b"a", *[BREAK] * OVERLAP])]


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA), Scratch(spark)).count() == 0
