"""The rule ledger against plain counting, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tidemart.llm.rules import BASE, RULES, WEB_TEXT, ablation, measure, passes, with_ledger


def plain_measure(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i, w in enumerate(zip(words, words[1:], words[2:]))
              if windows[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            len(lines) - len(set(lines)), len(inside), len(re.findall("[A-Z]", text)),
            len(re.findall("[A-Za-z]", text)))


def test_measurements_match_plain_counts():
    rng = random.Random(2)
    pieces = ["a", "b", "ü", "Ab", "x|y", "\n", "\n", " ", "\t", " ", "#", "漢字", "\x85"]
    texts = ["", "a", "a a", "a a a", "a a a a", "\n\n", "a\nb\na \na"]
    texts += [" ".join(rng.choices(pieces, k=rng.randint(1, 60))) for _ in range(300)]
    for text in texts:
        assert measure(text.encode()) == plain_measure(text), text


def test_ledger_keeps_rows_and_flags_rules(spark):
    good = " ".join(f"word{i}" for i in range(80))
    rows = [(1, good), (2, None), (None, ""), (4, "same old words " * 40), (4, good.upper()),
            (5, good + " | # $" * 20), (5, good + " | # $" * 20), (6, "word " * 200_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"n_words": F.lit("kept"), "failures": F.lit(1), "row": F.lit(2)})
    ledger = with_ledger(docs)
    assert ledger.columns == [*docs.columns, "ledger"]
    found = ledger.withColumn("kept", passes(WEB_TEXT)).withColumn("base", passes(BASE)).collect()
    assert len(found) == len(rows)
    assert [r.kept for r in found] == [True] + [False] * 7
    assert [r.base for r in found] == [True, False, False, False, True, True, True, False]
    assert {r["n_words"] for r in found} == {"kept"}
    assert with_ledger(docs.limit(0)).count() == 0


def test_ablation_counts_each_rule(spark):
    bits = {rule: 1 << k for k, rule in enumerate(RULES)}
    failures = [0, bits["symbols"], bits["symbols"] | bits["shouting"], bits["shouting"],
                bits["shouting"], bits["too_few_words"]]
    ledger = spark.createDataFrame([((f,),) for f in failures], "ledger struct<failures: long>")
    found = {r.rule: (r.failed, r.only_here) for r in ablation(ledger, WEB_TEXT).collect()}
    assert found["symbols"] == (2, 1)
    assert found["shouting"] == (3, 2)
    assert found["too_few_words"] == (1, 1)
    assert found["repeated_lines"] == (0, 0)
