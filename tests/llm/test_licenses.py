"""Licence notices planted at random places must be found, and nothing else."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tidemart.llm.licenses import NOTICES, find_licenses, license_texts

SCHEMA = "doc_id long, text string"


def filler(rng: random.Random, words: int) -> list[str]:
    return ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(words)]


def test_planted_notices_are_found(spark):
    rng = random.Random(14)
    rows, planted = [], set()
    for number in range(600):
        words = filler(rng, rng.randint(0, 300))
        if number % 3:
            license, notice = rng.choice(NOTICES)
            at = rng.randint(0, len(words))
            text = notice.upper() if number % 2 else "\n # ".join(notice.split())
            words[at:at] = [text]
            planted.add((number, license))
        rows.append((number, " ".join(words)))
    docs = spark.createDataFrame(rows, SCHEMA).withColumns(
        {"license": F.lit("x"), "share": F.lit("y"), "w": F.lit("z"), "start": F.lit(1)})
    found = {(r.doc_id, r.license) for r in find_licenses(docs, NOTICES).collect()}
    assert found == planted


def test_partly_changed_notices_need_most_of_their_shingles(spark):
    notice = dict(reversed(NOTICES))["bsd"].split()
    nearly, half = notice.copy(), notice.copy()
    nearly[0] = "copying"
    half[6] = half[13] = "changed"
    rows = [(1, " ".join(nearly)), (2, " ".join(half)), (3, None), (4, ""), (5, "under the MIT License"),
            (None, "released under the mit license"), (6, "word " * 50_000 + " ".join(notice))]
    found = {r.doc_id: (r.license, round(r.share, 2)) for r in
             find_licenses(spark.createDataFrame(rows, SCHEMA), NOTICES).collect()}
    shingles = len(notice) - 4
    assert found == {1: ("bsd", round(1 - 1 / shingles, 2)), None: ("mit", 1.0), 6: ("bsd", 1.0)}


def test_empty_table(spark):
    assert find_licenses(spark.createDataFrame([], SCHEMA), NOTICES).count() == 0


def test_every_notice_is_its_own_licence_only(spark):
    # Before each notice stand one word or two, as texts are read two places at a time.
    rows = [(license, f"{'x ' * (1 + k)}{text} y") for license, text in NOTICES for k in range(2)]
    docs = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(rows)], SCHEMA)
    found = {(r.doc_id, r.license) for r in find_licenses(docs, NOTICES).collect()}
    assert found == {(k, license) for k, (license, _) in enumerate(rows)}


def test_usual_wordings(spark):
    free = "is free software; you can redistribute it and/or modify it under the terms of the GNU"
    rows = {
        "Licensed under the MIT License": {"mit"},
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License":
            {"cc-by-sa-4.0"},
        f"This library {free} Lesser General Public License": {"lgpl"},
        f"This program {free} Affero General Public License": {"agpl"},
        "Copyright. All rights reserved.": {"all-rights-reserved"},
        "The MIT License (MIT)\n\nCopyright (c) somebody": {"mit"},
        "License: MIT": {"mit"},
        "This package is MIT licensed.": {"mit"},
        "License: GPL v3": {"gpl-3.0"},
        "Text under https://creativecommons.org/licenses/by-sa/4.0/ unless noted": {"cc-by-sa-4.0"},
        "see http://creativecommons.org/licenses/by/ for terms": {"cc-by"},
        "GNU AFFERO GENERAL PUBLIC LICENSE\n Version 3, 19 November 2007": {"agpl-3.0"},
        "All rights are reserved": set(),
    }
    docs = spark.createDataFrame(list(enumerate(rows)), SCHEMA)
    found = {k: set() for k in range(len(rows))}
    for r in find_licenses(docs, NOTICES).collect():
        found[r.doc_id].add(r.license)
    assert list(found.values()) == list(rows.values())


def test_whole_texts(spark):
    texts = license_texts()
    docs = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(texts)], SCHEMA)
    found = {(r.doc_id, r.license) for r in find_licenses(docs, texts).collect()}
    assert found == {(k, license) for k, (license, _) in enumerate(texts)}
