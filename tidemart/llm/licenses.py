"""Licence notices in text, found by MinHash and confirmed by their shingles.

Texts are read in windows of two neighbouring five-word shingles. Every window
has a signature of two minimum hashes, one under a hash function and one under
its complement, and each of them is a band of its own that looks up the known
wordings with a shingle of that hash. Between them the two name both shingles,
so no window with a shingle of a wording is missed. The shingles found near
each other are then counted against all of the wording's. A wording under five
words is a single shingle, which is looked up whole.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, Window, functions as F

SHINGLE_WORDS = 5
WINDOW_SHINGLES = 2
LEAST_SHARE = 0.8
#: Places that are looked at together.
SECTION = 64
#: A wording is looked for in ranges of so many times its length.
RANGE_LENGTHS = 3
#: Wordings from this length on are whole licences, which can quote notices.
WHOLE_TEXT_WORDS = 500
#: What separates words, once A-Z are in lower case.
BETWEEN_WORDS = r"[^a-z0-9\x{80}-\x{10FFFF}]+"

#: Wordings that common licences ask for or are known by.
OWN_WORDINGS = [
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, "
            "are permitted provided that the following conditions are met"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the "
            "GNU General Public License"),
    ("lgpl", "you can redistribute it and/or modify it under the terms of the "
             "GNU Lesser General Public License"),
    ("lgpl", "you can redistribute it and/or modify it under the terms of the "
             "GNU Library General Public License"),
    ("agpl", "you can redistribute it and/or modify it under the terms of the "
             "GNU Affero General Public License"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("mpl-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("epl", "made available under the terms of the Eclipse Public License"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose "
            "with or without fee is hereby granted"),
    ("zlib", "In no event will the authors be held liable for any damages arising from the use "
             "of this software"),
    ("bsl-1.0", "Permission is hereby granted, free of charge, to any person or organization "
                "obtaining a copy of the software and accompanying documentation covered by this license"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("gfdl", "Permission is granted to copy, distribute and/or modify this document under the "
             "terms of the GNU Free Documentation License"),
    ("agpl-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("mit", "The MIT License (MIT)"),
    ("all-rights-reserved", "All rights reserved"),
]

#: Names of licences, as they follow "licensed under" and the like.
NAMES = {
    "apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0", "Apache-2.0 License"],
    "mit": ["MIT License", "MIT"],
    "bsd": ["BSD License", "BSD", "2-Clause BSD License", "3-Clause BSD License", "BSD 2-Clause",
            "BSD 3-Clause", "New BSD License", "Simplified BSD License"],
    "isc": ["ISC License", "ISC"],
    "zlib": ["zlib License", "zlib"],
    "bsl-1.0": ["Boost Software License"],
    "unlicense": ["Unlicense"],
    "epl": ["Eclipse Public License", "EPL"],
    "artistic": ["Artistic License"],
    "mpl": ["Mozilla Public License", "MPL"],
    "mpl-1.1": ["Mozilla Public License, Version 1.1", "Mozilla Public License 1.1", "MPL 1.1"],
    "mpl-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "gfdl": ["GNU Free Documentation License", "GFDL"],
    "cc0-1.0": ["CC0", "CC0 1.0", "Creative Commons Zero", "Creative Commons CC0"],
}
for _license, _name, _versions in [
    ("gpl", "General Public License", ["1", "2", "3"]),
    ("lgpl", "Lesser General Public License", ["2.1", "3"]),
    ("agpl", "Affero General Public License", ["3"]),
]:
    NAMES[_license] = [f"GNU {_name}", f"GNU {_license}", _license]
    for _version in _versions:
        _full = _version if "." in _version else f"{_version}.0"
        NAMES[f"{_license}-{_full}"] = [
            f"GNU {_name}, version {_version}", f"GNU {_name} v{_version}", f"GNU {_name} {_full}",
            f"GNU {_license} version {_version}", f"{_license} version {_version}",
            f"GNU {_license}v{_version}", f"{_license}v{_version}", f"{_license} v{_version}",
            f"{_license}-{_full}",
        ]
#: Web addresses that stand for a licence.
LINKS = [("cc0-1.0", "creativecommons.org/publicdomain/zero/1.0"),
         ("apache-2.0", "www.apache.org/licenses/LICENSE-2.0"),
         ("mit", "opensource.org/licenses/MIT")]
for _terms, _name in [
    ("by", "Attribution"), ("by-sa", "Attribution-ShareAlike"), ("by-nd", "Attribution-NoDerivatives"),
    ("by-nc", "Attribution-NonCommercial"), ("by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    ("by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
]:
    NAMES[f"cc-{_terms}"] = [f"CC {_terms}", f"Creative Commons {_name}"]
    LINKS.append((f"cc-{_terms}", f"creativecommons.org/licenses/{_terms}"))
    for _version, _port in [("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")]:
        NAMES[f"cc-{_terms}-{_version}"] = [
            f"CC {_terms} {_version}", f"Creative Commons {_name} {_version}",
            f"Creative Commons {_name} {_version} {_port} License"]
        LINKS.append((f"cc-{_terms}-{_version}", f"creativecommons.org/licenses/{_terms}/{_version}"))

#: What comes before a name; "under" alone says enough only before one that is spelled out.
VERBS = ("Licensed ", "Released ", "Distributed ", "Available ", "Published ")
SPELLED_OUT = ("Public License", "Documentation License", "Creative Commons")

NOTICES = OWN_WORDINGS + LINKS + [
    (license, wording) for license, names in NAMES.items() for name in names
    for wording in (f"License: {name}", f"{name} licensed")
    if not any(part in name for part in SPELLED_OUT) or wording.startswith("License")
] + [
    (license, f"{verb}under {article}{name}")
    for license, names in NAMES.items() for name in names
    for verb in (("",) if any(part in name for part in SPELLED_OUT) else VERBS)
    for article in ("", "a " if license.startswith("cc") else "the ", "the terms of the ")
] + [
    (license, f"SPDX-License-Identifier: {license}") for license in NAMES
    if license not in ("bsd", "epl", "artistic", "mpl", "gfdl") and not license.startswith("cc-by")
    or license[-1].isdigit()
] + [("bsd", f"SPDX-License-Identifier: BSD-{clauses}-Clause") for clauses in (2, 3)]


def license_texts() -> list[tuple[str, str]]:
    """The full texts of common licences."""
    folder = Path(__file__).with_name("license_texts")
    return [(path.stem, path.read_text("utf-8")) for path in sorted(folder.glob("*.txt"))]


def words(text: str) -> Column:
    """The words of a text column in lower case; null has none."""
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS)
    return F.filter(parts, lambda word: word != "")


def _shingle_hash(of: str, at: Column, length: int = SHINGLE_WORDS) -> Column:
    """Hash of the words from a place on; null where fewer are left."""
    return F.when(at + length <= F.size(of), F.xxhash64(*[F.get(of, at + k) for k in range(length)]))


def _known_shingles(templates: DataFrame) -> DataFrame:
    """A row for each distinct shingle of each wording."""
    last = F.greatest(F.col("length") - SHINGLE_WORDS, F.lit(0))
    # Words beyond the end are null, which the hash skips.
    hashes = F.array_distinct(F.transform(F.sequence(F.lit(0), last), lambda at: F.xxhash64(
        *[F.get("w", at + k) for k in range(SHINGLE_WORDS)])))
    return templates.withColumn("hashes", hashes).select(
        "notice", "license", "length", F.size("hashes").alias("expected"), F.explode("hashes").alias("key"))


def find_licenses(
    docs: DataFrame,
    notices: list[tuple[str, str]],
    id_col: str = "doc_id",
    text_col: str = "text",
    least_share: float = LEAST_SHARE,
) -> DataFrame:
    """Licences whose wording a text holds to at least ``least_share`` of its shingles.

    ``notices`` pairs each licence with a wording of any length; a licence can
    have several. Where wordings share words, as the notices of the GNU
    licences do, the words count for the wording that fits them best. Returns a
    row for each pair of ``id_col`` and ``license``, with the greatest ``share``
    found and ``word``, the place of the first window with that wording. Rows
    with one id, or without any, count together. Texts without a licence, null
    texts and other columns do not appear.
    """
    spark = docs.sparkSession
    # Split once here: the plan would otherwise split a text again for each of its shingles.
    split = spark.createDataFrame(notices, "license string, text string").select("license", words("text")).collect()
    templates = spark.createDataFrame(
        [(number, license, len(w), w) for number, (license, w) in enumerate(split) if w],
        "notice int, license string, length int, w array<string>")
    short = {len(w) for _, w in split if 0 < len(w) < SHINGLE_WORDS}

    # A section holds its own places and the words that their shingles reach.
    starts = F.when(F.size("w") > 0, F.sequence(F.lit(0), F.size("w") - 1, F.lit(SECTION)))
    sections = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), words(text_col).alias("w")
    ).select("row", "id", F.explode(F.transform(starts, lambda at: F.struct(
        at.alias("start"), F.slice("w", at + 1, SECTION + SHINGLE_WORDS - 1).alias("w"),
    ))).alias("section")).select("row", "id", "section.*")
    end = F.least(F.size("w"), F.lit(SECTION)) - 1
    at = F.col("at")
    windows = sections.select(
        "row", "id", "start", "w", F.explode(F.sequence(F.lit(0), end, F.lit(WINDOW_SHINGLES))).alias("at"),
    ).withColumns({f"s{k}": _shingle_hash("w", at + k) for k in range(WINDOW_SHINGLES)})
    # The least hash under the complement is the greatest one; both skip a missing shingle.
    signature = [F.least("s0", "s1"), F.greatest("s0", "s1")]
    whole = [_shingle_hash("w", at + k, length) for length in sorted(short) for k in range(WINDOW_SHINGLES)]
    met = windows.select(
        "row", "id", (F.col("start") + at).alias("at"), F.explode(F.array(*signature, *whole)).alias("key")
    ).join(F.broadcast(_known_shingles(templates)), "key")

    # Ranges overlap, so that a wording with words put in between is whole in one of them.
    nearest = F.floor(F.col("at") / F.col("length"))
    ranges = F.explode(F.array(*[nearest - k for k in range(RANGE_LENGTHS)])).alias("range")
    of = ["row", "id", "license", "notice", "length", "expected", "range"]
    found = F.size(F.array_distinct("hits.key"))
    held = (
        met.select("*", ranges).groupBy(*of).agg(F.collect_set(F.struct("at", "key")).alias("hits"))
        .withColumn("found", found).withColumn("share", F.col("found") / F.col("expected"))
        .where(F.col("share") >= least_share)
    )
    # Words found less shingles missing.
    fit = 2 * F.col("found") - F.col("expected") + F.least("length", F.lit(SHINGLE_WORDS))
    rivals = Window.partitionBy("row", "at", F.col("length") >= WHOLE_TEXT_WORDS)
    return (
        held.withColumn("fit", fit).select(*of, "share", "fit", F.explode("hits").alias("hit"))
        .select(*of, "share", "fit", "hit.*")
        .withColumn("best", F.max("fit").over(rivals)).where("fit = best")
        .groupBy(*of, "share").agg(F.count_distinct("key").alias("kept"), F.min("at").alias("word"))
        .where(F.col("kept") / F.col("expected") >= least_share)
        .groupBy("id", "license").agg(F.max("share").alias("share"), F.min("word").alias("word"))
        .withColumnRenamed("id", id_col)
    )
