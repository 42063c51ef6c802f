"""Known shapes and the two Markov models.

All keys, passwords and tokens here are random strings made up for the test.
"""

from __future__ import annotations

import pathlib
import random
import re
import string
import sysconfig

from pyspark.sql import functions as F

from tidemart.llm.secret_scan import (
    ALPHABET, KINDS, all_secrets, find_secrets, known_secrets, masked, train,
)

WORDS = "the quick brown fox jumps over lazy dogs while reading configuration values".split()


def plain_known(text: str) -> list[tuple[int, int, str]]:
    """The shapes as single expressions, with short matches dropped afterwards."""
    kinds = {
        "assign": r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                  r"""([A-Za-z0-9+/_.=-]+)""",
        "access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+",
    }
    long_enough = {
        "assign": lambda m: len(m[1]) >= 12, "access": lambda m: len(m[0]) >= 18,
        "hex": lambda m: len(m[0]) >= 16,
    }
    return sorted(
        ((*m.span(), kind) for kind, shape in kinds.items() for m in re.finditer(shape, text)
         if long_enough[kind](m)),
        key=lambda s: (s[0], KINDS.index(s[2])))


def test_known_shapes_match_plain_expressions():
    rng = random.Random(6)
    parts = ["password", "PassWd", "api_key", "APIKEY", "token", "secret", "toſen", "=", ":", '"', "'",
             " ", "\t", "abcdefabcdef", "0123456789", "AKIA", "ABCDEFGHIJKLMN", "é", ".", "zz", "\n"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        found = [(len(text.encode()[:a].decode()), len(text.encode()[:b].decode()), KINDS[k])
                 for a, b, k in known_secrets(text.encode())]
        assert found == plain_known(text), text


def corpus(rng: random.Random) -> list[str]:
    """Ordinary writing, with a made-up token in every tenth text."""
    rows = [" ".join(rng.choices(WORDS, k=80)) for _ in range(200)]
    for k in range(0, 200, 10):
        rows[k] += ' token = "' + "".join(rng.choices("0123456789abcdef", k=40)) + '"'
    return rows


def test_models_tell_random_strings_from_identifiers(spark):
    rng = random.Random(7)
    docs = spark.createDataFrame([(t,) for t in corpus(rng)], "text string")
    odds = train(docs)
    letters = string.ascii_letters + string.digits
    hits = misses = 0
    for _ in range(300):
        key = "".join(rng.choices(letters, k=32))
        name = "_".join(rng.choices(WORDS, k=5))
        hits += len(all_secrets(f"x {key} y".encode(), odds)) == 1
        misses += len(all_secrets(f"x {name} {''.join(rng.choices(WORDS, k=6))} y".encode(), odds)) > 0
    assert hits >= 295
    assert misses <= 3


def test_short_random_strings_at_each_length(spark):
    # The known secrets are of letters and digits, as the short ones to find are.
    rng = random.Random(9)
    known = ["token=" + "".join(rng.choices(string.ascii_letters + string.digits, k=40)) for _ in range(4000)]
    plain = [" ".join(rng.choices(WORDS, k=80)) for _ in range(3000)]
    odds = train(spark.createDataFrame([(t,) for t in plain + known], "text string"))
    for length in range(12, 20):
        keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=length)) for _ in range(200)]
        names = ["".join(rng.choices(WORDS, k=8))[:length] for _ in range(200)]
        assert sum(bool(all_secrets(f"pass: {key}".encode(), odds)) for key in keys) >= 170, length
        assert sum(bool(all_secrets(f"see {name}".encode(), odds)) for name in names) <= 2, length


def test_ordinary_code_is_not_secret(spark):
    """By models of plain prose, with and without secrets, on modules they were not trained on."""
    rng = random.Random(10)
    folder = pathlib.Path(sysconfig.get_path("stdlib"))
    code = b"".join(path.read_bytes() for name in ("asyncio", "email", "http", "logging", "unittest", "xml")
                    for path in sorted((folder / name).rglob("*.py")))
    names = sorted(set(re.findall(rb"[A-Za-z_][A-Za-z0-9_]{11,}", code)))
    assert len(names) > 2000
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=16)).encode() for _ in range(1000)]
    ordinary = [b"HttpURLConnectionFactory2", b"trace_dispatch_call", b"/usr/bin/env", b"-" * 20, b"=" * 40]
    for texts in (corpus(rng), [" ".join(WORDS * 30)]):
        odds = train(spark.createDataFrame([(t,) for t in texts], "text string"))
        assert sum(bool(all_secrets(name, odds)) for name in names) <= len(names) // 100
        assert sum(bool(all_secrets(b"key " + key, odds)) for key in keys) >= 980
        assert not any(all_secrets(text, odds) for text in ordinary)


def test_spans_count_characters_and_rows_stay(spark):
    odds = train(spark.createDataFrame([(t,) for t in corpus(random.Random(8))], "text string"))
    secret = "é token: 0123456789abcdef0123"
    rows = [(1, secret), (1, secret), (None, secret), (2, None), (3, ""), (4, "wörter " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("secrets", F.lit("x"))
    found = find_secrets(docs, odds).collect()
    spans = [[tuple(s) for s in r.secrets] for r in found]
    assert spans == [[("assign", 2, 29), ("hex", 9, 29)]] * 3 + [[]] * 3
    texts = [r.t for r in docs.select(masked("text", odds).alias("t")).collect()]
    assert texts == ["é [SECRET]"] * 3 + [None, "", rows[5][1]]


def test_training_without_rows_or_secrets(spark):
    empty = train(spark.createDataFrame([], "text string"))
    assert empty.shape == (len(ALPHABET), len(ALPHABET)) and (empty == 0).all()
    plain = spark.createDataFrame([(" ".join(WORDS * 30),), (None,)], "text string")
    odds = train(plain)
    assert all_secrets(b"Xq7Zp0Lm3Vt9Rk2Wd8Yh5Bn1", odds)
    assert not all_secrets("".join(WORDS).encode(), odds)
