"""Token counts against the tokenizer library, and packing as an exact round trip."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemart.llm.packing import best_two_fit, pack
from tidemart.llm.tokens import count_tokens, text_tokens, word_counts
from tidemart.sinks.scratch import Scratch

# Odd texts made up for the test: special strings, scripts, marks and white space.
ODD = [
    "", " ", "\n\t", "one", "It's WE'LL they'd", "a<|endoftext|>b", "<|startoftext|> x", "<| x |>",
    "ΣΑΣ Σ", "İstanbul", "é e ́", "a b c", "\x85x\x1cy", "漢字かな交じり", "½ ² Ⅷ",
    "###$$$ --- ...", "12345 3.14", "ÿ × ÷ ß À", "\0 a\0b", "🙂🙂 ok", "ſ K", "x" * 5000,
]


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def texts() -> list[str]:
    rng = random.Random(4)
    letters = "aeiounrstlé'ü.,!#1A "
    return ODD + ["".join(rng.choices(letters, k=rng.randint(1, 400))) for _ in range(400)]


def test_counts_match_the_library_however_chunks_fall(vocabulary):
    library, counts = Tokenizer.from_file(vocabulary), word_counts(vocabulary)
    for text in texts():
        expected = len(library.encode(text, add_special_tokens=False).ids)
        for size in (3, 50, 1 << 16):
            assert text_tokens(text.encode(), counts, size) == expected, text


def test_count_tokens_keeps_every_row(spark, vocabulary):
    rows = [(1, None), (None, "a b"), (2, "a b"), (2, "a b"), (3, "é " * 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_tokens", F.lit("x"))
    found = [tuple(r) for r in count_tokens(docs, vocabulary).collect()]
    assert found == [(1, 0, 0, False), (None, 3, 2, False), (2, 3, 2, False), (2, 3, 2, False),
                     (3, 9000, 3000, True)]
    assert count_tokens(docs.limit(0), vocabulary).count() == 0


def test_best_two_fit_fills_sequences():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 90, 3000)
    sequence, offset = best_two_fit(lengths, 100)
    used = np.bincount(sequence, lengths)
    assert used.max() <= 100
    assert len(used) <= -(-lengths.sum() // 100) * 1.02
    for number in range(len(used)):
        rows = np.flatnonzero(sequence == number)
        rows = rows[np.argsort(offset[rows])]
        assert (offset[rows] == np.cumsum(lengths[rows]) - lengths[rows]).all()


def test_two_pieces_replace_the_smallest():
    # Greedy takes 6 and 3; 2 and 2 fill the room that 3 leaves exactly.
    sequence, _ = best_two_fit(np.array([6, 3, 2, 2]), 10)
    assert sequence.tolist() == [0, 1, 0, 0]


def test_pack_is_a_round_trip(spark, vocabulary):
    library = Tokenizer.from_file(vocabulary)
    rows = list(enumerate(texts())) + [(7, "one"), (None, None), (9_007_199_254_740_993, "big id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("piece", F.lit("x"))
    found = pack(docs, vocabulary, Scratch(spark), size=256).collect()
    expected = []
    for number, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        expected += [
            (str(number), at // 256, at, len(ids[at:at + 256]),
             zlib.crc32(np.array(ids[at:at + 256], "<u4").tobytes()))
            for at in range(0, len(ids), 256)]
    assert sorted((str(r.doc_id), *r[1:5]) for r in found) == sorted(expected)
    places = sorted((r.sequence_id, r.offset, r.length) for r in found)
    filled = {}
    for sequence, offset, length in places:
        assert offset == filled.get(sequence, 0)
        filled[sequence] = offset + length
    assert max(filled.values()) <= 256
    assert pack(docs.limit(0), vocabulary, Scratch(spark)).count() == 0
