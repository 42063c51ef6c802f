"""Token ids and token counts of whole texts by a word-end BPE vocabulary.

Such a vocabulary drops white space, so no token reaches across it: the ids of
a text are the ids of its words in order. Each distinct word is encoded once
per worker and looked up afterwards. Words of plain Latin characters go through
the vocabulary's merges directly; all others, and words that may hold a special
string, go through the tokenizer itself.

Counting treats the tokenizer as a deterministic transducer that reads a word
at a time and whose transitions carry the number of tokens they emit. They are
compiled when first taken. A chunk cut anywhere maps the state before it to the
state after it: the open word at its start, the tokens between, and the open
word at its end. These maps compose associatively, so the chunks of a long text
are read independently and combined by a prefix scan.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

CHUNK_BYTES = 1 << 16
WORDS_KEPT = 500_000
#: Longer words are not kept: without spaces, a "word" can be a whole text.
KEPT_BYTES = 64
WHITE_SPACE = b" \t\n\v\f\r"
WORD_END = "\0"
PLAIN_WORD = re.compile(r"[!-~À-ÿ]+")
SPECIAL_OPENS = "<|"


def byte_of_character() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte, reversed."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class WordEncoder:
    """Encodes one word at a time, exactly as the tokenizer file says."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        suffix = spec["model"].get("end_of_word_suffix")
        if not suffix:
            raise ValueError(f"{path} is not a vocabulary with word ends")
        self.tokenizer = Tokenizer.from_file(path)
        self.parts = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        octets = byte_of_character()
        ranks = {}
        for token, number in spec["model"]["vocab"].items():
            ends = token.endswith(suffix)
            body = bytes(octets[c] for c in (token.removesuffix(suffix) if ends else token))
            ranks[body + WORD_END.encode() * ends] = number
        self.merges = tiktoken.Encoding(
            os.path.basename(path), pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={}
        )

    def encode(self, word: bytes) -> list[int]:
        """Ids of one word without white space."""
        text = word.decode("utf-8", "replace")
        if not PLAIN_WORD.fullmatch(text) or SPECIAL_OPENS in text:
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        ids: list[int] = []
        for part in self.parts.findall(text.lower()):
            ids += self.merges.encode_ordinary(part + WORD_END)
        return ids


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary file, loaded once per worker."""
    return WordEncoder(path)


class WordTable(dict):
    """What ``of`` gives for each word, computed when first asked for.

    It starts afresh when full, which costs time but changes no result.
    """

    def __init__(self, of):
        super().__init__()
        self.of = of

    def __missing__(self, word: bytes):
        if len(word) > KEPT_BYTES:
            return self.of(word)
        if len(self) >= WORDS_KEPT:
            self.clear()
        found = self[word] = self.of(word)
        return found


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordTable:
    """Each word's ids as little-endian unsigned 32-bit integers."""
    encode = word_encoder(path).encode
    return WordTable(lambda word: np.array(encode(word), "<u4").tobytes())


@lru_cache(maxsize=2)
def word_counts(path: str) -> WordTable:
    """The number of tokens that each word emits."""
    encode = word_encoder(path).encode
    return WordTable(lambda word: len(encode(word)))


class ChunkMap(NamedTuple):
    """How a chunk changes the state: ``tail`` is None if it has no white space."""

    head: bytes
    tokens: int
    tail: bytes | None


def chunk_map(chunk: bytes, counts: WordTable) -> ChunkMap:
    """Read a chunk without knowing the state before it."""
    words = chunk.split()
    if len(words) == 1 and len(words[0]) == len(chunk):
        return ChunkMap(chunk, 0, None)
    head = words.pop(0) if chunk[:1] not in WHITE_SPACE else b""
    tail = words.pop() if words and chunk[-1:] not in WHITE_SPACE else b""
    return ChunkMap(head, sum(map(counts.__getitem__, words)), tail)


def composed(a: ChunkMap, b: ChunkMap, counts: WordTable) -> ChunkMap:
    """The map of two neighbouring chunks together."""
    if a.tail is None:
        return ChunkMap(a.head + b.head, b.tokens, b.tail)
    if b.tail is None:
        return ChunkMap(a.head, a.tokens, a.tail + b.head)
    joined = a.tail + b.head
    return ChunkMap(a.head, a.tokens + b.tokens + (counts[joined] if joined else 0), b.tail)


def text_tokens(text: bytes, counts: WordTable, chunk_bytes: int = CHUNK_BYTES) -> int:
    """Number of tokens of a text, from the maps of its chunks."""
    if not text:
        return 0
    maps = [chunk_map(text[at:at + chunk_bytes], counts) for at in range(0, len(text), chunk_bytes)]
    while len(maps) > 1:  # neighbours combine in pairs, as in the up-sweep of a prefix scan
        maps = [composed(*maps[k:k + 2], counts) if k + 1 < len(maps) else maps[k]
                for k in range(0, len(maps), 2)]
    head, tokens, tail = maps[0]
    return tokens + sum(counts[word] for word in (head, tail) if word)


def token_count(text: str, tokenizer: str):
    """Column with the number of tokens of a text column; null counts as empty.

    ``tokenizer`` is the path of the vocabulary file on every worker.
    """

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        counts = word_counts(tokenizer)
        return pa.array([text_tokens(t.as_py() or b"", counts) for t in texts], pa.int64())

    return counted(F.col(text).cast("binary"))


def count_tokens(
    docs: DataFrame,
    tokenizer: str,
    limit: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Bytes and tokens of every text, and whether it exceeds ``limit`` tokens.

    Returns ``id_col``, ``n_bytes``, ``n_tokens`` and ``over_limit``, one row
    per input row: repeated rows and null ids stay, a null text has no bytes
    and no tokens, and other columns are ignored.
    """
    return docs.select(
        F.col(id_col),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(text_col, tokenizer).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
