"""Language-model scores of whole texts by prediction by partial matching.

The model is a trie of byte contexts. A byte is predicted from the five bytes
before it. A context that never saw the byte escapes to the next shorter one,
and the bytes it did see are excluded there. Each distinct byte of a context
gives half an occurrence to the escape. A text is read as its words, with A-Z
in lower case and one space between them. It starts from padding and ends with
an end mark, so the probabilities of all texts add up to one.

The trie grows with the corpus and is never held in one place. Documents are
dealt into batches of bounded size. Each batch lists the distinct contexts it
holds, the lists meet the trie by key, and the answers go back to the batch,
where its texts are scored. A word model for comparison travels the same way.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from tidemart.sinks.scratch import Scratch

ORDER = 5
#: A byte that UTF-8 never uses: padding before a text and the mark after it.
MARK = 0xFF
SYMBOLS = 256
BATCH_BYTES = 32 << 20
CHUNK_BYTES = 1 << 20
MERGED_TABLES = 16
#: Texts end with one token that no word can equal.
END = b"\n"
SMOOTHING = 0.1
#: Keys of words are negative, keys of contexts with their byte are not.
WORD_KEY = np.uint64(1 << 63)
#: Half an occurrence of each distinct byte goes to the escape.
DISCOUNT = 0.5
#: Contexts are dealt by their last bytes, which shorter contexts share.
SHARED_BYTES = 2


def chunks(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Consecutive texts of about ``CHUNK_BYTES`` together."""
    chunk, size = [], 0
    for text in texts:
        chunk.append(text)
        size += len(text) + ORDER
        if size >= CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def gram_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts and every end mark, each with the context before it,
    as one number; and where each text's numbers end."""
    pad = bytes([MARK]) * ORDER
    stream = np.frombuffer(pad + b"".join(text + pad for text in texts), np.uint8).astype(np.int64)
    keys = np.zeros(len(stream) - ORDER, np.int64)
    for shift in range(ORDER + 1):
        keys = keys << 8 | stream[shift:shift + len(keys)]
    lengths = np.array([len(text) for text in texts], np.int64)
    ends = np.cumsum(lengths + ORDER) - ORDER  # of the end marks
    kept = np.ones(len(keys), bool)
    for shift in range(1, ORDER):
        kept[ends + shift] = False
    return keys[kept], np.cumsum(lengths + 1)


def tokens_of(texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokens of the word model: each text's words, then the end; and where each text's end."""
    tokens: list[bytes] = []
    ends = []
    for text in texts:
        tokens += text.split()
        tokens.append(END)
        ends.append(len(tokens))
    return pa.array(tokens, pa.binary()).dictionary_encode(), np.array(ends, np.int64)


def normalised(texts: pa.ChunkedArray, rows: Iterable[int]) -> Iterator[bytes]:
    """Texts as the models read them, one at a time."""
    return (b" ".join(texts[row].as_py().lower().split()) for row in rows)


def word_keys(words: list[bytes]) -> np.ndarray:
    """Words as 63-bit hashes, marked as words."""
    hashes = np.array([xxhash.xxh64_intdigest(word) for word in words], np.uint64)
    return (hashes | WORD_KEY).view(np.int64)


def merged(tables: list[pa.Table]) -> pa.Table:
    """One row per key, with its occurrences added up."""
    total = pa.concat_tables(tables).group_by("key").aggregate([("times", "sum")])
    return total.rename_columns(["key", "times"])


def batch_keys(texts: pa.ChunkedArray, learn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of a batch, and how often each occurs in texts to learn from."""
    counted = []
    for taught in (1, 0):
        for chunk in chunks(normalised(texts, np.flatnonzero(learn == taught).tolist())):
            grams = pc.value_counts(pa.array(gram_keys(chunk)[0]))
            tokens = tokens_of(chunk)[0]
            times = np.bincount(tokens.indices.to_numpy())
            for keys, times in (
                (grams.field("values").to_numpy(), grams.field("counts").to_numpy()),
                (word_keys(tokens.dictionary.to_pylist()), times),
            ):
                counted.append(pa.table({"key": keys, "times": times * taught}))
            if len(counted) >= MERGED_TABLES:
                counted = [merged(counted)]
                pa.default_memory_pool().release_unused()
    table = merged(counted)
    return table["key"].to_numpy(), table["times"].to_numpy()


class Level(NamedTuple):
    """Contexts of one length and the bytes seen in them, sorted."""

    grams: np.ndarray
    times: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray


def level(keys: np.ndarray, times: np.ndarray, order: int) -> Level:
    """Summarise ``keys`` of any longer context to contexts of ``order`` bytes."""
    grams, at = np.unique(keys & ((1 << 8 * (order + 1)) - 1), return_inverse=True)
    summed = np.bincount(at, times, len(grams))
    contexts, at, kinds = np.unique(grams >> 8, return_inverse=True, return_counts=True)
    return Level(grams, summed, contexts, np.bincount(at, summed, len(contexts)), kinds)


def look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key, or 0. ``keys`` are sorted."""
    if not len(keys):
        return np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0).astype(float)


def log_probabilities(keys: np.ndarray, levels: list[Level]) -> np.ndarray:
    """log10 of the probability of each key's last byte after its context.

    ``levels`` go from no context up to ``ORDER`` bytes.
    """
    result = np.zeros(len(keys))
    left = np.arange(len(keys))
    for order in range(len(levels) - 1, -1, -1):
        here = levels[order]
        wanted = keys[left]
        context = (wanted >> 8) & ((1 << 8 * order) - 1)
        total = look_up(here.contexts, here.totals, context)
        kinds = look_up(here.contexts, here.kinds, context)
        if order < len(levels) - 1:  # what the longer context saw is excluded
            longer = levels[order + 1]
            shared = look_up(here.grams, here.times, longer.grams & ((1 << 8 * (order + 1)) - 1))
            at = np.searchsorted(longer.contexts, longer.grams >> 8)
            excluded = np.bincount(at, shared, len(longer.contexts))
            before = (wanted >> 8) & ((1 << 8 * (order + 1)) - 1)
            total -= look_up(longer.contexts, excluded, before)
            kinds -= look_up(longer.contexts, longer.kinds, before)
        times = look_up(here.grams, here.times, wanted & ((1 << 8 * (order + 1)) - 1))
        seen = times > 0
        escape = np.where(kinds > 0, DISCOUNT * kinds, 1)
        result[left] += np.log10(
            np.where(seen, times - DISCOUNT, escape) / np.where(kinds > 0, total, 1))
        left = left[~seen]
    result[left] -= np.log10(SYMBOLS - len(levels[0].grams))
    return result


def batch_scores(
    texts: pa.ChunkedArray, keys: np.ndarray, values: np.ndarray, tokens: int, distinct: int
) -> dict[str, np.ndarray]:
    """Scores of a batch of texts, given the answers to its keys.

    An answer is a log probability for a context, and a count for a word.
    """
    order = np.argsort(keys)
    keys, values = keys[order], values[order]

    def answers(wanted: np.ndarray) -> np.ndarray:
        distinct_keys = pa.array(wanted).dictionary_encode()
        found = values[np.searchsorted(keys, distinct_keys.dictionary.to_numpy())]
        return found[distinct_keys.indices.to_numpy()]

    columns: list[list[np.ndarray]] = []
    for chunk in chunks(normalised(texts, range(len(texts)))):
        wanted, gram_ends = gram_keys(chunk)
        words, ends = tokens_of(chunk)
        seen = answers(word_keys(words.dictionary.to_pylist()))[words.indices.to_numpy()]
        logs = np.log10((seen + SMOOTHING) / (tokens + SMOOTHING * (distinct + 1)))
        starts = np.concatenate([[0], ends[:-1]])
        columns.append([
            ends - starts, np.add.reduceat((seen > 0).astype(np.int64), starts),
            np.add.reduceat(logs, starts),
            np.add.reduceat(answers(wanted), np.concatenate([[0], gram_ends[:-1]])),
        ])
    pa.default_memory_pool().release_unused()
    names = ("n_tokens", "n_known", "base_score", "score")
    return dict(zip(names, map(np.concatenate, zip(*columns))))


def score_texts(
    docs: DataFrame,
    held_out: Column,
    scratch: Scratch,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score every text by a model trained on the rows where ``held_out`` is not true.

    Returns ``id_col``, ``held_out``, ``n_tokens`` (words and the end),
    ``n_known`` (of them, those met in training), ``train_tokens``,
    ``base_score`` (log10 probability by single words) and ``score`` (by the
    byte model), one row per input row. A null text counts as empty, a null
    ``held_out`` as false; repeated rows and null ids stay; other columns are
    ignored. Without any row to learn from, all bytes are equally likely.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    batches = size // BATCH_BYTES + 1
    texts = docs.select(
        F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"),
        F.pmod(F.xxhash64(id_col, text_col), F.lit(batches)).alias("batch"),
    )

    def list_keys(batch: pa.Table) -> pa.Table:
        learn = ~batch["held_out"].to_numpy()
        keys, times = batch_keys(batch["text"], learn)
        number = np.full(len(keys), batch["batch"][0].as_py(), np.int64)
        return pa.table({"batch": number, "key": keys, "times": times})

    listed = scratch.save(
        texts.groupBy("batch").applyInArrow(list_keys, "batch long, key long, times long"))
    totals = scratch.save(listed.groupBy("key").agg(F.sum("times").alias("times")))
    word = totals.where("key < 0")
    size = word.agg(F.sum("times"), F.count(F.when(F.col("times") > 0, 1))).first()
    tokens, distinct = size[0] or 0, size[1]

    grams = totals.where("key >= 0")
    shared = (1 << 8 * SHARED_BYTES) - 1
    # At most 65,536 rows: each byte after each single byte.
    short = grams.where("times > 0").groupBy(F.col("key").bitwiseAND(F.lit(shared)).alias("key")).agg(
        F.sum("times").alias("times")).collect()
    short_keys = np.array([row.key for row in short], np.int64)
    short_times = np.array([row.times for row in short], np.int64)

    def predict(group: pa.Table) -> pa.Table:
        keys, times = group["key"].to_numpy(), group["times"].to_numpy()
        seen = times > 0
        levels = [level(short_keys, short_times, order) for order in range(SHARED_BYTES)]
        levels += [level(keys[seen], times[seen], order) for order in range(SHARED_BYTES, ORDER + 1)]
        return pa.table({"key": keys, "value": log_probabilities(keys, levels)})

    last = F.shiftright("key", 8).bitwiseAND(F.lit(shared))
    predicted = grams.groupBy(last.alias("last")).applyInArrow(predict, "key long, value double")
    answers = predicted.unionByName(word.select("key", F.col("times").cast("double").alias("value")))

    def score(batch: pa.Table, answered: pa.Table) -> pa.Table:
        scored = batch_scores(batch["text"], answered["key"].to_numpy(),
                              answered["value"].to_numpy(), tokens, distinct)
        return pa.table({"id": batch["id"], "held_out": batch["held_out"],
                         "train_tokens": np.full(len(batch), tokens, np.int64), **scored})

    kind = (
        f"id {docs.schema[id_col].dataType.simpleString()}, held_out boolean, train_tokens long, "
        "n_tokens long, n_known long, base_score double, score double"
    )
    scored = texts.groupBy("batch").cogroup(
        listed.select("batch", "key").join(answers, "key").groupBy("batch")
    ).applyInArrow(score, kind)
    return scored.select(F.col("id").alias(id_col), "held_out", "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
