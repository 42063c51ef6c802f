"""Phrases whose words occur together more than their parts suggest.

Texts are cut into chunks at trigger words, which a hash of the word picks, so
a passage falls into the same chunks wherever it occurs. Each distinct chunk is
kept once in a dictionary, with the number of times the texts hold it, and its
phrases are counted once with that weight. A chunk runs on for three words into
the next one. A phrase belongs to the chunk in which it starts, so one that
crosses into the next chunk is whole and counted once.

Most phrases of a corpus are rare. A first pass counts pairs of words in a fixed
number of places, and phrases with a pair in a rare place are not counted any
further. Pairs that fall in one place only add to its count, so no frequent
phrase is lost, and the final counts are by the phrases themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from tidemart.llm.bit_filter import bit_filter, holds
from tidemart.sinks.scratch import Scratch

LONGEST = 4
OVERLAP = LONGEST - 1
#: One word in so many starts a chunk.
TRIGGER = 16
#: Words lie in pieces of a text; this stands between pieces, and in no word.
BREAK = b"."
BREAKS = b".,;:!?\n\x0b\x0c\r"
#: A-Z in lower case, breaks alike, and tabs as spaces.
READ = bytes.maketrans(
    bytes(range(65, 91)) + BREAKS + b"\t", bytes(range(97, 123)) + BREAK * len(BREAKS) + b" ")
BLOCK_WORDS = 1_000_000
FILTER_BITS = 27
NO_LANGUAGE = "und"


def chunks(text: bytes | None) -> list[bytes]:
    """The chunks of a text, each with the start of the next, words and breaks spaced.

    Their last three words belong to the next chunk; a text ends with breaks.
    """
    words = (text or b"").translate(READ).replace(BREAK, b" " + BREAK + b" ").split()
    starts = [at for at, word in enumerate(words) if crc32(word) % TRIGGER == 0 and at]
    words += [BREAK] * OVERLAP
    return [b" ".join(words[a:b + OVERLAP])
            for a, b in zip([0, *starts], [*starts, len(words) - OVERLAP]) if a < b]


def chunk_dictionary(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """Distinct chunks of each language, and how often the texts hold them."""

    @F.arrow_udf("array<binary>")
    def cut(texts: pa.Array) -> pa.Array:
        return pa.array([chunks(text.as_py()) for text in texts], pa.list_(pa.binary()))

    language = F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANGUAGE)).alias("lang")
    cut_texts = docs.select(language, F.explode(cut(F.col(text_col).cast("binary"))).alias("chunk"))
    return cut_texts.groupBy("lang", "chunk").agg(F.count("*").alias("times"))


class Block:
    """The words of some chunks in a row, with the phrases that may start at each."""

    def __init__(self, rows: pa.Table):
        lengths, self.words = [], []
        for chunk in rows.column("chunk"):
            words = chunk.as_py().split()
            self.words += words
            lengths.append(len(words))
        langs = rows.column("lang").combine_chunks().dictionary_encode()
        self.langs = langs.dictionary.to_pylist()
        self.lang = np.repeat(langs.indices.to_numpy(), lengths)
        self.times = np.repeat(rows.column("times").to_numpy(), lengths)
        words = pa.array(self.words, pa.binary()).dictionary_encode()
        known = words.dictionary.to_pylist()
        self.word = words.indices.to_numpy().astype(np.int64)
        self.is_word = np.array([word != BREAK for word in known], bool)[self.word]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, known), np.uint64, len(known))
        salts = np.fromiter(map(xxhash.xxh64_intdigest, self.langs), np.uint64, len(self.langs))
        self.hash = hashes[self.word] ^ salts[self.lang]
        own = np.ones(len(self.words), bool)
        ends = np.cumsum(lengths)
        for back in range(1, OVERLAP + 1):
            own[ends - back] = False
        self.own = own

    def pair_places(self) -> np.ndarray:
        """The place of each word and the next one among ``2 ** FILTER_BITS``."""
        mixed = self.hash[:-1] * np.uint64(0x9E3779B97F4A7C15) + self.hash[1:]
        mixed ^= mixed >> np.uint64(32)
        return (mixed * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - FILTER_BITS)).view(np.int64)

    def pairs(self) -> np.ndarray:
        """Where two words follow each other."""
        return self.is_word[:-1] & self.is_word[1:]


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Consecutive chunks of about ``BLOCK_WORDS`` words together."""
    waiting, size = [], 0
    for batch in batches:
        at = 0
        sizes = np.cumsum(pc.binary_length(batch.column("chunk")).to_numpy(zero_copy_only=False)) // 6
        while at < batch.num_rows:
            before = sizes[at - 1] if at else 0
            end = int(np.searchsorted(sizes, before + BLOCK_WORDS - size)) + 1
            waiting.append(batch.slice(at, end - at))
            size += int(sizes[min(end, batch.num_rows) - 1] - before)
            at = end
            if size >= BLOCK_WORDS:
                yield Block(pa.Table.from_batches(waiting))
                waiting, size = [], 0
    if waiting and sum(batch.num_rows for batch in waiting):
        yield Block(pa.Table.from_batches(waiting))


def summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, where each is first found, and its times in all."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    firsts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(keys) else order
    return ordered[firsts], order[firsts], np.add.reduceat(times[order], firsts) if len(keys) else times


def frequent_pairs(dictionary: DataFrame, least: int) -> np.ndarray:
    """Filter of the places that pairs of words reach ``least`` times together."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            at = np.flatnonzero(block.pairs() & block.own[:-1])
            places, _, times = summed(block.pair_places()[at], block.times[at])
            yield pa.RecordBatch.from_arrays(
                [pa.array(places.astype(np.int32)), pa.array(times)], names=["place", "times"])

    counted = dictionary.mapInArrow(count, "place int, times long")
    often = counted.groupBy("place").agg(F.sum("times").alias("times")).where(F.col("times") >= least)
    return bit_filter(often.select("place"), FILTER_BITS)


def phrase_counts(dictionary: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase`` and ``times`` of phrases that occur at least so often.

    The phrase without a word stands for all words of the language.
    """
    often = frequent_pairs(dictionary, least)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            langs, phrases, counts = [], [], []
            going = block.own & block.is_word  # a phrase of the length at hand starts here
            pair = np.append(block.pairs() & holds(often, block.pair_places()), False)
            words = block.lang * np.int64(len(block.words)) + block.word
            part = words = np.unique(words, return_inverse=True)[1]
            total = np.bincount(block.lang[going], block.times[going], len(block.langs))
            for number, times in enumerate(total.astype(np.int64)):
                langs.append(block.langs[number])
                phrases.append(b"")
                counts.append([times])
            for length in range(1, LONGEST + 1):
                if length > 1:
                    last = length - 1  # words from the start to the last one
                    going = going & np.append(pair[last - 1:], np.zeros(last - 1, bool))
                    following = np.append(words[last:], np.zeros(last, np.int64))
                    part = np.unique(part * len(words) + following, return_inverse=True)[1]
                at = np.flatnonzero(going)
                _, firsts, times = summed(part[at], block.times[at])
                for start in at[firsts].tolist():
                    langs.append(block.langs[block.lang[start]])
                    phrases.append(b" ".join(block.words[start:start + length]))
                counts.append(times)
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()), pa.array(phrases, pa.binary()),
                 pa.array(np.concatenate(counts).astype(np.int64))], names=["lang", "phrase", "times"])

    counted = dictionary.mapInArrow(count, "lang string, phrase binary, times long")
    total = counted.groupBy("lang", "phrase").agg(F.sum("times").alias("times"))
    return total.where((F.col("times") >= least) | (F.length("phrase") == 0)).select(
        "lang", F.col("phrase").cast("string").alias("phrase"), "times")


def collocations(
    docs: DataFrame,
    scratch: Scratch,
    text_col: str = "text",
    lang_col: str = "lang",
    least: int = 30,
    most: int = 2000,
    covered: int = 80,
) -> DataFrame:
    """The phrases of two to four words that stick together most, for each language.

    A phrase that occurs ``a`` times and is cut into parts that occur ``l`` and
    ``r`` times scores ``2,000,000 * a / (l + r)``, rounded down; its weakest cut
    counts. Phrases found less than ``least`` times are left out, and so are
    those that one longer phrase covers in ``covered`` percent of their places.
    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words
    of the language) and ``score`` for the ``most`` best phrases; ties go to the
    more frequent phrase, then to the first in byte order.

    Words are runs of characters other than spaces and tabs within pieces that
    line ends and ``.,;:!?`` divide, with A-Z in lower case. A null language
    counts as ``und``, a null text as empty. Repeated rows count each time,
    other columns are ignored, and an empty table gives an empty result.
    """
    dictionary = scratch.save(chunk_dictionary(docs, text_col, lang_col))
    counts = scratch.save(phrase_counts(dictionary, least))
    words = F.split("phrase", " ")
    phrases = counts.where(F.length("phrase") > 0).withColumn("words", words)
    longer = phrases.where(F.size("words") > 1).select(
        "lang", "phrase", "words", F.col("times").alias("a"))

    def run(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    # Every shorter run of words in a phrase, from its length and start.
    inner = F.flatten(F.transform(
        F.sequence(F.lit(2), F.size("words") - 1),
        lambda length: F.transform(F.sequence(F.lit(1), F.size("words") - length + 1),
                                   lambda start: run(start, length))))
    covers = longer.where(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), "a")
    covers = scratch.save(covers.groupBy("lang", "phrase").agg(F.max("a").alias("cover")))
    exact = "decimal(30,0)"
    free = longer.join(covers, ["lang", "phrase"], "left").where(
        F.col("cover").isNull()
        | (F.col("cover").cast(exact) * 100 < F.col("a").cast(exact) * covered))

    cuts = free.select(
        "lang", "phrase", "a", "words",
        F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"),
    ).select("lang", "phrase", "a", "k", run(F.lit(1), F.col("k")).alias("first"),
             run(F.col("k") + 1, F.size("words")).alias("rest"))
    parts = phrases.select("lang", F.col("phrase").alias("first"), F.col("times").alias("l"))
    others = phrases.select("lang", F.col("phrase").alias("rest"), F.col("times").alias("r"))
    score = F.expr(f"CAST(a AS {exact}) * 2000000 DIV (CAST(l AS {exact}) + r)").cast("long")
    scored = cuts.join(parts, ["lang", "first"]).join(others, ["lang", "rest"]).withColumn("score", score)
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    sizes = counts.where(F.length("phrase") == 0).select("lang", F.col("times").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
