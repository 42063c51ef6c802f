"""Packing documents into sequences of a fixed number of tokens.

Best-two-fit: a sequence takes the largest unpacked piece that fits, again and
again. Then its smallest piece gives way to two unpacked pieces if they fill
the room it leaves more tightly. Pieces are dealt at random into groups, and
each group is packed in one task, so memory is bounded and a group wastes one
partly filled sequence at most.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidemart.llm.tokens import word_ids
from tidemart.sinks.scratch import Scratch

SEQUENCE_TOKENS = 4096
END_ID = 1
GROUP_PIECES = 40_000

PIECES = "array<struct<piece: int, start: long, length: long, ids_crc32: long>>"


def token_pieces(text: str, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID):
    """Column with the pieces of a text: its ids and ``end_id``, cut after ``size`` ids."""

    @F.arrow_udf(PIECES)
    def pieces(texts: pa.Array) -> pa.Array:
        ids = word_ids(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        found = []
        for text in texts:
            stream = b"".join(map(ids.__getitem__, (text.as_py() or b"").split())) + end
            found.append([
                {"piece": k, "start": at // 4, "length": len(part := stream[at:at + 4 * size]) // 4,
                 "ids_crc32": zlib.crc32(part)}
                for k, at in enumerate(range(0, len(stream), 4 * size))
            ])
        kind = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()),
                                   ("length", pa.int64()), ("ids_crc32", pa.int64())]))
        return pa.array(found, kind)

    return pieces(F.col(text).cast("binary"))


class Unpacked:
    """Pieces still to place, by length; the lengths present are bits of one integer."""

    def __init__(self, lengths: np.ndarray):
        self.rows: dict[int, list[int]] = {}
        for row in np.argsort(lengths, kind="stable")[::-1].tolist():
            self.rows.setdefault(int(lengths[row]), []).append(row)
        self.present = sum(1 << length for length in self.rows)

    def largest(self, room: int) -> int:
        """The greatest length present of at most ``room``; -1 if there is none."""
        return (self.present & ((1 << (room + 1)) - 1)).bit_length() - 1

    def take(self, length: int) -> int:
        rows = self.rows[length]
        row = rows.pop()
        if not rows:
            del self.rows[length]
            self.present ^= 1 << length
        return row

    def put(self, length: int, row: int) -> None:
        self.rows.setdefault(length, []).append(row)
        self.present |= 1 << length

    def best_two(self, room: int, above: int) -> tuple[int, int] | None:
        """The two lengths with the greatest sum over ``above`` and up to ``room``."""
        best, found = above, None
        longer = self.largest(room)
        while longer > 0 and 2 * longer > best:
            shorter = self.largest(min(longer, room - longer))
            if shorter == longer and len(self.rows[longer]) < 2:
                shorter = self.largest(longer - 1)
            if shorter > 0 and longer + shorter > best:
                best, found = longer + shorter, (longer, shorter)
                if best == room:
                    break
            longer = self.largest(longer - 1)
        return found


def best_two_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; every length is from 1 to ``size``."""
    sequence = np.zeros(len(lengths), np.int64)
    offset = np.zeros(len(lengths), np.int64)
    unpacked = Unpacked(lengths)
    number = 0
    while unpacked.present:
        room, filled = size, []
        while room and (length := unpacked.largest(room)) > 0:
            filled.append((length, unpacked.take(length)))
            room -= length
        if room and len(filled) > 1:
            smallest, row = filled[-1]  # taken largest first
            if two := unpacked.best_two(room + smallest, smallest):
                filled.pop()
                filled += [(length, unpacked.take(length)) for length in two]
                unpacked.put(smallest, row)
        at = 0
        for length, row in filled:
            sequence[row], offset[row] = number, at
            at += length
        number += 1
    return sequence, offset


def pack(
    docs: DataFrame,
    tokenizer: str,
    scratch: Scratch,
    size: int = SEQUENCE_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Place every document's tokens in sequences of at most ``size`` tokens.

    Returns a row per piece: ``id_col``, ``piece``, ``start`` (the document's
    tokens before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``. Only documents longer than ``size`` are cut. A null or empty
    text is its end token alone. Repeated rows are packed as often as they
    occur, null ids stay null, and other columns are ignored.
    """
    cut = docs.select(
        F.col(id_col).alias("id"), F.explode(token_pieces(text_col, tokenizer, size)).alias("p")
    )
    pieces = scratch.save(cut.select("id", "p.*"))
    groups = pieces.count() // GROUP_PIECES + 1
    number = F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(groups))

    def place(group: pa.Table) -> pa.Table:
        group = group.sort_by([(c, "ascending") for c in ("length", "id", "piece", "ids_crc32")])
        sequence, offset = best_two_fit(group["length"].to_numpy(), size)
        first = group["group"][0].as_py() << 32
        return group.drop_columns("group").append_column(
            "sequence_id", pa.array(first + sequence)).append_column("offset", pa.array(offset))

    kind = StructType(pieces.schema.fields + [
        StructField("sequence_id", LongType()), StructField("offset", LongType())])
    packed = pieces.withColumn("group", number).groupBy("group").applyInArrow(place, kind)
    return packed.withColumnRenamed("id", id_col)
