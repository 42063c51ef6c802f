"""Exact top-k search by inner product over a bit-sliced index.

Vectors are quantised to integers and kept as bit slices: for each component
and bit, a bitmap over the rows of a block. A query adds the slices of all
components, weighted by its own bits, with bitmap arithmetic only, which gives
every row's score as slices again. The best rows are then selected from the
most significant slice downward, and rows tied at the boundary are resolved by
their ids. Nothing is approximated.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

SCALE = 64
BLOCK_ROWS = 1 << 14
#: Queries that one task runs against one block.
QUERY_ROWS = 1024


def quantised(vectors: DataFrame, id_col: str, vector_col: str, scale: int = SCALE) -> DataFrame:
    """``id`` and ``components``, floor(scale * x) of each component x as a long.

    Rows without an id, and vectors that are null or hold a null or non-finite
    component, are left out.
    """
    doubles = F.transform(vector_col, lambda x: x.cast("double"))
    finite = F.forall("x", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (
        vectors.select(F.col(id_col).cast("long").alias("id"), doubles.alias("x"))
        .where(F.col("id").isNotNull() & F.col("x").isNotNull() & finite)
        .select("id", F.transform("x", lambda x: F.floor(x * scale)).alias("components"))
    )


def as_matrix(rows: list[list[int]]) -> np.ndarray:
    """Rows of integers; shorter ones are filled up with zeros."""
    matrix = np.zeros((len(rows), max(map(len, rows), default=0)), np.int64)
    for row, values in zip(matrix, rows):
        row[:len(values)] = values
    return matrix


def build_index(vectors: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Bit slices of quantised vectors, one row per block of about ``block_rows``.

    ``ids`` lists the block's rows in order. ``slices`` holds a bitmap for each
    of ``width`` components and ``bits`` bits, least significant first, of the
    component less ``low``.
    """
    blocks = vectors.count() // block_rows + 1

    def build(group: pa.Table) -> pa.Table:
        ids = group["id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        values = as_matrix(group["components"].to_pylist())[order]
        low = int(values.min(initial=0))
        bits = int(values.max(initial=0) - low).bit_length()
        padded = np.zeros((-len(ids) % 64 + len(ids), values.shape[1]), np.int64)
        padded[:len(ids)] = values - low
        slices = [np.packbits(padded.T >> bit & 1, axis=1, bitorder="little") for bit in range(bits)]
        packed = np.stack(slices, axis=1).tobytes() if slices else b""
        return pa.table({
            "block": group["block"][:1], "ids": pa.array([ids[order]], pa.list_(pa.int64())),
            "width": [values.shape[1]], "bits": [bits], "low": [low], "slices": [packed],
        })

    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    return dealt.groupBy("block").applyInArrow(
        build, "block long, ids array<long>, width long, bits long, low long, slices binary"
    )


def add_slices(planes: dict[int, list[np.ndarray]]) -> list[np.ndarray]:
    """Add bitmaps of given weights; returns the sum's bitmaps, least significant first.

    Three bitmaps of one weight become one of that weight and one carry, for
    all triples of a weight at once.
    """
    total = []
    weight = 0
    while weight <= max(planes, default=-1):
        group = np.concatenate(planes.get(weight, [np.zeros((0, 0), np.uint64)]))
        carries = planes.setdefault(weight + 1, []) if len(group) > 1 else []
        while len(group) > 1:
            if len(group) == 2:
                a, b = group[:1], group[1:]
                carries.append(a & b)
                group = a ^ b
                break
            n = len(group) // 3
            a, b, c = group[:n], group[n:2 * n], group[2 * n:3 * n]
            either = a ^ b
            carries.append(a & b | either & c)
            group = np.concatenate([either ^ c, group[3 * n:]])
        total.append(group[0] if len(group) else None)
        weight += 1
    return total


class Block:
    """One block of the index, ready to be searched."""

    def __init__(self, row: dict):
        self.ids = np.array(row["ids"], np.int64)
        self.width, self.bits, self.low = row["width"], row["bits"], row["low"]
        self.words = -(-len(self.ids) // 64)
        plain = np.frombuffer(row["slices"], np.uint64).reshape(self.width, self.bits, self.words)
        self.slices = np.stack([plain, ~plain])  # for positive and negative factors
        self.rows = np.packbits(np.arange(64 * self.words) < len(self.ids), bitorder="little").view(np.uint64)

    def scores(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """The slices of all rows' scores, and what to add to each."""
        negative, size = (query < 0).astype(int), np.abs(query)
        planes: dict[int, list[np.ndarray]] = {}
        for shift in range(int(size.max(initial=0)).bit_length()):
            at = np.flatnonzero(size >> shift & 1)
            for bit in range(self.bits):
                planes.setdefault(shift + bit, []).append(self.slices[negative[at], at, bit])
        highest = (1 << self.bits) - 1
        added = self.low * int(query.sum()) - highest * int(size[query < 0].sum())
        return add_slices(planes), added

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, list[int]]:
        """Ids and scores of the ``k`` best rows other than the query's own."""
        fitted = np.zeros(self.width, np.int64)
        fitted[:len(query)] = query[:self.width]
        total, added = self.scores(fitted)
        total = [plane if plane is not None else np.zeros(self.words, np.uint64) for plane in total]
        tied = self.rows.copy()
        own = np.arange(*np.searchsorted(self.ids, [query_id, query_id + 1]))
        for row in own.tolist():
            tied[row >> 6] &= ~np.uint64(1 << (row & 63))
        chosen = np.zeros(self.words, np.uint64)
        missing = k
        for plane in reversed(total):
            upper = tied & plane
            n = int(np.bitwise_count(upper).sum())
            if n <= missing:
                chosen |= upper
                missing -= n
                tied &= ~plane
            else:
                tied = upper
        rows = np.concatenate([set_bits(chosen), set_bits(tied)[:missing]])
        scores = [added] * len(rows)
        for weight, plane in enumerate(total):
            ones = plane[rows >> 6] >> (rows & 63).astype(np.uint64) & np.uint64(1)
            scores = [s + (one << weight) for s, one in zip(scores, ones.tolist())]
        return self.ids[rows], scores


def set_bits(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def top_k(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of the index with the greatest inner product with each query.

    ``queries`` is a quantised table. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; equal scores rank by id. A row with the query's own id
    is no candidate. Vectors of different lengths count as filled up with
    zeros. Scores must fit in a long.
    """
    parts = queries.count() // QUERY_ROWS + 1
    last_block = index.agg(F.max("block")).first()[0] or 0
    asked = queries.select(
        "id", "components", F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"),
        F.explode(F.sequence(F.lit(0), F.lit(last_block)).cast("array<long>")).alias("block"),
    )
    repeated = index.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>")))

    def search(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        found: list[list] = [[], [], []]
        for row in rows.to_pylist():
            block = Block(row)
            components = as_matrix(wanted["components"].to_pylist())
            for query_id, query in zip(wanted["id"].to_pylist(), components):
                ids, scores = block.best(query_id, query, k)
                found[0] += [query_id] * len(ids)
                found[1] += ids.tolist()
                found[2] += scores
        return pa.table([pa.array(column, pa.int64()) for column in found],
                        names=["query_id", "vec_id", "score"])

    candidates = repeated.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInArrow(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
