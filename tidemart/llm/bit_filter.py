"""Filters of a fixed size that say which rows a later pass may need.

A filter has one bit for each of a fixed number of places. Keys are hashed to
places, so a bit may be set for another key: that costs some work, never a
result. The size does not depend on the data, so a filter can go to all tasks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

#: Places in one row of a bitmap aggregate.
ROW_PLACES = 32768


def bit_filter(places: DataFrame, bits: int) -> np.ndarray:
    """The filter of a one-column table of places below ``2 ** bits``, as packed bits."""
    place = F.col(places.columns[0]).cast("long") + 1
    rows = places.groupBy(F.bitmap_bucket_number(place).alias("row")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("set"))
    filled = np.zeros(((1 << bits) + ROW_PLACES - 1) // ROW_PLACES * ROW_PLACES // 8, np.uint8)
    for found in rows.collect():
        at = (found.row - 1) * ROW_PLACES // 8
        filled[at:at + len(found.set)] = np.frombuffer(found.set, np.uint8)
    return filled


def holds(filled: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which of the places are set."""
    return (filled[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)
