"""Sets of integers as bitmaps of a fixed size, to filter rows inside tasks before they are shuffled.

A bitmap may hold values that were never added, as many share a bit, but never misses one that was. It
takes 8 MB whatever the number of values, so it can be collected and broadcast at any scale."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 26


def bitmap_of(values: DataFrame) -> np.ndarray:
    """The bitmap of the only column of ``values``, of type long and without NULLs."""
    (column,) = values.columns
    place = F.col(column).bitwiseAND(F.lit((1 << BITS) - 1))
    bit = F.expr("shiftleft(1L, cast(place & 63 as int))")
    words = values.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
    found = words.toArrow()  # as columns; rows would take hundreds of MB
    bitmap = np.zeros(1 << (BITS - 6), dtype=np.int64)
    bitmap[found["word"].to_numpy()] = found["bits"].to_numpy()
    return bitmap.view(np.uint64)


def may_hold(bitmap: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each of ``values`` (unsigned 64-bit), whether it may have been added."""
    place = values & np.uint64((1 << BITS) - 1)
    return (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
