"""Grouping operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_representative(df: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One whole row per key: the row with the smallest ``columns``, compared in that order,
    NULLs last. Never the minimum of each column separately, which would invent a row.

    Planned as ``min(struct)`` with partial aggregation, so each map task sends at most one row per
    key across the shuffle, however hot the key.
    """
    packed = F.struct(*[x for c in columns for x in (F.col(c).isNull().alias(f"__null_{c}"), F.col(c))])
    best = df.groupBy(*key).agg(F.min(packed).alias("__best"))
    return best.select(*key, *[F.col(f"__best.{c}").alias(c) for c in columns])
