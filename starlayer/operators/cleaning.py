"""Cleaning operators: filters, NULL handling and deterministic deduplication."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Review ids and the other marketplace ids: exactly 32 lower-case hex digits, nothing around them.
HEX32_PATTERN = r"\A[0-9a-f]{32}\z"


def filter_non_negative(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose amount is >= 0. NULL is dropped; zero, NaN and Infinity are kept."""
    return df.where(F.col(column) >= 0)


def filter_id_format(df: DataFrame, column: str, pattern: str = HEX32_PATTERN) -> DataFrame:
    """Keep rows whose whole id matches ``pattern``; a NULL id is dropped."""
    return df.where(F.col(column).rlike(pattern))


def drop_null_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any key column."""
    cond = None
    for k in key:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond) if cond is not None else df


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a NULL (or NaN) in any column."""
    return df.dropna(how="any")


def tiebreak_order(df: DataFrame, key: Sequence[str]) -> list[Column]:
    """Default order among rows sharing a key: the other columns in schema order, ascending,
    NULLs last. Spark orders NaN above every number, so NaN loses to any real value."""
    return [F.col(c).asc_nulls_last() for c in df.columns if c not in set(key)]


def dedupe_by_key(df: DataFrame, key: Sequence[str], order: Iterable[Column] | None = None) -> DataFrame:
    """Keep one row per key: the first under ``order`` (by default :func:`tiebreak_order`).

    Planned as a ``row_number() = 1`` filter, which Spark turns into a group limit on both sides of
    a single shuffle on the key: each map task forwards at most one row per key it saw, so a hot key
    costs one row per task, not all of its rows.
    """
    key = list(key)
    order = list(order) if order is not None else tiebreak_order(df, key)
    if not order:
        return df.dropDuplicates(key)
    rn = "__row_in_key"
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Remove rows equal in every column."""
    return df.distinct()


def enforce_key(df: DataFrame, key: Sequence[str] | None, order: Iterable[Column] | None = None) -> DataFrame:
    """The silver key step.

    With a key: drop rows with a NULL key, then keep one row per key. NULL keys are removed before
    the shuffle so they cannot pile up in one partition.
    Without a key: drop rows with any NULL, then keep each distinct row once.
    """
    if key:
        return dedupe_by_key(drop_null_keys(df, key), key, order)
    return dedupe_rows(drop_null_rows(df))
