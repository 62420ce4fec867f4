"""The join shapes of the model: lookup, location enrichment and header-detail.

None carries a broadcast hint. Spark broadcasts a side when its measured size is under the
session's broadcast threshold (and adaptive execution re-checks that at run time), and falls back to
a sort-merge join, with skewed partitions split, when it is not. Equality on a NULL key never
matches in any of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def lookup_join(df: DataFrame, lookup: DataFrame, left_on: str, right_on: str) -> DataFrame:
    """Left join to a lookup table on exact text; no match gives NULLs, with no fallback value.
    A lookup key listed twice fans the row out; the caller's key step decides which survives."""
    return df.join(lookup, df[left_on] == lookup[right_on], "left").drop(lookup[right_on])


def enrich_with_location(df: DataFrame, zip_column: str, locations: DataFrame, zip_key: str = "zip_code") -> DataFrame:
    """Left join to a table with one location per zip; the row count of ``df`` is preserved."""
    return df.join(locations, df[zip_column] == locations[zip_key], "left").drop(locations[zip_key])


def header_detail_join(details: DataFrame, headers: DataFrame, key: str) -> DataFrame:
    """Inner join of detail rows to their header rows: orphan details and headers without details
    drop out; a header listed twice gives each detail twice."""
    return details.join(headers, key, "inner")
