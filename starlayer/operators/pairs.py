"""Co-occurrence counts of item pairs across baskets.

Pairs are formed by a join within baskets. A large basket is dealt into parts by item: every part pairs
its own items with all of the basket's, so the parts run as separate tasks and each pair is still formed
once per basket. Items held by too few baskets to reach the support are removed first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_ITEMS = 256


def pair_counts(baskets: DataFrame, min_support: int = 2, part_items: int = PART_ITEMS) -> DataFrame:
    """``item_a < item_b`` and ``n_baskets`` for pairs held by at least ``min_support`` baskets.

    ``baskets`` has columns ``basket`` and ``item``; repeats are ignored."""
    distinct = baskets.select("basket", "item").where(F.col("item").isNotNull()).distinct()
    frequent = distinct.groupBy("item").agg(F.count("*").alias("n")).where(F.col("n") >= min_support).select("item")
    kept = distinct.join(frequent, "item", "left_semi")
    parts = kept.groupBy("basket").agg(F.ceil(F.count("*") / part_items).cast("int").alias("parts"))
    dealt = kept.join(parts, "basket")
    own = dealt.select("basket", F.pmod(F.hash("item"), "parts").alias("part"), F.col("item").alias("item_a"))
    every = dealt.select("basket", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("item").alias("item_b"))
    pairs = own.join(every, ["basket", "part"]).where(F.col("item_a") < F.col("item_b"))
    return pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("n_baskets")).where(F.col("n_baskets") >= min_support)
