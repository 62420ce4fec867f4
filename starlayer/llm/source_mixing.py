"""Mixing of document sources to target weights.

Token counts are summed by source, each source gets a target size, and ``target / size`` is its
repetition rate. Every document is emitted ``floor(rate)`` times, and once more with a probability
equal to the fraction that remains, decided by a hash of its id and a seed, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlayer.llm.tables import stored

_HASH_RANGE = float(1 << 53)
_WHITE_SPACE = " \t\n\x0b\x0c\r"


def word_count(text: Column) -> Column:
    """Number of words separated by ASCII white space; 0 for a null text."""
    trimmed = F.btrim(text, F.lit(_WHITE_SPACE))
    return F.when(trimmed != "", F.size(F.split(trimmed, r"[\x20\x09-\x0D]+"))).otherwise(F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), total_share: float = 1.5, most_repeats: float = 2.0
) -> DataFrame:
    """``source, source_size, target``: the size that each source gets in the mix.

    ``sizes`` has ``source`` and ``source_size``, one row per source. In code point order of their
    names, null last, sources weigh ``weights``, repeating. Together they get ``total_share`` times all
    sizes, divided by weight. No source gets more than ``most_repeats`` times its own size; what that
    leaves over is divided by weight among the others, until none is above its limit."""
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")
    )
    limit = F.col("source_size") * F.lit(float(most_repeats))
    weighed = sizes.select("source", "source_size", weight.alias("weight"), limit.alias("limit"))
    # Sources reach their limits in order of limit / weight. The first whose share of the rest stays
    # within its limit sets the amount per unit of weight for itself and for all that follow it.
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    before, onward = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * F.lit(float(total_share)) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    shared = weighed.withColumn("per_weight", left / F.sum("weight").over(onward))
    settled = F.when(F.col("per_weight") * F.col("weight") <= F.col("limit"), F.col("per_weight"))
    return shared.withColumn("level", F.max(settled).over(everything)).select(
        "source", "source_size", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target")
    )


def mixing_plan(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    total_share: float = 1.5,
    most_repeats: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """``docs`` (columns ``doc_id``, ``text``, ``source``) with the columns ``size``, ``source_size``,
    ``target`` and ``copies`` added, replacing any of these names.

    ``size`` is the number of words of the text. Null and empty texts have size 0. A null source is a
    source of its own, and differs from an empty name. Copies are drawn by a hash of ``doc_id``, source
    and text, so repeated rows get equal copies and rows without an id are drawn by their text."""
    added = ["size", "source_size", "target", "copies"]
    kept = docs.select([c for c in docs.columns if c not in added])
    sizes = docs.select("source", word_count(F.col("text")).alias("size")).groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(stored(sizes, "source-sizes"), weights, total_share, most_repeats), "source-targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "source", F.when(F.col("doc_id").isNull(), F.col("text"))), 11) / F.lit(_HASH_RANGE)
    whole = F.floor(rate)
    own = targets.select(F.col("source").alias("__source"), "source_size", "target")
    return (
        kept.withColumn("size", word_count(F.col("text")))
        .join(own, F.col("source").eqNullSafe(F.col("__source")), "left")
        .drop("__source")
        .withColumn("copies", (whole + (draw < rate - whole).cast("int")).cast("int"))
    )


def mixed(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as its plan says, with unchanged columns."""
    rows = docs.select("doc_id", "text", "source", F.struct("*").alias("__row"))
    copies = F.explode(F.when(F.col("copies") > 0, F.sequence(F.lit(1), F.col("copies"))))
    return mixing_plan(rows, **settings).select("__row", copies.alias("__copy")).select("__row.*")
