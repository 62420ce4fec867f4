"""Exact top-k search by inner product with three-phase uniform thresholds.

The components of the vectors are divided into ``LISTS`` groups. Within each group every vector has a
partial score for a query, and its score is the sum of the partial scores, one from each list.

1. Every piece of the data sends the best entries of its local lists, with their scores.
2. The k-th best score seen so far is a safe cutoff: the true k-th best is at least as high. A vector
   that reaches it must have a partial score of at least ``cutoff / LISTS`` in some list, so each
   query is sent out again with its cutoff and only entries above that uniform threshold are collected.
3. The collected entries are resolved exactly, and those that reach the cutoff are ranked.

Queries and vectors meet in cells of bounded size (a block of queries, a block of vectors). A cell
returns at most ``k`` rows for each of its queries, so what is ranked in the end is small.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlayer.llm.tables import stored

LISTS = 4
QUERY_BLOCK = 1024
VECTOR_BLOCK = 4096
_QUERIES_AT_ONCE = 128
_EXACT_IN_DOUBLE = 2**53
_FOUND = "query_id long, vec_id long, score long"


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """One row per vector, shorter vectors filled up with zeros."""
    rows = np.zeros((len(vectors), width), dtype=np.int64)
    for i, vector in enumerate(vectors):
        rows[i, : len(vector)] = vector
    return rows


def _partial_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Scores by list, query and vector. Double-precision products are exact while every sum stays
    under 2**53; larger components are multiplied as integers."""
    largest = int(np.abs(queries).max(initial=0)) * int(np.abs(vectors).max(initial=0)) * max(1, queries.shape[1])
    kind = np.float64 if largest < _EXACT_IN_DOUBLE else np.int64
    if largest >= 2**63:
        raise OverflowError("scores of these vectors do not fit 64-bit integers")
    parts = np.array_split(np.arange(queries.shape[1]), LISTS)
    return np.stack([queries[:, p].astype(kind) @ vectors[:, p].astype(kind).T for p in parts]).astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        kth = np.partition(scores, len(scores) - k)[len(scores) - k]
        places = np.flatnonzero(scores >= kth)
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))][:k]


def _search_cell(k: int, with_cutoff: bool):
    def search(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        found = []
        width = max([0, *queries["vector"].map(len), *vectors["vector"].map(len)])
        ids = vectors["vec_id"].to_numpy()
        matrix = _matrix(vectors["vector"], width)
        for start in range(0, len(queries), _QUERIES_AT_ONCE) if len(vectors) else ():
            some = queries.iloc[start : start + _QUERIES_AT_ONCE]
            partial = _partial_scores(_matrix(some["vector"], width), matrix)
            for i, query in enumerate(some["query_id"]):
                lists = partial[:, i]
                if with_cutoff and not some["open"].iloc[i]:
                    # A sum that reaches the cutoff has a term of at least cutoff / LISTS.
                    entries = np.flatnonzero((lists * LISTS >= some["cutoff"].iloc[i]).any(axis=0))
                elif with_cutoff:
                    entries = np.arange(len(ids))
                else:
                    top = min(k + 1, len(ids))
                    entries = np.unique(np.argpartition(lists, len(ids) - top, axis=1)[:, len(ids) - top :])
                entries = entries[ids[entries] != query]
                scores = lists[:, entries].sum(axis=0)
                if with_cutoff and not some["open"].iloc[i]:
                    entries, scores = (x[scores >= some["cutoff"].iloc[i]] for x in (entries, scores))
                best = _best(scores, ids[entries], k)
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[entries[best]], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)

    return search


def _blocks(rows: int, size: int) -> int:
    return max(1, -(-rows // size))


def exact_top_k(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors with the highest inner product for each query.

    ``queries`` has ``query_id`` and ``vector``, ``vectors`` has ``vec_id`` and ``vector``, both arrays
    of longs. A query does not find the vector that has its own id. Ties go to the smaller ``vec_id``;
    with fewer than ``k`` other vectors all are returned. Rows whose id or vector is null, or whose
    vector holds a null, take no part. Of rows that repeat an id, the smallest vector counts. Vectors
    of unequal length are compared as if filled up with zeros."""

    def cleaned(rows: DataFrame, key: str, purpose: str) -> DataFrame:
        whole = F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
        one = rows.where(F.col(key).isNotNull() & whole).groupBy(F.col(key).cast("long").alias(key))
        return stored(one.agg(F.min("vector").alias("vector")), purpose)

    asked, given = cleaned(queries, "query_id", "topk-queries"), cleaned(vectors, "vec_id", "topk-vectors")
    query_blocks, vector_blocks = _blocks(asked.count(), QUERY_BLOCK), _blocks(given.count(), VECTOR_BLOCK)

    def numbers(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    dealt = given.select(
        numbers(query_blocks).alias("qb"), F.pmod(F.xxhash64("vec_id"), F.lit(vector_blocks)).cast("int").alias("vb"), "vec_id", "vector"
    )

    def in_cells(rows: DataFrame, with_cutoff: bool) -> DataFrame:
        block = F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).cast("int")
        sent = rows.select(block.alias("qb"), numbers(vector_blocks).alias("vb"), *rows.columns)
        return sent.groupBy("qb", "vb").cogroup(dealt.groupBy("qb", "vb")).applyInPandas(_search_cell(k, with_cutoff), _FOUND)

    ranked = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    seen = in_cells(asked, False).withColumn("rank", F.row_number().over(ranked))
    cutoffs = seen.where(F.col("rank") <= k).groupBy("query_id").agg(F.min("score").alias("cutoff"), F.count("*").alias("n"))
    limited = asked.join(cutoffs, "query_id", "left").select(
        "query_id",
        "vector",
        F.coalesce("cutoff", F.lit(0)).alias("cutoff"),
        (F.coalesce("n", F.lit(0)) < k).alias("open"),
    )
    return (
        in_cells(stored(limited, "topk-cutoffs"), True)
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
