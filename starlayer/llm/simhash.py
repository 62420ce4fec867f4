"""Near-duplicate documents by SimHash, found through an inverted index over positional bytes.

Each document gets a 64-bit fingerprint of its word shingles. Two fingerprints that differ in at
most ``max_bits`` bits differ in at most that many of their eight bytes, so they share at least
``8 - max_bits`` bytes at the same position. At least half of those lie in one half of the
fingerprint; the index therefore lists every fingerprint under each combination of that many
positional bytes of either half. Inside a list the shared positional bytes of each pair are tallied,
pairs under the guaranteed minimum are discarded, and the rest are verified bit by bit.

Equal fingerprints are merged before the index is built, so exact copies cost nothing there. A list
leaves only enough links to hold its members together, never all pairs, and a long list is cut into
blocks whose pairings run as separate pieces of work.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.llm.tables import stored
from starlayer.operators.graph import connected_components

HASH_SEED = 42
BYTES = 8
BLOCK = 2048
_COUNTED_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The unsigned SimHash of one text.

    Letters A-Z are lower-cased and words are separated by ASCII white space. A bit is set if it is
    set in more than half of the shingles' hashes, repeats included. A text with fewer words than a
    shingle is one shingle; a null text or one without words has fingerprint 0."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    digests = b"".join([xxhash.xxh64_digest(s, HASH_SEED) for s in shingles])
    rows = np.frombuffer(digests, dtype=np.uint8).reshape(-1, BYTES)
    ones = np.zeros(8 * BYTES, dtype=np.int64)
    for start in range(0, len(rows), _COUNTED_AT_ONCE):
        ones += np.unpackbits(rows[start : start + _COUNTED_AT_ONCE], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(rows)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, bits`` for every row of ``docs``; ``bits`` holds the fingerprint as a signed long."""

    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.select(F.col("doc_id").cast("long"), bits(F.col("text").cast("string")).alias("bits"))


def _index_keys(max_bits: int) -> list[int]:
    """Bit masks of the positional bytes that make up each key of the index."""
    half = BYTES // 2
    shared = -(-(BYTES - max_bits) // 2)
    chosen = [c for start in (0, half) for c in combinations(range(start, start + half), shared)]
    return [sum(0xFF << (8 * p) for p in positions) for positions in chosen]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _linked(own: np.uint64, others: np.ndarray, max_bits: int) -> np.ndarray:
    """Which of ``others`` lie within ``max_bits`` of ``own``: a tally of shared positional bytes
    discards most, the exact distance decides the rest."""
    differing = np.bitwise_xor(others, own)
    tally = (differing.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
    near = np.flatnonzero(tally >= BYTES - max_bits)
    return near[np.bitwise_count(differing[near]) <= max_bits]


def _forest(bits: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that hold together what is linked in one list, at most one fewer than its members."""
    group = np.arange(len(bits))
    links = []
    for i in range(len(bits) - 1):
        near = i + 1 + _linked(bits[i], bits[i + 1 :], max_bits)
        other_groups, first = np.unique(group[near], return_index=True)
        for g, at in zip(other_groups, near[first]):
            if g != group[i]:
                links.append((i, int(at)))
                group[group == g] = group[i]
    return links


def _near_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``src, dst``: links between nodes whose fingerprints are within ``max_bits``."""
    keys = F.array(
        *[
            F.struct(F.lit(k).alias("part"), F.col("bits").bitwiseAND(F.lit(_signed(mask))).alias("value"))
            for k, mask in enumerate(_index_keys(max_bits))
        ]
    )
    listed = distinct.select("node", "bits", F.explode(keys).alias("key")).select(
        "node", "bits", F.col("key.part").alias("part"), F.col("key.value").alias("value")
    )
    long_lists = (
        listed.groupBy("part", "value")
        .count()
        .where(F.col("count") > BLOCK)
        .select("part", "value", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    )
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    # A member of block b meets block i in the cell (smaller of the two, larger of the two).
    cells = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda i: F.least(i, F.col("block")) * F.col("blocks") + F.greatest(i, F.col("block")),
    )
    dealt = (
        listed.join(long_lists, ["part", "value"], "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", block)
        .select("part", "value", F.explode(cells).alias("cell"), "node", "bits")
        .repartition("part", "value", "cell")
        .sortWithinPartitions("part", "value", "cell", "bits")
    )

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links_of(rows: pd.DataFrame) -> pd.DataFrame:
            place = rows[["part", "value", "cell"]].to_numpy()
            starts = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]).any(axis=1)])
            ends = np.r_[starts[1:], len(rows)]
            several = ends - starts > 1
            nodes, bits = rows["node"].to_numpy(), rows["bits"].to_numpy().view(np.uint64)
            found = [
                (nodes[s + i], nodes[s + j])
                for s, e in zip(starts[several], ends[several])
                for i, j in _forest(bits[s:e], max_bits)
            ]
            return pd.DataFrame(found, columns=["src", "dst"], dtype=np.int64)

        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            if not len(rows):
                continue
            last = rows.iloc[-1]
            same = (rows["part"] == last["part"]) & (rows["value"] == last["value"]) & (rows["cell"] == last["cell"])
            yield links_of(rows[~same]) if not same.all() else pd.DataFrame({"src": [], "dst": []}, dtype=np.int64)
            held = rows[same]
        if held is not None:
            yield links_of(held)

    return dealt.mapInPandas(linked, "src long, dst long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (columns ``doc_id``, ``text``).

    ``fingerprint`` is 16 lower-case hex digits. Documents whose fingerprints differ in at most
    ``max_bits`` bits (0 to 7) are linked; ``component_id`` is the smallest ``doc_id`` that can be
    reached over links, the document itself included. Null and empty texts share fingerprint 0 and
    are linked like any others. Repeated ids each keep their row. A null id is a document of its own:
    it is returned with the component of the others that share its fingerprint, or null if alone."""
    if not 0 <= max_bits < BYTES:
        raise ValueError(f"max_bits must be from 0 to {BYTES - 1}, not {max_bits}")
    hashed = stored(fingerprints(docs, shingle_words), "simhash")
    distinct = stored(
        hashed.where(F.col("doc_id").isNotNull()).groupBy("bits").agg(F.min("doc_id").alias("node")), "simhash-distinct"
    )
    # A repeated id can stand for two fingerprints; linking them keeps one component for each id.
    grouped = connected_components(distinct, _near_links(distinct, max_bits))
    component = distinct.join(grouped, "node").select("bits", F.col("component").alias("component_id"))
    return hashed.join(component, "bits", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs``, one document of each group of near duplicates: the one with the smallest
    ``doc_id``. Of rows that repeat an id one stays; rows without an id stay as they are."""
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    return (
        docs.where(F.col("doc_id").isNotNull())
        .join(kept, "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
        .unionByName(docs.where(F.col("doc_id").isNull()))
        .select(docs.columns)
    )
