"""Documents whose sets of word shingles have a high Jaccard similarity, found exactly.

Documents with equal sets count as one. Each set lists its shingles in one common order, those that are
frequent last, and enters the index under the first of them only: sets that are similar enough share at
least one of these.

- A short list gives all its pairs. A pair's shared entries are counted over all lists, and if the rest of
  both sets can't make up for those it doesn't share, the pair is dropped without a look at the sets.
- In a long list every set is compared with one leader, the set with the fewest rarer shingles. Answers for the others follow from that: sets
  linked to the leader already hold together and are not compared with each other, and the overlap of two
  sets is bounded by their overlaps with the leader. Only what is still open after this is compared. There,
  lists are divided into blocks by size, and an entry visits only the blocks that its position leaves within
  reach: the later a shingle comes in a set, the less the sets can share from there on.

So a passage that very many documents quote costs nothing unless they consist of little else, and a large
group of near copies costs one comparison for each member. Shingles and sets are compared by their 64-bit
and 128-bit hashes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.llm.bitmaps import bitmap_of, may_hold
from starlayer.llm.tables import stored
from starlayer.operators.graph import connected_components

#: A shingle found in this many different sets of one batch of rows counts as frequent. This affects only the
#: order of shingles, and so the speed.
FREQUENT = 3
#: Lists up to this length give all their pairs.
SHORT_LIST = 16
#: An odd number with its bits spread evenly: a shingle's hash is a polynomial in it with its words' hashes.
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Shingles are searched for repeats by their lowest bits: first those that tell the group, then 32 more.
_GROUP_BITS = 10
_KEY = (1 << (_GROUP_BITS + 32)) - 1
_PACKED_AT_ONCE = 1 << 19
_SET = "n int, high long, low long, frequent array<long>"


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the shingles of one text: runs of ``words`` words, A-Z in lower
    case, separated by ASCII white space. Fewer words are one shingle; without words the set is empty."""
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return np.empty(0, dtype=np.uint64)
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, tokens)), dtype=np.uint64)
    width = min(words, len(hashes))
    shingles = np.zeros(len(hashes) - width + 1, dtype=np.uint64)
    for i in range(width):
        shingles = shingles * _FACTOR + hashes[i : i + len(shingles)]
    return np.unique(shingles)


def _struct(rows: list[tuple], **types: pa.DataType) -> pa.Array:
    columns = zip(*rows) if rows else [()] * len(types)
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], list(types))


def _identity(shingles: np.ndarray) -> np.ndarray:
    return np.frombuffer(xxhash.xxh3_128_digest(shingles.tobytes()), dtype=np.int64)


def _prefix_length(n: "Column | int", percent: int) -> "Column | int":
    """How many first shingles of a set of ``n`` include one of every similar enough set."""
    if isinstance(n, int):
        return n - -(-percent * n // 100) + 1
    return n - F.ceil(F.lit(percent) * n / 100) + 1


def _shared_needed(n: Column, m: Column, percent: int) -> Column:
    """The overlap of two linked sets is at least this (a fraction; compare without rounding)."""
    return F.lit(percent) * (n + m) / F.lit(100 + percent)


def _frequent(sets: dict[bytes, np.ndarray]) -> np.ndarray:
    """The numbers in at least ``FREQUENT`` of the sets. Empties ``sets``: a batch of rows has millions of numbers."""
    found = np.concatenate([*sets.values(), np.zeros(0, np.uint32)])
    sets.clear()
    found.sort()
    last = found[FREQUENT - 1 :]
    return np.unique(last[last == found[: len(last)]]).astype(np.int64)


def described_sets(texts: pa.Array, words: int) -> pa.Array:
    """Size and identity of every text's set. Of each set only four bytes a shingle are held until the batch ends."""
    sizes, ids, different = [], np.zeros((len(texts), 2), np.int64), {}
    for i, text in enumerate(texts):
        shingles = shingle_set(text.as_py(), words)
        sizes.append(len(shingles))
        ids[i] = _identity(shingles)
        different.setdefault(ids[i].tobytes(), shingles.astype(np.uint32))
    frequent = [_frequent(different)] + [None] * (len(texts) - 1)
    return _struct(list(zip(sizes, *ids.T, frequent)), n=pa.int32(), high=pa.int64(), low=pa.int64(), frequent=pa.list_(pa.int64()))


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n, high, low``: size and identity of every document's set. The shingles that are frequent in
    a batch of rows stand in its first row, by their lowest 32 bits, of which a bitmap uses fewer."""

    @F.arrow_udf(_SET)
    def described(texts: pa.Array) -> pa.Array:
        return described_sets(texts, words)

    return docs.select("doc_id", described("text").alias("set")).select("doc_id", "set.*")


def _index(docs: DataFrame, wanted: np.ndarray, frequent: np.ndarray, words: int, percent: int) -> DataFrame:
    """``shingle, id, n, at``: the first shingles of every set with their position in it. Of documents with equal
    sets, only those whose id may be in the bitmap ``wanted`` are listed."""
    known = docs.sparkSession.sparkContext.broadcast((wanted, frequent))

    @F.arrow_udf("id long, n int, first array<long>")
    def first_shingles(ids: pa.Array, texts: pa.Array) -> pa.Array:
        wanted, frequent = known.value
        rows = []
        for chosen, text in zip(may_hold(wanted, ids.to_numpy().view(np.uint64)), texts):
            shingles = shingle_set(text.as_py() if chosen else None, words)
            # Frequent ones get the highest bit that a positive number has, so they come last.
            late = may_hold(frequent, shingles).astype(np.uint64) << np.uint64(62)
            ranked = np.sort((shingles >> np.uint64(2)) | late)
            first = ranked[: _prefix_length(len(ranked), percent)] if len(ranked) else ranked
            rows.append((_identity(shingles)[0], len(ranked), first.astype(np.int64)))  # a copy, to let go of the rest
        return _struct(rows, id=pa.int64(), n=pa.int32(), first=pa.list_(pa.int64()))

    return docs.where("doc_id IS NOT NULL").select(first_shingles("doc_id", "text").alias("set")).select(
        "set.id", "set.n", F.posexplode("set.first").alias("at", "shingle")
    )


def _repeated(entries: DataFrame) -> DataFrame:
    """``key``: the lowest bits of every shingle that has several entries. Only four bytes of each entry are
    shuffled. Now and then a single shingle is among them, because another has the same lowest bits."""

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def by_group(held: list[np.ndarray]) -> pd.DataFrame:
            shingles = np.concatenate(held)
            groups = (shingles & ((1 << _GROUP_BITS) - 1)).astype(np.int16)
            order = np.argsort(groups, kind="stable")
            rest = (shingles >> _GROUP_BITS).astype(np.uint32)[order]
            found, starts = np.unique(groups[order], return_index=True)
            return pd.DataFrame({"part": found, "rest": [r.tobytes() for r in np.split(rest, starts[1:])]})

        held: list[np.ndarray] = []
        for batch in batches:
            held.append(batch["shingle"].to_numpy(dtype=np.int64))
            if sum(map(len, held)) >= _PACKED_AT_ONCE:
                yield by_group(held)
                held = []
        if held:
            yield by_group(held)

    def several(rows: pd.DataFrame) -> pd.DataFrame:
        rest = np.sort(np.frombuffer(b"".join(rows["rest"]), dtype=np.uint32))
        repeated = np.unique(rest[1:][rest[1:] == rest[:-1]]).astype(np.int64)
        return pd.DataFrame({"key": repeated << _GROUP_BITS | int(rows["part"].iloc[0])})

    return entries.select("shingle").mapInPandas(packed, "part int, rest binary").groupBy("part").applyInPandas(several, "key long")


def _in_lists(entries: DataFrame, keys: DataFrame) -> DataFrame:
    """The distinct entries whose shingle has one of ``keys``. Most are in no other set; a bitmap drops nearly all
    of these before the join moves anything."""
    known = entries.sparkSession.sparkContext.broadcast(bitmap_of(keys))

    @F.pandas_udf("boolean")
    def listed(shingles: pd.Series) -> pd.Series:
        return pd.Series(may_hold(known.value, shingles.to_numpy(dtype=np.int64).view(np.uint64)))

    found = entries.where(listed("shingle")).withColumn("key", F.col("shingle").bitwiseAND(F.lit(_KEY))).join(keys, "key")
    # With the key among its columns, the distinct needs no shuffle after that of the join.
    return found.distinct().drop("key")


def _contents(docs: DataFrame, wanted: np.ndarray, words: int) -> DataFrame:
    """``node, id, n, packed`` of the documents whose id may be in the bitmap ``wanted``. A compressed text is much
    smaller than the hashes of its shingles."""
    known = docs.sparkSession.sparkContext.broadcast(wanted)

    @F.arrow_udf("id long, n int, packed binary")
    def whole(ids: pa.Array, texts: pa.Array) -> pa.Array:
        rows = []
        for chosen, value in zip(may_hold(known.value, ids.to_numpy().view(np.uint64)), texts):
            text = value.as_py() if chosen else None
            shingles = shingle_set(text, words)
            packed = zlib.compress(text.encode("utf-8", "replace"), 1) if len(shingles) else None
            rows.append((_identity(shingles)[0], len(shingles), packed))
        return _struct(rows, id=pa.int64(), n=pa.int32(), packed=pa.binary())

    found = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").alias("node"), whole("doc_id", "text").alias("set"))
    return found.where("set.n > 0").select("node", "set.*")


def _compared(pairs: DataFrame, contents: DataFrame, words: int) -> DataFrame:
    """Pairs ``x, y`` with their nodes, sizes and exact overlap."""

    def side(name: str) -> DataFrame:
        return contents.select(F.col("id").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in ("node", "n", "packed")])

    @F.arrow_udf("int")
    def overlap(xs: pa.Array, ys: pa.Array) -> pa.Array:
        sizes, last, known = [], None, None
        for x, y in ((x.as_py(), y.as_py()) for x, y in zip(xs, ys)):
            if y != last:  # pairs with the same leader follow each other
                last, known = y, shingle_set(zlib.decompress(y).decode(), words)
            sizes.append(len(np.intersect1d(shingle_set(zlib.decompress(x).decode(), words), known, assume_unique=True)))
        return pa.array(sizes, pa.int32())

    joined = pairs.select("x", "y").distinct().join(side("x"), "x").join(side("y"), "y")
    return joined.select("x", "y", "node_x", "node_y", "n_x", "n_y", overlap("packed_x", "packed_y").alias("shared"))


def _links(compared: DataFrame, percent: int) -> DataFrame:
    linked = F.col("shared") * (100 + percent) >= percent * (F.col("n_x") + F.col("n_y"))
    return compared.where(linked).select(F.col("node_x").alias("src"), F.col("node_y").alias("dst"))


def _pairs_of_short_lists(short: DataFrame, long: DataFrame, percent: int) -> DataFrame:
    """Pairs from short lists that share enough of their first shingles to be similar."""

    def side(name: str) -> DataFrame:
        return short.select("shingle", F.col("id").alias(name), F.col("n").alias(f"n_{name}"))

    needed = _shared_needed(F.col("n_x"), F.col("n_y"), percent)
    large_enough = F.least("n_x", "n_y") >= needed
    counted = side("x").join(side("y"), "shingle").where(F.expr("x < y") & large_enough).groupBy("x", "y", "n_x", "n_y").agg(F.count(F.lit(1)).alias("shared"))
    # Entries in long lists are not counted; as many as the set has there may be shared as well.
    uncounted = long.groupBy(F.col("id").alias("x")).agg(F.count(F.lit(1)).alias("uncounted"))
    later = F.greatest(*[F.col(n) - _prefix_length(F.col(n), percent) for n in ("n_x", "n_y")])
    most = F.col("shared") + F.coalesce("uncounted", F.lit(0)) + later
    return counted.join(uncounted, "x", "left").where(most >= needed).select("x", "y")


def _size_block(n: Column, percent: int) -> Column:
    return F.floor(F.log(n.cast("double")) / F.log(F.lit(100.0 / percent))).cast("int")


def _open_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs of long lists that the comparisons with the leader leave open.

    ``entries`` have the set's group, the leader's group, and the set's overlap with the leader. At least one
    of two sets in different groups is not in the leader's group; that one looks for the others."""
    left = F.col("n_x") - F.col("at_x")  # what the set has from this shingle on
    largest = F.lit(100 + percent) * left / percent - F.col("n_x")
    smallest = F.col("n_x") * percent / 100
    blocks = F.sequence(_size_block(F.greatest(smallest, F.lit(1.0)), percent), _size_block(F.greatest(largest, smallest, F.lit(1.0)), percent))
    columns = ("id", "n", "at", "group", "overlap")
    seeking = entries.where("group != leader_group").select("shingle", *[F.col(c).alias(f"{c}_x") for c in columns])
    seeking = seeking.withColumn("block", F.explode(blocks))
    listed = entries.select("shingle", *[F.col(c).alias(f"{c}_y") for c in columns], _size_block(F.col("n"), percent).alias("block"))
    needed = _shared_needed(F.col("n_x"), F.col("n_y"), percent)
    within_reach = F.least(left, F.col("n_y") - F.col("at_y")) >= needed
    with_leader = F.least("overlap_x", "overlap_y") + F.least(F.col("n_x") - F.col("overlap_x"), F.col("n_y") - F.col("overlap_y"))
    pairs = seeking.join(listed, ["shingle", "block"]).where((F.col("group_x") != F.col("group_y")) & within_reach & (with_leader >= needed))
    return pairs.select(F.least("id_x", "id_y").alias("x"), F.greatest("id_x", "id_y").alias("y"))


def similar_document_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (columns ``doc_id``, ``text``).

    Two documents are linked if the intersection of their shingle sets has at least ``percent`` hundredths of
    the union's size. ``component_id`` is the smallest ``doc_id`` that can be reached over links, the document
    itself included. Documents without words are linked with nothing. Repeated ids each keep their row, and all
    their texts belong to one component. A row without an id gets the component of the documents that have an
    equal set, or null."""
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be from 1 to 100, not {percent}")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    described = stored(_sets(texts, shingle_words), "shingle-sets")
    sets = described.where("n > 0")
    distinct = stored(
        sets.where("doc_id IS NOT NULL").groupBy("high", "low").agg(F.min("doc_id").alias("node"), F.first("n").alias("n")), "distinct-sets"
    )
    frequent = bitmap_of(sets.select(F.explode("frequent")))
    entries = stored(_index(texts, bitmap_of(distinct.select("node")), frequent, shingle_words, percent), "shingle-index")

    shared = stored(_in_lists(entries, stored(_repeated(entries), "several-sets")), "shared-shingles")
    lengths = stored(shared.groupBy("shingle").agg(F.count(F.lit(1)).alias("length"), F.min(F.struct("at", "id"))["id"].alias("leader")), "shingle-lists")
    short = shared.join(lengths.where(F.col("length") <= SHORT_LIST).select("shingle"), "shingle")
    long = stored(shared.join(lengths.where(F.col("length") > SHORT_LIST).select("shingle", "leader"), "shingle"), "long-lists")

    pairs = stored(_pairs_of_short_lists(short, long, percent), "short-list-pairs")
    ids = pairs.select(F.explode(F.array("x", "y")).alias("id")).union(long.select("id")).distinct()
    nodes = distinct.join(ids, distinct["high"] == ids["id"], "left_semi").select("node")
    contents = stored(_contents(texts, bitmap_of(nodes), shingle_words), "set-contents")

    led = long.where("id != leader").select(F.col("id").alias("x"), F.col("leader").alias("y"))
    overlaps = stored(_compared(pairs.union(led), contents, shingle_words), "overlaps")
    links = _links(overlaps, percent)
    groups = connected_components(distinct, links)

    if not long.isEmpty():
        group = stored(distinct.join(groups, "node").select(F.col("high").alias("id"), F.col("component").alias("group")), "set-groups")
        overlap = overlaps.groupBy(F.col("x").alias("id"), F.col("y").alias("leader")).agg(F.max("shared").alias("overlap"))
        known = (
            long.join(overlap, ["id", "leader"], "left")
            .withColumn("overlap", F.coalesce("overlap", "n"))
            .join(group, "id")
            .join(group.select(F.col("id").alias("leader"), F.col("group").alias("leader_group")), "leader")
        )
        unsettled = stored(_open_pairs(known, percent), "open-pairs")
        more = stored(_links(_compared(unsettled, contents, shingle_words), percent), "open-links")
        if not more.isEmpty():
            groups = connected_components(distinct, links.union(more))
    component = distinct.join(groups, "node").select("high", "low", F.col("component").alias("component_id"))
    found = sets.select("doc_id", "n", "high", "low").join(component, ["high", "low"], "left")
    alone = described.where("n = 0").select("doc_id", "n", F.col("doc_id").alias("component_id"))
    return found.select("doc_id", "n", "component_id").union(alone).select("doc_id", F.col("n").cast("long").alias("n_shingles"), "component_id")
