"""Near-duplicate lines across documents: only the first of each group stays.

Lines are normalised (lower case, one space between runs of letters and digits). Equal ones are merged
first, so a line that stands in a third of all documents is one row afterwards. Each distinct line is listed
under every pair of its ``KEY_WORDS`` longest words. A changed word replaces at most one of these, so two
lines share a pair unless all but one of these words differ. Candidates are verified by edit similarity, and
the connected groups of what remains each keep one occurrence.

A list of thousands of similar lines needs no pairs of them all: each line is compared with the first of its
list. After that only lines whose groups are still apart are compared with each other.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.llm.tables import stored
from starlayer.operators.graph import connected_components

KEY_WORDS = 8
LEAST_WORDS = 5
SIMILARITY = 0.8
#: Edits are first counted up to this share of the length, which decides most pairs quickly.
_FEW_EDITS = 0.03
_MOST_EDITS = round(1 - SIMILARITY, 6)


def normalised_line(line: Column) -> Column:
    """Lower-case runs of letters and digits with one space between them; may be empty."""
    return F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "))


def has_word(line: Column) -> Column:
    """Whether a line has a letter or digit, so that it is not empty once normalised."""
    return line.rlike(r"[\p{L}\p{N}]")


def key_words(words: Column) -> Column:
    """The ``KEY_WORDS`` longest distinct words of an array, as hashes. Long words are rare, so few lines share two.

    Words of one length are ordered by hash, which makes the choice the same in every line."""

    def ranked(word: Column) -> Column:
        return F.shiftleft((64 - F.least(F.length(word), F.lit(63))).cast("long"), 56) + F.shiftrightunsigned(F.xxhash64(word), 8)

    return F.slice(F.sort_array(F.array_distinct(F.transform(words, ranked))), 1, KEY_WORDS)


def _keyed(lines: DataFrame) -> DataFrame:
    """``id, length, key``: each line under every pair of its key words."""
    pairs = [F.when(F.size("rare") > j, F.xxhash64(F.get("rare", F.lit(i)), F.get("rare", F.lit(j)))) for i, j in combinations(range(KEY_WORDS), 2)]
    return lines.where(F.col("words") >= LEAST_WORDS).select("id", "length", F.explode(F.array_compact(F.array(*pairs))).alias("key"))


def _alike_in_length(a: str, b: str) -> Column:
    """Whether lines of two lengths can be similar: each character more is an edit."""
    return F.abs(F.col(a) - F.col(b)) <= F.greatest(a, b) * F.lit(_MOST_EDITS)


def _with_leader(keyed: DataFrame) -> DataFrame:
    """The lines that share a key with others, with the first of them as ``leader``."""
    first = F.min(F.struct("id", "length"))
    leaders = keyed.groupBy("key").agg(first.alias("first"), F.count("*").alias("n")).where(F.col("n") > 1)
    return keyed.join(leaders.select("key", F.col("first.id").alias("leader"), F.col("first.length").alias("leader_length")), "key")


def _groups(links: DataFrame) -> DataFrame:
    """``id, component`` for every line that has a link."""
    nodes = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return connected_components(nodes, links, "id")


def _rest_pairs(led: DataFrame, groups: DataFrame) -> DataFrame:
    """``a, b``: pairs of lines under one key whose groups are still apart."""
    leaders = groups.select(F.col("id").alias("leader"), F.col("component").alias("leader_group"))
    grouped = (
        led.join(groups, "id", "left")
        .join(leaders, "leader", "left")
        .select("key", "id", "length", F.coalesce("component", "id").alias("group"), F.coalesce("leader_group", "leader").alias("leader_group"))
    )
    rest = grouped.where(F.col("group") != F.col("leader_group"))
    others = grouped.select("key", F.col("id").alias("other"), F.col("length").alias("other_length"), F.col("group").alias("other_group"))
    near = (F.col("group") != F.col("other_group")) & _alike_in_length("length", "other_length")
    return rest.join(others, "key").where(near).select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def _shared_start(a: Column, b: Column) -> Column:
    """Number of characters at which two texts start alike, found by halving steps."""
    shorter = F.least(F.length(a), F.length(b))
    steps = F.transform(F.sequence(F.ceil(F.log2(shorter + 1)).cast("int"), F.lit(0)), lambda k: F.pow(F.lit(2), k).cast("int"))

    def longer(n: Column, step: Column) -> Column:
        alike = (n + step <= shorter) & (F.substring(a, n + 1, step) == F.substring(b, n + 1, step))
        return F.when(alike, n + step).otherwise(n)

    return F.aggregate(steps, F.lit(0), longer)


def _differing_rest(pair: Column) -> Column:
    """An array of one pair of texts ``a, b`` without their shared start, each read backwards."""

    def cut(text: Column, n: Column) -> Column:
        return F.reverse(F.substring(text, n + 1, F.length(text)))

    def rest(p: Column) -> Column:
        return F.transform(F.array(_shared_start(p.a, p.b)), lambda n: F.struct(cut(p.a, n).alias("a"), cut(p.b, n).alias("b")))

    return F.flatten(F.transform(pair, rest))


def similar_texts(a: Column, b: Column) -> Column:
    """Whether two texts have an edit similarity of at least ``SIMILARITY``.

    What they share at both ends needs no edits, so only the middle is compared."""
    longest = F.greatest(F.length(a), F.length(b))

    def within(p: Column, share: float) -> Column:
        limit = F.floor(longest * F.lit(share)).cast("int")
        short = F.greatest(F.length(p.a), F.length(p.b)) <= limit
        return short | (F.call_function("levenshtein", p.a, p.b, limit) >= 0)

    middle = _differing_rest(_differing_rest(F.array(F.struct(a.alias("a"), b.alias("b")))))
    return F.exists(middle, lambda p: F.when(within(p, _FEW_EDITS), True).otherwise(within(p, _MOST_EDITS)))


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose texts are similar, as links."""
    a, b = (texts.select(F.col("id").alias(x), F.col("line").alias(f"{x}_line")) for x in "ab")
    similar = similar_texts(F.col("a_line"), F.col("b_line"))
    return pairs.join(b, "b").join(a, "a").where(similar).select(F.col("a").alias("src"), F.col("b").alias("dst"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and the columns ``n_lines`` and ``n_removed``
    (counts of lines, replacing any columns of these names).

    Of each group of equal or similar lines the first stays, by ``doc_id`` and place in the text. Lines of
    fewer than ``LEAST_WORDS`` words are removed only if another is equal to them. Lines without a letter
    or digit stay. A null text stays null with no lines. Rows that repeat an id are treated as one
    document: a line place that is kept is kept in each of them."""
    new = ["text", "n_lines", "n_removed"]
    others = [c for c in docs.columns if c not in new]
    rows = docs.select(F.col("doc_id").alias("__doc"), F.split("text", "\n").alias("__lines"), F.struct(*others).alias("__row"))
    split = docs.select(F.col("doc_id").alias("doc"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
    lines = split.where(has_word(F.col("line"))).select("doc", "place", normalised_line(F.col("line")).alias("line"))
    distinct = (
        lines.select(
            F.struct("doc", "place").alias("first"),
            F.xxhash64("line").alias("h1"),
            F.xxhash64(F.lit(1), "line").alias("h2"),
            F.length("line").alias("length"),
            F.split("line", " ").alias("words"),
        )
        .select("first", "h1", "h2", "length", key_words(F.col("words")).alias("rare"), F.size("words").alias("words"))
        .groupBy("h1", "h2")
        .agg(F.min("first").alias("first"), *[F.min(c).alias(c) for c in ("length", "rare", "words")])
        .select(F.monotonically_increasing_id().alias("id"), "first", "length", "rare", "words")
    )
    distinct = stored(distinct, "distinct-lines")
    led = stored(_with_leader(_keyed(distinct)), "lines-by-words")

    wanted = led.select("id").distinct().join(distinct, "id")
    by_doc = wanted.groupBy(F.col("first.doc").alias("doc")).agg(F.collect_list(F.struct("id", "first.place")).alias("wanted"))
    texts = (
        by_doc.join(rows.select("__doc", "__lines"), F.col("doc").eqNullSafe(F.col("__doc")))
        .select("__lines", F.explode("wanted").alias("w"))
        .select("w.id", normalised_line(F.get("__lines", F.col("w.place"))).alias("line"))
    )
    texts = stored(texts, "line-texts")
    to_leader = led.where((F.col("id") != F.col("leader")) & _alike_in_length("length", "leader_length"))
    near_leader = to_leader.select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    links = stored(_similar(near_leader, texts), "leader-links")
    rest = _similar(_rest_pairs(led, _groups(links)), texts)
    groups = _groups(links.unionByName(stored(rest, "other-links")))

    kept = (
        distinct.join(groups, "id", "left")
        .groupBy(F.coalesce("component", "id"))
        .agg(F.min("first").alias("first"))
        .groupBy(F.col("first.doc").alias("doc"))
        .agg(F.collect_list("first.place").alias("kept"))
    )
    blank = F.filter(F.sequence(F.lit(0), F.size("__lines") - 1), lambda i: ~has_word(F.get("__lines", i)))
    places = F.array_sort(F.array_distinct(F.concat(F.coalesce("kept", F.array().cast("array<int>")), blank)))
    there = F.filter(places, lambda i: i < F.size("__lines"))
    text = F.array_join(F.transform("__kept", lambda i: F.get("__lines", i)), "\n")
    counts = F.coalesce(F.size("__lines"), F.lit(0)), F.size("__lines") - F.size("__kept")
    known = F.col("__lines").isNotNull()
    return (
        rows.join(kept, F.col("__doc").eqNullSafe(F.col("doc")), "left")
        .withColumn("__kept", there)
        .select("__row.*", *[F.when(known, c).otherwise(d).alias(n) for n, c, d in zip(new, (text, *counts), (None, 0, 0))])
        .select(*dict.fromkeys([*docs.columns, *new]))
    )
