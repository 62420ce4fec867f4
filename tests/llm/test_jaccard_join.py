"""The similarity join against a comparison of all pairs, on texts made up for the test."""

from __future__ import annotations

import random
import tracemalloc
from itertools import combinations

import pyarrow as pa
import pytest

from starlayer.llm import jaccard_join
from starlayer.llm.jaccard_join import similar_document_groups


def _shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def _brute_force(rows, percent=80):
    sets = [(i, _shingles(t)) for i, t in rows]
    parent = {i: i for i, _ in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for (i, a), (j, b) in combinations(sets, 2):
        if a and b and 100 * len(a & b) >= percent * len(a | b):
            low, high = sorted((root(i), root(j)))
            parent[high] = low
    return sorted((i, len(s), root(i)) for i, s in sets)


def _texts(seed):
    """Near copies of a few originals with some words changed, and texts that share only a passage."""
    rng = random.Random(seed)

    def words(n):
        return [f"w{rng.randrange(4000)}" for _ in range(n)]

    passage, texts = words(60), []
    for _ in range(6):
        original = words(rng.choice([8, 40, 150]))
        for _ in range(rng.choice([2, 5, 45])):
            copy = list(original)
            for _ in range(rng.randrange(0, 1 + len(copy) // 25)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(copy[: len(copy) - rng.randrange(0, 1 + len(copy) // 10)]))
    texts += [" ".join(words(rng.randrange(0, 30)) + passage + words(rng.randrange(0, 30))) for _ in range(50)]
    texts += [None, "", " \n ", "One two", "one TWO", "one two three", "a b c d e", "A b c d  e\tf", texts[0], texts[0]]
    rng.shuffle(texts)
    return list(enumerate(texts, start=3))


@pytest.mark.parametrize("short_list,seed", [(16, 1), (2, 2), (2, 3)])
def test_groups_equal_brute_force(spark, monkeypatch, short_list, seed):
    monkeypatch.setattr(jaccard_join, "SHORT_LIST", short_list)
    rows = _texts(seed)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, n string").repartition(3)
    assert sorted(map(tuple, similar_document_groups(docs).collect())) == _brute_force(rows)


def test_missing_and_repeated_ids(spark):
    rows = [(None, "a b c"), (1, "a b c"), (2, "x y"), (2, "p q"), (5, "p q"), (None, "alone here"), (None, None)]
    got = similar_document_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 0), (0, 1), (1, 1), (2, 2), (2, 2), (5, 2)]
    assert similar_document_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_repeated_shingles_are_found_in_packed_parts(spark, monkeypatch):
    # Made-up hashes: each even number stands in two rows, far apart, and the others in one.
    monkeypatch.setattr(jaccard_join, "_PACKED_AT_ONCE", 100)
    factor = 0x1E3779B97F4A7C15
    shingles = [i * factor % (1 << 63) for i in [*range(3000), *range(0, 3000, 2)]]
    entries = spark.createDataFrame([(s, 1) for s in shingles], "shingle long, id long").repartition(3)
    found = sorted(r.key for r in jaccard_join._repeated(entries).collect())
    assert found == sorted(i * factor % (1 << 42) for i in range(0, 3000, 2))


def test_copies_are_listed_once(spark, monkeypatch):
    # Only one of a thousand equal texts enters the index.
    sizes = []
    index = jaccard_join._index
    monkeypatch.setattr(jaccard_join, "_index", lambda *a: sizes.append(index(*a).where("n > 0").count()) or index(*a))
    text = " ".join(f"w{i}" for i in range(24))
    got = similar_document_groups(spark.range(5, 1005).selectExpr("id AS doc_id", f"'{text}' AS text")).collect()
    assert {(r.n_shingles, r.component_id) for r in got} == {(20, 5)} and len(got) == 1000
    assert sizes == [5]


def test_a_batch_of_texts_takes_little_memory():
    # Made-up texts of 5000 different words each, of which the first three are equal.
    texts = [" ".join(f"{max(i, 2)}w{j}" for j in range(5004)) for i in range(200)]
    batch = pa.array([*texts, None])
    del texts
    tracemalloc.start()
    sets = jaccard_join.described_sets(batch, 5).to_pylist()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [s["n"] for s in sets] == [5000] * 200 + [0]
    assert len({(s["high"], s["low"]) for s in sets}) == 199
    assert peak < 12 * 5000 * 198
