"""Pair counts against brute force, with baskets in one part and in many."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from starlayer.operators.pairs import pair_counts


def _brute(rows, min_support):
    baskets = {}
    for b, i in rows:
        if i is not None:
            baskets.setdefault(b, set()).add(i)
    counts = Counter(p for items in baskets.values() for p in itertools.combinations(sorted(items), 2))
    return {p: n for p, n in counts.items() if n >= min_support}


@pytest.mark.parametrize("part_items", [1, 5, 1000])
def test_pair_counts_match_brute_force(spark, part_items):
    rng = random.Random(5)
    items = [f"i{k:02d}" for k in range(30)]
    rows = []
    for b in range(40):
        size = rng.choice([1, 2, 3, 4, 12, 25])
        rows += [(f"b{b}", rng.choice(items)) for _ in range(size)]
    rows += [("b0", None), ("b1", rows[0][1])]
    df = spark.createDataFrame(rows, "basket string, item string")
    for support in (2, 3):
        got = {(r.item_a, r.item_b): r.n_baskets for r in pair_counts(df, support, part_items).collect()}
        assert got == _brute(rows, support)
