"""Exact search, mixing and token files against plain versions. All rows are made up for the test."""

from __future__ import annotations

import os
import random
from pathlib import Path
from zlib import crc32

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from starlayer.llm.queries import tokenizer_file
from starlayer.llm.source_mixing import mixed, mixing_plan
from starlayer.llm.token_files import TokenFile, read_documents, word_encoder, write_token_files
from starlayer.llm.topk_search import exact_top_k
from starlayer.sources.workdir import scratch_root


@pytest.mark.parametrize("size", [1, 10**8])
def test_top_k_equals_brute_force(spark, size, monkeypatch):
    monkeypatch.setattr("starlayer.llm.topk_search.VECTOR_BLOCK", 50)
    chance = random.Random(3)
    rows = [(i, [chance.randint(-3, 3) * size for _ in range(8)]) for i in range(200)]
    odd = [(None, [1] * 8), (500, None), (501, [1, None]), rows[0]]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>")
    queries = vectors.where("vec_id % 20 = 0 AND vec_id < 200").withColumnRenamed("vec_id", "query_id")
    got = sorted(tuple(r) for r in exact_top_k(queries, vectors, 5).collect())
    expected = []
    for q, a in rows[::20]:
        scores = sorted((-int(np.dot(a, b)), i) for i, b in rows if i != q)[:5]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert got == expected


def test_top_k_with_few_or_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert exact_top_k(none.withColumnRenamed("vec_id", "query_id"), none).count() == 0
    two = spark.createDataFrame([(1, [1, 2]), (2, [-5])], "vec_id long, vector array<long>")
    got = exact_top_k(two.withColumnRenamed("vec_id", "query_id"), two).orderBy("query_id").collect()
    assert [tuple(r) for r in got] == [(1, 1, 2, -5), (2, 1, 1, -5)]


def _targets(sizes):
    """Limits applied one round at a time."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, left = {}, 1.5 * sum(sizes.values())
    while True:
        free = [s for s in names if s not in target]
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if share[s] > 2 * sizes[s]]
        if not over:
            return target | share
        for s in over:
            target[s] = 2.0 * sizes[s]
            left -= target[s]


def test_mixing(spark):
    chance = random.Random(1)
    names = ["b", "a", "é", "", None, "Z", "hot"]
    rows = [(i, " ".join(["w"] * chance.randint(0, 9)), chance.choice(names) if i % 3 else "hot") for i in range(3000)]
    docs = spark.createDataFrame(rows + [(9999, None, "a")], "doc_id long, text string, source string").selectExpr("*", "5 AS size")
    plan = mixing_plan(docs).collect()
    sizes = {s: 0 for s in names}
    for _, text, source in rows:
        sizes[source] += len(text.split())
    targets = _targets(sizes)
    taken = {s: 0 for s in names}
    for r in plan:
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(targets[r["source"]])
        assert 0 <= r["copies"] <= 2
        taken[r["source"]] += r["copies"] * r["size"]
    assert all(abs(taken[s] - targets[s]) <= 0.15 * targets[s] for s in names)
    assert sorted(map(str, plan)) == sorted(map(str, mixing_plan(docs.repartition(3)).collect()))
    copies = mixed(docs)
    assert copies.columns == docs.columns
    assert copies.count() == sum(r["copies"] for r in plan)
    assert mixed(docs.limit(0)).count() == 0


def test_token_files_hold_what_the_tokenizer_gives(spark):
    texts = [None, "", "Hello, world's 12 THINGS!!", "naïve café ...", "a" * 3000, "x y " * 5000, "it's 'quoted' end.", "\x1c \x85 tab\tline\n"]
    rows = [(i * 3, t) for i, t in enumerate(texts)] + [(6, texts[2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    index = write_token_files(docs, scratch_root(spark, "test-tokens"), tokenizer_file(), sequence_length=16)
    got = sorted(tuple(r) for r in read_documents(index).collect())
    tokenizer, start, expected = Tokenizer.from_file(tokenizer_file()), 0, []
    for i, text in sorted(rows, key=lambda r: r[0]):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        expected.append((i, start, len(ids), crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == sorted(expected)
    file = TokenFile(index.first()["file"])
    ids, mask = file.sequence(len(file) - 1)
    assert len(ids) == len(mask) == 16 and not ids[mask == 0].any()
    assert not ids.flags.owndata


def test_words_are_encoded_once_for_all_tasks_of_a_process():
    definition = Path(tokenizer_file()).read_text(encoding="utf-8")
    texts = pd.Series([f"shared words, number{i % 7}x\nÉté" for i in range(2500)] + [None, ""])
    tokenizer = Tokenizer.from_str(definition)
    expected = [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids, "H").tobytes() for t in texts]
    assert list(word_encoder(definition).encode(texts)) == expected
    known = len(word_encoder(definition))
    assert known >= 7
    word_encoder(definition).tokenizer = None
    try:
        assert list(word_encoder(definition).encode(texts)) == expected
        assert len(word_encoder(definition)) == known
    finally:
        word_encoder.cache_clear()


def test_no_documents_to_encode(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert read_documents(write_token_files(empty, scratch_root(spark, "test-tokens"), tokenizer_file())).count() == 0
    assert os.path.exists(tokenizer_file())
