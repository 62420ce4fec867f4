"""The whole corpus pipeline on documents made up for the test: each stage removes what it is there for."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdefghijklm", k=rng.randrange(3, 9))) for _ in range(3000)]

    def prose(n):
        return ". ".join(" ".join(rng.choice(vocabulary) for _ in range(12)).capitalize() for _ in range(n)) + "."

    good = [(i, prose(20), "en", f"s{i % 3}") for i in range(120)]
    junk = [(1000 + i, "$$$ !!! ### " * 30 + "CLICK HERE " * 10, "en", "junk") for i in range(60)]
    item = prose(4)
    copies = [(2000 + i, good[5][1], "en", "s1") for i in range(3)]
    leaked = [(3000, f"{prose(8)} {item} {prose(8)}", "en", "s2")]
    docs = [*good, *junk, *copies, *leaked]
    columns = "doc_id long, text string, lang string, source string"
    spark.createDataFrame(docs, columns).selectExpr("*", "length(text) AS n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, 0) for i, *_ in good[::2]] + [(i, 0, 0) for i, *_ in junk[::2]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept, names = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, str(tmp_path))
        assert set(kept.columns) == {"doc_id", "text", "lang", "source", "n_chars"}
        seen[name] = {r.doc_id for r in kept.select("doc_id").collect()}
        names.append(name)
    quality, distinct, clean = (seen[n] for n in names)
    own = {i for i, *_ in good}
    assert own | {2000, 3000} <= quality and not quality & {i for i, *_ in junk}
    assert distinct == quality - {2000, 2001, 2002} and clean == distinct - {3000}

    index = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert set(index["doc_id"]) <= clean and (index["n_tokens"] > 0).all() and len(index) >= len(clean)
