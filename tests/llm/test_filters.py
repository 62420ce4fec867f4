"""Filters and thread linking. All texts, addresses and labels are made up for the test."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from starlayer.llm import decontamination
from starlayer.llm.decontamination import benchmark_leaks, without_benchmark_leaks
from starlayer.llm.queries import URL_RULES, document_quality, document_toxicity, url_verdicts
from starlayer.llm.quote_threads import linked_conversations, quote_levels
from starlayer.llm.site_quality import quality_scores
from starlayer.llm.toxicity import toxicity_scores
from starlayer.llm.url_filter import WordSplitter, judge_urls


def test_benchmark_items_are_found(spark):
    chance = random.Random(2)
    words = [f"{a}{b}" for a in "bcdfglmnprst" for b in ("ada", "elo", "iru", "ona", "ute")]
    prose = lambda n: " ".join(chance.choice(words) for _ in range(n))
    items = [prose(n) for n in (12, 30, 59)]
    changed = items[1].split()
    changed[3] = changed[11] = changed[19] = "other"
    rows = [(i, prose(200)) for i in range(40)]
    rows += [(100 + i, f"{prose(i * 7)} {item.upper()} {prose(90)}") for i, item in enumerate(items)]
    rows += [(200, f"{prose(50)} {' '.join(changed)}"), (300, None), (301, ""), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS item_id")
    benchmark = spark.createDataFrame(list(enumerate([*items, "too short", None])), "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in benchmark_leaks(docs, benchmark).collect()} == {(100, 0), (101, 1), (102, 2), (200, 1)}
    assert without_benchmark_leaks(docs, benchmark).count() == len(rows) - 4
    assert benchmark_leaks(docs.limit(0), benchmark).count() == 0
    assert benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def test_word_vectors_use_every_passage(spark):
    # Made-up word numbers. The product over all documents equals that of one matrix with a row for each passage.
    chance = np.random.default_rng(4)
    texts = [chance.integers(0, 300, n).astype("<u4") for n in chance.integers(0, 400, 500)]
    reduced = spark.createDataFrame([(t.tobytes(),) for t in texts], "words binary").repartition(3)
    idf = chance.random(decontamination.BUCKETS).astype(np.float32) + 1
    passages = [t[i : i + 32] for t in texts for i in range(0, len(t), 32)]
    matrix = np.array([np.bincount(p[p > 0], minlength=300) for p in passages]) * idf[:300]
    matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)
    right = chance.standard_normal((decontamination.BUCKETS, 5)).astype(np.float32)
    product = decontamination._corpus_product(reduced, idf, right)
    assert np.allclose(product[:300], matrix.T @ (matrix @ right[:300]), rtol=1e-3, atol=1e-2)
    assert not product[300:].any()


def test_partial_copies_of_benchmark_items(spark):
    chance = random.Random(3)
    prose = lambda n: " ".join("".join(chance.choices("abcdefgh", k=4)) for _ in range(n))
    item, asked = prose(59).split(), prose(40).split()
    rows = [(i, prose(200)) for i in range(20)]
    rows += [(100, f"{prose(60)} {' '.join(item[:45])} {prose(60)}"), (101, f"{prose(60)} {' '.join(asked[:30])} {prose(60)}")]
    rows += [(102, f"{prose(60)} {' '.join(asked[:30])} {prose(200)} {' '.join(asked[-24:])} {prose(60)}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = [(0, " ".join(item), None), (1, " ".join(asked), " ".join(asked[-3:]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string, answer string")
    found = {(r["doc_id"], r["item_id"], r["answered"]) for r in benchmark_leaks(docs, benchmark).collect()}
    assert found == {(100, 0, None), (102, 1, True)}


def test_words_in_names():
    splitter = WordSplitter({"free": 50, "casino": 20, "bonus": 30, "on": 90, "us": 80})
    assert splitter.split("freecasinobonus") == ["free", "casino", "bonus"]
    assert splitter.split("zzqx") == ["zzqx"]


def test_url_verdicts(spark):
    urls = {
        "http://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/de/1": ("example.net", "/de/1", "net/", "block"),
        "http://x.example.com/de/": ("x.example.com", "/de/", "example.com/de/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://a.org/fr/#y": ("a.org", "/fr/", "org/fr/", "allow"),
        "http://b.net": ("b.net", "", None, "allow"),
        "http://freecasino.com/q": ("freecasino.com", "/q", None, "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    more = [f"http://{h}.com/q" for h in ("casinowin", "mycasino", "garden", "books", "music", "news", "food")]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate([*urls, *more])], "page_id long, url string").selectExpr("*", "1 AS host")
    words = spark.createDataFrame([("casino", 9), ("free", 9), ("win", 9), ("my", 9)], "word string, n long")
    bad = F.when(F.col("host") != "", F.col("host").contains("casino"))
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, words, bad, URL_RULES).collect()}
    assert [got[i] for i in range(len(urls))] == list(urls.values())
    assert judge_urls(pages.limit(0), words.limit(0), bad, URL_RULES).count() == 0


def test_rare_words_split_names_and_count(spark):
    rows = [(i, f"http://{h}.com/") for i, h in enumerate(["freecasino", "casinofree", "garden", "books"])]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    common = spark.range(60_000).select(F.translate(F.col("id").cast("string"), "0123456789", "qxzjvkwyhg").alias("word"), F.lit(5).cast("long").alias("n"))
    words = common.unionByName(spark.createDataFrame([("free", 2), ("casino", 1)], "word string, n long"))
    got = {r["page_id"]: r for r in judge_urls(pages, words, F.col("host").contains("casino"), URL_RULES).collect()}
    assert got[0]["words"] == ["h:free", "h:casino", "h:com"]
    assert [got[i]["verdict"] for i in range(4)] == ["block", "block", "allow", "allow"]


def test_words_of_whole_pages_split_names(spark, tmp_path):
    html = "<title>Home</title><script>var freecasino = 1</script>" + "<p>A free game in a <b>casino</b>&nbsp;is free.</p>" * 50
    pages = spark.createDataFrame([(1, "http://freecasino.com/", html), (2, "http://garden.com/", None)], "page_id long, url string, html string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    words = {r["page_id"]: r["words"] for r in url_verdicts(spark, str(tmp_path)).collect()}
    assert words == {1: ["h:free", "h:casino", "h:com"], 2: ["h:garden", "h:com"]}


def _share(df, condition, of):
    return df.where(of).agg(F.avg(F.expr(condition).cast("int"))).first()[0]


def test_held_out_toxicity(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").cache()
    assert _share(judged, "predicted = 1", "toxic = 1") > 0.85
    assert _share(judged, "predicted = 0", "toxic = 0") > 0.98


def test_clean_documents_are_kept(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").withColumnRenamed("quality", "good")
    judged = document_quality(spark, folder).join(labels, "doc_id").cache()
    assert _share(judged, "keep", "good = 1") > 0.99
    assert _share(judged, "NOT keep", "good = 0") > 0.95


def test_models_without_rows_or_labels(spark):
    docs = spark.createDataFrame([(1, None, None, None), (2, "", "s", "t")], "doc_id long, text string, site string, section string")
    labels = spark.createDataFrame([], "doc_id long, good int, toxic int")
    assert [r["keep"] for r in quality_scores(docs, labels).collect()] == [True, True]
    assert [r["score"] for r in toxicity_scores(docs, labels).collect()] == [0.0, 0.0]
    assert quality_scores(docs.limit(0), labels).count() == 0


def test_quote_levels():
    assert quote_levels("> > a\n>> b\n> c\n\nown\nwords\n\nmore") == [(2, "a\nb"), (1, "c"), (0, "own\nwords"), (0, "more")]
    assert quote_levels(None) == []


def test_threads(spark):
    rows = [
        ("a", 1, "How are you?"),
        ("b", 2, "> how are you\n\nFine, thanks."),
        ("c", 3, ">> How are you?\n\n> Fine, thanks.\n\nGood."),
        ("d", 4, "How are you?"),
        ("e", 5, "> How are you?\n\nTired."),
        ("f", 6, "> never said\n\nWhat?"),
        ("g", 7, None),
    ]
    messages = spark.createDataFrame(rows, "message_id string, sent int, text string").selectExpr("*", "1 AS place")
    got = [tuple(r) for r in linked_conversations(messages).orderBy("place").drop("place").collect()]
    assert got == [
        ("a", "a", None, 0, "How are you?"),
        ("a", "b", "a", 1, "Fine, thanks."),
        ("a", "c", "b", 2, "Good."),
        ("d", "d", None, 0, "How are you?"),
        ("d", "e", "d", 1, "Tired."),
        ("f", "f", None, 0, "What?"),
        ("g", "g", None, 0, ""),
    ]
    assert linked_conversations(messages.limit(0)).count() == 0


def test_partial_quotes_find_their_message(spark):
    """One line of a paragraph, one sentence of a line, and an answer between the quoted lines."""
    rows = [
        ("a", 1, "The train leaves at nine\nWe meet at the north gate\nBring warm shoes. And some tea."),
        ("b", 2, "We meet at the south gate. Yes."),
        ("c", 3, "> We meet at the north gate\n\nWhich one is that?"),
        ("d", 4, "> And some tea.\n\nGreen or black?"),
        ("e", 5, "> The train leaves at nine\nToo early.\n> We meet at the north gate\nFine."),
        ("f", 6, "> Yes.\n> The train leaves at nine\n\nOnly one word of this is by the second writer."),
        ("g", 7, "> :-)\n\nNobody smiled before."),
        ("h", 8, "..."),
    ]
    messages = spark.createDataFrame(rows, "message_id string, sent int, text string")
    got = {r["message_id"]: (r["parent_id"], r["text"]) for r in linked_conversations(messages).collect()}
    assert {m: parent for m, (parent, _) in got.items()} == dict(a=None, b=None, c="a", d="a", e="a", f="a", g=None, h=None)
    assert got["e"][1] == "Too early.\n\nFine."
