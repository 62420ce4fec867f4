"""Near-duplicate lines and documents against brute-force versions. All texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from starlayer.llm.line_dedup import KEY_WORDS, key_words, similar_texts, without_repeated_lines
from starlayer.llm.simhash import fingerprint, near_duplicate_groups, without_near_duplicates

LONG = " ".join(f"word{i}" for i in range(120))


def _plain_fingerprint(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = text.encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_equals_definition():
    for text in [None, "", " \t\n", "One", "one TWO", "Été Ä b c d", LONG, "a b c " * 50, "x y z\x1fw v"]:
        assert fingerprint(text) == _plain_fingerprint(text)


def test_fingerprint_uses_sparks_hash(spark):
    assert spark.sql("SELECT hex(xxhash64('a b c'))").first()[0].lower() == f"{xxhash.xxh64_intdigest(b'a b c', 42):x}"


def _components(bits, max_bits):
    group = {i: i for i in bits}
    changed = True
    while changed:
        changed = False
        for i in bits:
            for j in bits:
                low = min(group[i], group[j])
                if (bits[i] ^ bits[j]).bit_count() <= max_bits and (group[i], group[j]) != (low, low):
                    group[i] = group[j] = low
                    changed = True
    return group


def test_groups_equal_brute_force(spark):
    chance = random.Random(5)
    words = LONG.split()
    rows = [(0, None), (1, ""), (2, "  "), (3, "short"), (4, "short")]
    for i in range(5, 90):
        some = list(words)
        for _ in range(chance.choice([0, 0, 1, 2, 40])):
            some[chance.randrange(len(some))] = f"new{chance.randrange(9)}"
        rows.append((i, " ".join(some)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumnRenamed("text", "text").selectExpr("*", "1 AS bits", "2 AS node")
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in near_duplicate_groups(docs).collect()}
    bits = {i: fingerprint(t) for i, t in rows}
    expected = _components(bits, 3)
    assert got == {i: (f"{bits[i]:016x}", expected[i]) for i in bits}
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(expected.values()))


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(empty).count() == 0
    assert without_repeated_lines(empty).count() == 0


def test_long_lists_are_linked_in_blocks(spark, monkeypatch):
    from starlayer.llm import simhash

    monkeypatch.setattr(simhash, "BLOCK", 4)
    chain = np.cumsum([0] + [1 << b for b in range(40)]).tolist()
    distinct = spark.createDataFrame(list(enumerate(chain)), "node long, bits long")
    links = {tuple(r) for r in simhash._near_links(distinct, 3).collect()}
    groups = simhash.connected_components(distinct, spark.createDataFrame(list(links), "src long, dst long"))
    assert {r["component"] for r in groups.collect()} == {0}
    assert all((chain[a] ^ chain[b]).bit_count() <= 3 for a, b in links)


def test_lines(spark):
    other = LONG.replace("word60", "word6o")
    rows = [
        (1, f"Same line\n\n{LONG}\nonly here"),
        (2, f"same  LINE!\n{other}\nnew"),
        (3, None),
        (4, ""),
        (5, "---\n---"),
        (6, "Same line"),
        (None, "no id\nsame line"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "7 AS n_lines", "'x' AS place")
    got = {r["doc_id"]: (r["text"], r["n_lines"], r["n_removed"], r["place"]) for r in without_repeated_lines(docs).collect()}
    # The row without an id comes first, so it keeps the line that all the others repeat.
    assert got[None] == ("no id\nsame line", 2, 0, "x")
    assert got[1] == (f"\n{LONG}\nonly here", 4, 1, "x")
    assert got[2][0] in ("new", f"{other}\nnew")
    assert got[3] == (None, 0, 0, "x")
    assert got[4] == ("", 1, 0, "x")
    assert got[5] == ("---\n---", 2, 0, "x")
    assert got[6] == ("", 1, 1, "x")


def test_lines_with_changed_words_leave_one(spark):
    rng = random.Random(4)
    rows, first = [], {}
    for i in range(0, 300, 2):
        words = ["".join(rng.choices("abcdefghij", k=rng.randrange(4, 10))) for _ in range(rng.randrange(8, 40))]
        changed = list(words)
        for place in rng.sample(range(len(words)), len(words) // 8):
            changed[place] = "".join(rng.sample(words[place], len(words[place])))
        first[i] = " ".join(words)
        rows += [(i, first[i]), (i + 1, " ".join(changed))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = {r["doc_id"]: r["text"] for r in without_repeated_lines(docs).collect()}
    similar = [i for i in first if 5 * edits(first[i], rows[i + 1][1]) <= max(len(first[i]), len(rows[i + 1][1]))]
    assert len(similar) > 100
    assert all(texts[i] == first[i] for i in first)
    assert [i for i in similar if texts[i + 1]] == []


def test_key_words_of_lines_of_any_length(spark):
    lines = [[f"w{i * i % 97}" for i in range(n)] for n in (1, 2, 62, 16384, 40000)] + [["x" * n for n in (70, 3, 64, 1, 3)]]
    rows = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "id int, words array<string>")
    for i, found in rows.select("id", key_words(F.col("words"))).collect():
        ranked = sorted({(64 - min(len(w), 63) << 56) + (xxhash.xxh64_intdigest(w, 42) >> 8) for w in lines[i]})
        assert found == ranked[:KEY_WORDS]


def test_many_variants_of_a_line_leave_one(spark):
    words = [f"word{i}" for i in range(400)]
    variants = [" ".join(["other" if i == place else w for i, w in enumerate(words)]) for place in range(0, 400, 8)]
    docs = spark.createDataFrame([(i, f"{v}\nown line {i}") for i, v in enumerate(variants)], "doc_id long, text string")
    texts = {r["doc_id"]: r["text"] for r in without_repeated_lines(docs).collect()}
    assert texts.pop(0) == f"{variants[0]}\nown line 0"
    assert texts == {i: f"own line {i}" for i in range(1, len(variants))}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_similar_texts_equal_counted_edits(spark):
    rng = random.Random(1)
    rows = [("", ""), ("a", ""), ("", "a"), ("aaaa", "aaaa"), ("aaaaa", "aaaaaa"), ("ééé x", "ééé y")]
    for _ in range(500):
        a = "".join(rng.choices("abé ", k=rng.randrange(40)))
        b = list(a)
        for _ in range(rng.randrange(10)):
            at = rng.randrange(len(b) + 1)
            b[at : at + rng.randrange(2)] = rng.choice(["", "a", "b"])
        rows.append((a, "".join(b)))
    found = spark.createDataFrame(rows, "a string, b string").select("a", "b", similar_texts(F.col("a"), F.col("b"))).collect()
    assert [r[2] for r in found] == [5 * edits(a, b) <= max(len(a), len(b)) for a, b, _ in found]
