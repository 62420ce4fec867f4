"""URL filtering by rules and by the words in a URL.

Host names run words together (``freecasinobonus``). A unigram model of words splits each name into its
most likely words (Viterbi), and a multinomial naive Bayes model scores the words of host and path. Rules
of the caller come first: the longest rule that fits a URL decides it.

Both models are counted over all rows by grouped aggregation, and looked up by joins. No word is left out
for being rare, and no model has to fit in one place.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from math import inf, log

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlayer.llm.tables import stored

LONGEST_WORD = 24
_PIECES = re.compile(r"[^\W\d_]+|\d+")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def parts_of(docs: DataFrame, url: str = "url") -> DataFrame:
    """``docs`` with the columns ``host`` and ``path`` of its URL column.

    The host (A-Z lower-cased) runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the end, the
    path from there to the next ``?``, ``#`` or the end. Both are empty for a null URL or one without
    ``://``."""
    start = F.coalesce(F.instr(F.col(url), "://"), F.lit(0))
    rest = F.when(start > 0, F.col(url).substr(start + 3, F.length(url))).otherwise("")
    return docs.withColumns(
        {
            "host": F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER),
            "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1),
        }
    )


def longest_rule(rules: Mapping[str, str]) -> Column:
    """The longest of ``rules`` that fits ``host`` and ``path``, as a struct of ``length``, ``rule`` and
    ``verdict``, or null.

    A rule such as ``example.net/en/`` fits its host and all subdomains, where the path starts with the
    rule's. The list of rules is part of the query plan and meant to be short."""
    fitting = []
    for rule, verdict in rules.items():
        host, slash, path = rule.partition("/")
        on_host = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        known = F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fitting.append(F.when(on_host & F.col("path").startswith(slash + path), known))
    return F.array_max(F.array(*fitting))


class WordSplitter:
    """Splits a name into its most likely words under a unigram model.

    An unknown piece of n characters is as likely as 10 / (total * 10**n), so known words win over long
    unknown pieces, and a name without known words stays whole. ``total`` is the count of all words, if
    ``counts`` has only some of them."""

    def __init__(self, counts: Mapping[str, int], total: int | None = None) -> None:
        self.total = log(max(1, sum(counts.values()) if total is None else total))
        self.words = {w: log(n) - self.total for w, n in counts.items() if n > 0}

    def split(self, name: str) -> list[str]:
        best, cut = [0.0], [0]
        for end in range(1, len(name) + 1):
            score, start = -inf, 0
            for at in range(max(0, end - LONGEST_WORD), end):
                known = self.words.get(name[at:end])
                piece = log(10) - self.total - (end - at) * log(10) if known is None else known
                if best[at] + piece > score:
                    score, start = best[at] + piece, at
            best.append(score)
            cut.append(start)
        words, end = [], len(name)
        while end:
            words.append(name[cut[end] : end])
            end = cut[end]
        return words[::-1]


def visible_text(html: Column) -> Column:
    """The text of a page without scripts, styles, comments, tags and character references."""
    hidden = r"(?is)<(script|style)\b.*?(</\1\s*>|$)|<!--.*?(-->|$)|<[^>]*>|&#?\w+;"
    return F.regexp_replace(html, hidden, " ")


def word_counts(texts: DataFrame, column: str) -> DataFrame:
    """``word, n`` for the words of a text column: runs of letters, lower-cased."""
    words = F.explode(F.split(F.lower(F.col(column)), r"[^\p{L}]+")).alias("word")
    return texts.select(words).where((F.col("word") != "") & (F.length("word") <= LONGEST_WORD)).groupBy("word").agg(F.count("*").alias("n"))


def _names(host: str, path: str) -> Column:
    """The runs of letters or digits of host (``h``) and path (``p``), in order; a run of digits is ``0``."""

    def found(mark: str, text: str) -> list[dict]:
        return [{"mark": mark, "name": "0" if piece.isdigit() else piece} for piece in _PIECES.findall(text.lower())]

    @F.pandas_udf("array<struct<mark: string, name: string>>")
    def names(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([found("h", h) + found("p", p) for h, p in zip(hosts, paths)])

    return names(host, path)


def _split_names(names: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``name, parts``: the words of each distinct ``name``. Only the words that stand in a name are looked up for it."""
    vocabulary = stored(vocabulary.select("word", "n"), "vocabulary")
    total = vocabulary.agg(F.sum("n")).first()[0] or 0

    @F.pandas_udf("array<string>")
    def pieces(texts: pd.Series) -> pd.Series:
        return pd.Series([list({t[i:j] for i in range(len(t)) for j in range(i + 1, min(len(t), i + LONGEST_WORD) + 1)}) for t in texts])

    @F.pandas_udf("array<string>")
    def split(texts: pd.Series, words: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series([WordSplitter(dict(zip(w, n)), total).split(t) for t, w, n in zip(texts, words, counts)])

    found = names.select("name", F.explode(pieces("name")).alias("word")).join(vocabulary, "word", "left")
    known = found.groupBy("name").agg(F.collect_list(F.when(F.col("n") > 0, F.struct("word", "n"))).alias("known"))
    return known.select("name", split("name", F.col("known.word"), F.col("known.n")).alias("parts"))


def _with_words(parts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``parts`` with ``words``: those of host and path in order, marked ``h:`` and ``p:``. ``parts`` has ``row``."""
    names = parts.select("row", F.posexplode(_names("host", "path")).alias("place", "piece")).select("row", "place", "piece.*")
    names = stored(names, "url-names")
    split = stored(_split_names(names.select("name").distinct(), vocabulary), "split-names")
    marked = F.transform("parts", lambda w: F.concat("mark", F.lit(":"), w))
    in_order = F.array_sort(F.collect_list(F.struct("place", marked.alias("words"))))
    words = names.join(split, "name").groupBy("row").agg(F.flatten(in_order["words"]).alias("words"))
    return parts.join(words, "row", "left").withColumn("words", F.coalesce("words", F.array().cast("array<string>")))


def judge_urls(pages: DataFrame, vocabulary: DataFrame, examples: Column, rules: Mapping[str, str]) -> DataFrame:
    """``page_id, host, path, rule, verdict, words, score`` for every row of ``pages`` (``page_id``, ``url``).

    ``verdict`` is ``allow`` or ``block``: that of the longest fitting rule, named in ``rule``, or else
    the naive Bayes model's, which blocks at a ``score`` (log odds) above 0. ``vocabulary`` (``word``,
    ``n``) trains the word splitter. ``examples`` is a boolean column over ``host`` and ``path`` that is
    true for URLs known to be unwanted, false for others and null where unknown; the rows where it is
    known train the naive Bayes model. Null URLs and URLs without a host have no words and get the more
    frequent verdict of the examples, or ``allow`` without examples. Repeated rows each get their verdict."""
    parts = parts_of(pages.select("page_id", "url")).select(
        F.monotonically_increasing_id().alias("row"), "page_id", "host", "path", longest_rule(rules).alias("by_rule"), examples.alias("bad")
    )
    judged = stored(_with_words(stored(parts, "url-parts"), vocabulary), "url-words")

    known = judged.where(F.col("bad").isNotNull())
    bad = F.count_if("bad")
    pages_seen = known.agg(bad.alias("bad"), F.count("*").alias("n")).first()
    by_word = stored(known.select("bad", F.explode("words").alias("word")).groupBy("word").agg(bad.alias("bad"), F.count("*").alias("n")), "url-word-counts")
    seen = by_word.agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"), F.count("*").alias("words")).first()
    total_bad, total, words = (seen[c] or 0 for c in ("bad", "n", "words"))
    base = log((total - total_bad + words or 1) / (total_bad + words or 1))
    prior = log((pages_seen["bad"] + 1) / (pages_seen["n"] - pages_seen["bad"] + 1))
    weights = by_word.select("word", (F.log((F.col("bad") + 1) / (F.col("n") - F.col("bad") + 1)) + base).alias("weight"))
    sums = judged.select("row", F.explode("words").alias("word")).join(weights, "word").groupBy("row").agg(F.sum("weight").alias("weight"))
    scored = judged.join(sums, "row", "left").withColumn("score", F.lit(prior) + F.coalesce("weight", F.lit(0.0)))
    by_model = F.when(F.col("score") > 0, "block").otherwise("allow")
    return scored.select(
        "page_id", "host", "path", F.col("by_rule.rule").alias("rule"), F.coalesce("by_rule.verdict", by_model).alias("verdict"), "words", "score"
    )
