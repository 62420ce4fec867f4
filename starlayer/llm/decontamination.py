"""Benchmark passages in training documents, paraphrases included, found by latent semantic retrieval.

1. Documents are reduced to the words that occur in the benchmark, by number; all other words become 0.
   What follows reads only this table. No other word can add to a similarity or to a common subsequence.
2. Passage frequencies over the whole corpus give TF-IDF weights. A randomised singular value
   decomposition of TF-IDF passages gives each word a vector of ``RANK`` components: the items of the
   benchmark and all passages of the corpus are multiplied by random vectors piece by piece across the
   cluster, and only matrices of fixed size come back.
3. Every window of every document is compared with every benchmark item by cosine in the latent space.
4. Windows that come near an item are verified by the longest common subsequence of words. A document that
   has nearly all words of an item in order leaks it. One that has only part of them is a paraphrase if it
   also gives the answer, or if the item has none.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.llm.tables import stored

BUCKETS = 8192
RANK = 128
OVERSAMPLED = 16
#: Weight of all passages of the corpus together, against the items: the latent space is there to
#: tell the items apart.
CORPUS_WEIGHT = 0.15
STEP_WORDS = 16
#: Passages, or items, that are multiplied at once.
_ROWS_AT_ONCE = 64
#: Parts in which the products of all tasks are added up.
_PARTS = 32
LEAST_COSINE = 0.65
VERBATIM_SHARE = 0.8
PARAPHRASE_SHARE = 0.5
#: For items without an answer. Documents that copy nothing were seen to stay below it.
UNANSWERED_SHARE = 0.5
LEAST_ITEM_WORDS = 5
MOST_BENCHMARK_BYTES = 64 << 20
_WORD = re.compile(r"[^\W_]+")
_NUMBERS = "<u4"


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


class Item:
    """A benchmark passage as word numbers, with a bit mask of places for each word."""

    def __init__(self, item_id: int, numbers: list[int], answer: list[int]) -> None:
        self.item_id, self.numbers, self.answer = item_id, numbers, answer
        self.places: dict[int, int] = {}
        for place, word in enumerate(numbers):
            self.places[word] = self.places.get(word, 0) | 1 << place

    def common(self, words: list[int]) -> float:
        """Share of the item's words in its longest common subsequence with ``words``."""
        # Bit-parallel: a zero bit of row marks a place where the subsequence grows.
        full = row = (1 << len(self.numbers)) - 1
        for places in filter(None, map(self.places.get, words)):
            met = row & places
            row = (row + met | row - met) & full
        return 1 - row.bit_count() / len(self.numbers)

    def answered(self, words: list[int]) -> bool:
        n = len(self.answer)
        return n > 0 and any(words[i : i + n] == self.answer for i in range(len(words) - n + 1))


class Benchmark:
    """The items and their vocabulary. It goes to every executor, so its size is checked."""

    def __init__(self, items: DataFrame) -> None:
        answer = F.col("answer") if "answer" in items.columns else F.lit(None).cast("string")
        rows = items.select("item_id", "text", answer.alias("answer")).where(F.col("text").isNotNull())
        size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        if size > MOST_BENCHMARK_BYTES:
            raise ValueError(f"the benchmark has {size} bytes of text; pass it in parts of at most {MOST_BENCHMARK_BYTES}")
        self.vocabulary: dict[str, int] = {}
        self.items = []
        for row in rows.collect():
            numbers = self._numbered(row["text"])
            if len(numbers) >= LEAST_ITEM_WORDS:
                self.items.append(Item(row["item_id"], numbers, self._numbered(row["answer"])))

    def _numbered(self, text: str | None) -> list[int]:
        return [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]


def _reduced(docs: DataFrame, vocabulary: dict[str, int]) -> DataFrame:
    """``doc_id, words``: the numbers of each document's words, 0 for words outside the vocabulary."""

    @F.pandas_udf("binary")
    def numbers(texts: pd.Series) -> pd.Series:
        number = vocabulary.get
        return pd.Series([np.array([number(w, 0) for w in words_of(t)], dtype=_NUMBERS).tobytes() for t in texts])

    return docs.select("doc_id", numbers(F.col("text").cast("string")).alias("words"))


def _passages(words: bytes) -> np.ndarray:
    """``passage * BUCKETS + bucket`` for each known word; passages are two steps long."""
    numbers = np.frombuffer(words, _NUMBERS).astype(np.int64)
    places = np.flatnonzero(numbers)
    return places // (2 * STEP_WORDS) * BUCKETS + numbers[places] % BUCKETS


def _passage_frequencies(reduced: DataFrame) -> tuple[np.ndarray, int]:
    """Passages that have a word of each bucket, and all passages, over the whole corpus."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, passages = np.zeros(BUCKETS, dtype=np.int64), 0
        for batch in batches:
            for words in batch["words"]:
                passages += -(-len(words) // (2 * STEP_WORDS * np.dtype(_NUMBERS).itemsize))
                np.add.at(seen, np.unique(_passages(words)) % BUCKETS, 1)
        yield pd.DataFrame({"bucket": np.arange(-1, BUCKETS), "n": np.r_[passages, seen]})

    counts = np.zeros(BUCKETS + 1, dtype=np.int64)
    for bucket, n in reduced.select("words").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket + 1] = n
    return counts[1:], int(counts[0])


def _add_gram_product(out: np.ndarray, words: np.ndarray, idf: np.ndarray, right: np.ndarray) -> None:
    """Add ``A' A right`` to ``out`` for the matrix ``A`` of TF-IDF passages of length 1, given as in ``_passages``."""
    if len(words):
        cells, tf = np.unique(words, return_counts=True)
        buckets, column = np.unique(cells % BUCKETS, return_inverse=True)
        rows, row = np.unique(cells // BUCKETS, return_inverse=True)
        matrix = np.zeros((len(rows), len(buckets)), dtype=right.dtype)
        matrix[row, column] = tf * idf[buckets[column]]
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        out[buckets] += matrix.T @ (matrix @ right[buckets])


def _corpus_product(reduced: DataFrame, idf: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``A' A right`` for all passages of the corpus."""
    passage = 2 * STEP_WORDS * np.dtype(_NUMBERS).itemsize

    def multiplied(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(right.shape)
        for batch in batches:
            # Zeros fill each document's last passage, so the next document begins a new one.
            texts = b"".join([words + bytes(-len(words) % passage) for words in batch["words"]])
            for start in range(0, len(texts), _ROWS_AT_ONCE * passage):
                _add_gram_product(total, _passages(texts[start : start + _ROWS_AT_ONCE * passage]), idf, right)
        parts = np.split(total.astype(right.dtype), _PARTS)
        yield pd.DataFrame({"part": range(_PARTS), "product": [p.tobytes() for p in parts]})

    def added(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(p, right.dtype).astype(np.float64) for p in rows["product"])
        return pd.DataFrame({"part": rows["part"].iloc[:1], "product": [total.tobytes()]})

    schema = "part int, product binary"
    parts = reduced.select("words").mapInPandas(multiplied, schema).groupBy("part").applyInPandas(added, schema).collect()
    total = b"".join(bytes(p["product"]) for p in sorted(parts, key=lambda p: p["part"]))
    return np.frombuffer(total).reshape(right.shape) if parts else np.zeros(right.shape)


def _word_vectors(reduced: DataFrame, items: list[Item], idf: np.ndarray, passages: int) -> np.ndarray:
    """The latent vector of each bucket, TF-IDF weight included, by randomised SVD."""
    random = np.random.default_rng(0).standard_normal((BUCKETS, RANK + OVERSAMPLED)).astype(np.float32)
    product = CORPUS_WEIGHT * len(items) / max(1, passages) * _corpus_product(reduced, idf, random)
    for start in range(0, len(items), _ROWS_AT_ONCE):
        some = enumerate(items[start : start + _ROWS_AT_ONCE])
        _add_gram_product(product, np.array([row * BUCKETS + n % BUCKETS for row, item in some for n in item.numbers]), idf, random)
    # The Nystrom approximation gives the singular values from the same product, so the corpus is read once.
    basis, rest = np.linalg.qr(product)
    core = random.T @ product
    values, turned = np.linalg.eigh(rest @ np.linalg.pinv((core + core.T) / 2, rcond=1e-5, hermitian=True) @ rest.T)
    return (basis @ turned[:, np.argsort(values)[::-1][:RANK]] * idf[:, None]).astype(np.float32)


def _normed(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _near(numbers: np.ndarray, vectors: np.ndarray, items: np.ndarray) -> np.ndarray:
    """``window, item`` of all windows (two steps long, one step apart) that are near an item."""
    latent = vectors[numbers % BUCKETS]
    latent[numbers == 0] = 0
    steps = np.add.reduceat(latent, np.arange(0, len(numbers), STEP_WORDS), axis=0)
    windows = steps if len(steps) == 1 else steps[:-1] + steps[1:]
    return np.argwhere(_normed(windows) @ items.T >= LEAST_COSINE)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, common, answered``: which documents hold which benchmark items.

    ``docs`` has ``doc_id`` and ``text``. ``benchmark`` has ``item_id``, ``text`` and, if known, ``answer``;
    without one the words in order decide alone. ``common`` is the share of the item's words that the document
    has in order, ``answered`` whether the answer stands there, null for items without one. Items of
    fewer than ``LEAST_ITEM_WORDS`` words take no part, as any text may have them. Null and empty texts
    leak nothing. Repeated rows each have their leaks."""
    known = Benchmark(benchmark)
    reduced = stored(_reduced(docs, known.vocabulary), "benchmark-words")
    seen, passages = _passage_frequencies(reduced)
    idf = np.log((2 + passages) / (1 + seen)).astype(np.float32)
    vectors = _word_vectors(reduced, known.items, idf, passages)
    items = known.items
    latent_items = _normed(np.array([vectors[np.array(i.numbers) % BUCKETS].sum(axis=0) for i in items], dtype=np.float32).reshape(-1, RANK))

    @F.pandas_udf("array<struct<item_id: long, common: double, answered: boolean>>")
    def leaks(documents: pd.Series) -> pd.Series:
        def of(words: bytes) -> list[dict]:
            numbers = np.frombuffer(words, _NUMBERS)
            # The best window with the answer and the best one without it, for each item.
            best: dict[tuple[int, bool], float] = {}
            for window, i in _near(numbers, vectors, latent_items) if len(numbers) and items else ():
                item, start = items[i], window * STEP_WORDS
                if best.get((i, bool(item.answer)), 0) >= VERBATIM_SHARE:
                    continue
                # The item may begin before the window, or end after it.
                span = numbers[max(0, start - len(item.numbers)) : start + 2 * STEP_WORDS + len(item.numbers)].tolist()
                common = item.common(span)
                if common >= PARAPHRASE_SHARE:
                    key = i, item.answered(span)
                    best[key] = max(common, best.get(key, 0))
            found = []
            for i in dict.fromkeys(i for i, _ in best):
                item, answered, common = items[i], (i, True) in best, max(best.get((i, a), 0) for a in (True, False))
                if answered or common >= (VERBATIM_SHARE if item.answer else UNANSWERED_SHARE):
                    found.append({"item_id": item.item_id, "common": common, "answered": answered if item.answer else None})
            return found

        return pd.Series([of(words) for words in documents])

    return reduced.select("doc_id", F.explode(leaks("words")).alias("leak")).select("doc_id", "leak.*")


def without_benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item. Rows without an id stay."""
    return docs.join(benchmark_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
