"""How two tokenizers cut the same texts: aligned groups of tokens, and which tokens usually end together.

Documents are shuffled by their whole text, so each distinct text is encoded and aligned once and counts as
often as it occurs; the results are joined to the documents that have it. Texts are worked on in blocks. A block
lists its distinct pairs of tokens once, and only these lists are exchanged to count the pairs over all texts.

Both tokenizers must cover a text without loss: a byte-level BPE given by its ranks, and a sentencepiece model.
"""

from __future__ import annotations

import base64
import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlayer.llm.tables import stored

#: How byte-level BPE divides a text before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A block is closed when its texts have this many links.
BLOCK_LINKS = 2_000_000
_ALIGNED = (
    "text_key string, block string, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "used array<int>, times array<int>, pairs array<long>, occurrences array<long>"
)


class Alignment:
    """Encodes a text with both tokenizers and finds where their tokens end together."""

    def __init__(self, ranks_file: str, model_file: str) -> None:
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.first = tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.first_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.first_bytes[rank] = token
        self.second_bytes = [self._piece(i) for i in range(self.second.vocab_size())]
        self.first_lengths = np.array([len(t) for t in self.first_bytes])
        self.second_lengths = np.array([len(t) for t in self.second_bytes])
        names = [str(i).encode() for i in range(max(len(self.first_bytes), len(self.second_bytes)))]
        self.written = [n + sign for sign in (b",", b"|", b";") for n in names]

    def _piece(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()

    def align(self, text: str) -> tuple[int, int, np.ndarray, str] | None:
        """Numbers of tokens, linked pairs (first id * 2**32 + second id) and the checksum of the groups; None for
        an empty text or one that a tokenizer changes. Both read the text with a space before it."""
        spaced = f" {text}"
        a, b = self.first.encode_ordinary(spaced), self.second.encode(text, num_threads=1)
        raw = spaced.encode()
        if not text or b"".join(map(self.first_bytes.__getitem__, a)) != raw or b"".join(map(self.second_bytes.__getitem__, b)) != raw:
            return None
        a, b = np.array(a), np.array(b)
        a_ends, b_ends = np.cumsum(self.first_lengths[a]), np.cumsum(self.second_lengths[b])
        _, a_last, b_last = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)
        # Groups are written one after the other: a group's first ids, a bar, its second ids, a semicolon.
        a_group, b_group = np.searchsorted(a_last, np.arange(len(a))), np.searchsorted(b_last, np.arange(len(b)))
        codes = np.empty(len(a) + len(b), dtype=np.int64)
        n = len(self.written) // 3
        a_signs, b_signs = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
        a_signs[a_last], b_signs[b_last] = n, 2 * n
        codes[np.arange(len(a)) + np.r_[0, b_last + 1][a_group]] = a + a_signs
        codes[np.arange(len(b)) + (a_last + 1)[b_group]] = b + b_signs
        groups = b"".join(map(self.written.__getitem__, codes.tolist()))[:-1]
        return len(a), len(b), (a[a_last].astype(np.int64) << 32) + b[b_last], hashlib.sha256(groups).hexdigest()


@functools.cache
def _alignment(ranks_file: str, model_file: str) -> Alignment:
    return Alignment(ranks_file, model_file)


def _block(name: str, rows: list[tuple]) -> pd.DataFrame:
    """One row for each text; the first also has the block's distinct pairs and how often they occur."""
    found = [np.unique(aligned[2], return_counts=True) for _, _, aligned in rows]
    pairs, place = np.unique(np.concatenate([p for p, _ in found]), return_inverse=True)
    weights = np.concatenate([times * copies for (_, copies, _), (_, times) in zip(rows, found)])
    occurrences = np.zeros(len(pairs), dtype=np.int64)
    np.add.at(occurrences, place, weights)
    used = np.split(place.astype(np.int32), np.cumsum([len(p) for p, _ in found])[:-1])
    table = [
        (key, name, n_a, n_b, len(links), len(links), checksum, u, times.astype(np.int32), None, None)
        for (key, _, (n_a, n_b, links, checksum)), u, (_, times) in zip(rows, used, found)
    ]
    table[0] = (*table[0][:-2], pairs, occurrences)
    return pd.DataFrame(table, columns=[c.split()[0] for c in _ALIGNED.split(", ")])


def token_alignment(docs: DataFrame, ranks_file: str, model_file: str) -> DataFrame:
    """Alignment measures for every row of ``docs`` (columns ``doc_id``, ``text``).

    ``n_a`` and ``n_b`` count the tokens, ``n_groups`` the shortest runs that cover the same bytes, ``n_links`` the pairs
    of tokens that end together. A pair counts over all documents: ``count_sum`` adds these counts over the document's
    links, and ``n_best`` says for how many links no other first token ends more often with the second. Null and empty
    texts, and those that a tokenizer doesn't give back unchanged, have zeros and an empty ``groups_sha256``."""
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    distinct = texts.where("text != ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies"))

    def aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        alignment = _alignment(ranks_file, model_file)
        part, number, rows, links = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            for key, text, copies in zip(batch["text_key"], batch["text"], batch["copies"]):
                found = alignment.align(text)
                if found is None:
                    continue
                rows.append((key, copies, found))
                links += len(found[2])
                if links >= BLOCK_LINKS:
                    yield _block(f"{part}-{number}", rows)
                    number, rows, links = number + 1, [], 0
        if rows:
            yield _block(f"{part}-{number}", rows)

    keyed = distinct.select(F.sha2("text", 256).alias("text_key"), "text", "copies")
    blocks = stored(keyed.mapInPandas(aligned, _ALIGNED), "aligned-texts")

    lists = blocks.where("pairs IS NOT NULL").select("block", F.inline(F.arrays_zip("pairs", "occurrences")))
    counts = lists.groupBy("pairs").agg(F.sum("occurrences").alias("count"))
    same_second = Window.partitionBy(F.col("pairs").bitwiseAND(F.lit(0xFFFFFFFF)))
    counts = stored(counts.withColumn("best", F.col("count") == F.max("count").over(same_second)), "pair-counts")
    known = lists.select(F.col("block").alias("of_block"), "pairs").join(counts, "pairs")

    def measured(rows: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
        pairs = pairs.sort_values("pairs")
        count, best = pairs["count"].to_numpy(), pairs["best"].to_numpy().astype(np.int64)
        sums = [(int(times @ best[used]), int(times @ count[used])) for used, times in zip(rows["used"], rows["times"].map(np.int64))]
        return pd.DataFrame({"text_key": rows["text_key"], "n_best": [s[0] for s in sums], "count_sum": [s[1] for s in sums]})

    used = blocks.select("block", "text_key", "used", "times").groupBy("block")
    sums = used.cogroup(known.groupBy("of_block")).applyInPandas(measured, "text_key string, n_best long, count_sum long")
    numbers = ("n_a", "n_b", "n_groups", "n_links")
    measures = blocks.select("text_key", *numbers, "groups_sha256").join(sums, "text_key")
    joined = texts.select(F.col("doc_id").cast("long"), F.sha2("text", 256).alias("text_key")).join(measures, "text_key", "left")
    return joined.select(
        "doc_id",
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in (*numbers, "n_best", "count_sum")],
        F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"),
    )
