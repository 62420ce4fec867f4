"""Token alignment against a plain reading of both tokenizers' output, on texts made up for the test."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from starlayer.llm import tokenizer_alignment
from starlayer.llm.tokenizer_alignment import token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, MODEL = f"{FOLDER}/byte_bpe_50k.tiktoken", f"{FOLDER}/piece_bpe_32k.model"
TEXTS = [
    "The quick brown fox isn't here; it's 12,345 km away.",
    "  two  spaces\n\nand\ttabs ",
    "ação, größer, 東京の天気 🙂",
    "<|endoftext|> and <s> </s> <unk> are words here",
    "The quick brown fox isn't here; it's 12,345 km away.",
    "the the the other other",
    "a" * 500,
    " ",
    "ﬁne ligature ▁ bar",
    "",
    None,
]


def _tokens(text):
    """Ids and end offsets of both tokenizers, or None if one of them changes the text."""
    first = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    printable = {c: b for b, c in enumerate(_byte_characters())}
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    encoded = first.encode(" " + text, add_special_tokens=False)
    sides = [[(i, bytes(printable[c] for c in first.id_to_token(i))) for i in encoded.ids]]
    sides.append([(i, bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()) for i in model.encode(text)])
    if any(b"".join(b for _, b in side) != (" " + text).encode() for side in sides):
        return None
    return sides


def _byte_characters():
    """The character that byte-level BPE shows for each byte."""
    shown = set(range(33, 127)) | set(range(161, 173)) | set(range(174, 256))
    hidden = iter(range(256, 512))
    characters = [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]
    assert set(characters) == set(ByteLevel.alphabet())
    return characters


def _groups(sides):
    groups, places = [], []
    for side in sides:
        at, found = 0, []
        for i, token in side:
            at += len(token)
            found.append((i, at))
        places.append(found)
    common = sorted({e for _, e in places[0]} & {e for _, e in places[1]})
    for start, end in zip([0, *common], common):
        groups.append([[i for i, e in side if start < e <= end] for side in places])
    return groups


def test_measures_equal_a_plain_reading(spark, monkeypatch):
    monkeypatch.setattr(tokenizer_alignment, "BLOCK_LINKS", 20)
    documents = [(i, t and _tokens(t) and _groups(_tokens(t))) for i, t in enumerate(TEXTS)]
    links = {i: [(a[-1], b[-1]) for a, b in groups or []] for i, groups in documents}
    counts = Counter(pair for found in links.values() for pair in found)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    want = []
    for i, groups in documents:
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups or [])
        numbers = [sum(len(g[side]) for g in groups or []) for side in (0, 1)]
        sums = sum(counts[p] == best[p[1]] for p in links[i]), sum(counts[p] for p in links[i])
        want.append((i, *numbers, len(groups or []), len(links[i]), *sums, hashlib.sha256(text.encode()).hexdigest() if groups else ""))
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id int, text string, pairs string")
    assert sorted(map(tuple, token_alignment(rows, RANKS, MODEL).collect())) == want
    assert sum(bool(groups) for _, groups in documents) >= 6
    assert token_alignment(rows.limit(0), RANKS, MODEL).count() == 0
