"""Token ids of documents in Arrow stream files of equal-length sequences.

Documents are dealt by id range, so file after file holds them in ascending order. A file is an Arrow
stream whose record batches hold fixed-size lists: ``ids`` (``sequence_length`` token ids) and
``mask`` (1 for a token, 0 for the padding at the end of the file). Documents follow each other
without gaps and run on from one sequence into the next. All batches but the last hold
``BATCH_SEQUENCES`` sequences, so a memory-mapped file gives any sequence as a view, without copying.
Beside the files, ``index`` (Parquet) has the file, the position in it and the length of each document.

A task writes files under names of its own, and the index names those of the tasks that succeeded, so
a task that is run again leaves at most a file that nothing refers to.
"""

from __future__ import annotations

import re
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import pyarrow.ipc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

BATCH_SEQUENCES = 256
_REMEMBERED_WORDS = 1 << 20
#: Texts whose words are looked up together.
_TEXTS_AT_ONCE = 1000
_LETTERS_THEN_SIGNS = re.compile(r"([A-Za-zß-öø-ÿ]+)([!-/:-@\[-`{-~]+)")


class WordEncoder(dict):
    """Ids of single words, remembered as bytes: most words of a text have been seen before.

    For tokenizers that drop white space and separate letters from signs, as the ids of a text are then
    those of its words in turn."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self.tokenizer = tokenizer
        self.kind = "H" if tokenizer.get_vocab_size() <= 1 << 16 else "I"

    def __missing__(self, word: str) -> bytes:
        parts = _LETTERS_THEN_SIGNS.fullmatch(word)
        if parts:
            return self[parts[1]] + self[parts[2]]
        ids = array(self.kind, self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(self) >= _REMEMBERED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, texts: pd.Series) -> Iterator[bytes]:
        """The ids of each text; a null text has none. Every distinct word of some texts is looked up once."""
        for start in range(0, len(texts), _TEXTS_AT_ONCE):
            some = pa.array(texts.iloc[start : start + _TEXTS_AT_ONCE], pa.large_string()).fill_null("")
            words = pc.split_pattern(pc.replace_substring(some, "\n", " "), " ")
            distinct = words.flatten().dictionary_encode()
            ids = pa.array(map(self.__getitem__, distinct.dictionary.to_pylist()), pa.large_binary())
            joined = pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids.take(distinct.indices)), pa.scalar(b"", ids.type))
            yield from joined.to_pylist()


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of a tokenizer's JSON definition. Tasks that follow each other in one process share it
    and the words it remembers."""
    return WordEncoder(Tokenizer.from_str(definition))


class SequenceWriter:
    """Writes a run of ids to one file as sequences; ``position`` is the number of ids so far."""

    def __init__(self, folder: str, name: str, sequence_length: int, kind: str) -> None:
        files, base = pa.fs.FileSystem.from_uri(folder)
        files.create_dir(base, recursive=True)
        self.length, self.dtype = sequence_length, np.dtype(kind)
        fields = {"ids": pa.from_numpy_dtype(self.dtype), "mask": pa.uint8()}
        self.schema = pa.schema([(k, pa.list_(t, sequence_length)) for k, t in fields.items()])
        self.sink = files.open_output_stream(f"{base}/{name}")
        self.stream = pa.ipc.new_stream(self.sink, self.schema)
        self.waiting, self.position = bytearray(), 0
        self.batch_bytes = BATCH_SEQUENCES * sequence_length * self.dtype.itemsize

    def add(self, ids: bytes) -> int:
        """Append ids and return their number."""
        self.waiting += ids
        while len(self.waiting) >= self.batch_bytes:
            self._write(bytes(self.waiting[: self.batch_bytes]))
            del self.waiting[: self.batch_bytes]
        self.position += len(ids) // self.dtype.itemsize
        return len(ids) // self.dtype.itemsize

    def _write(self, content: bytes) -> None:
        ids = np.frombuffer(content, self.dtype)
        padding = -len(ids) % self.length
        columns = np.pad(ids, (0, padding)), np.pad(np.ones(len(ids), np.uint8), (0, padding))
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(c), self.length) for c in columns]
        self.stream.write_batch(pa.record_batch(lists, schema=self.schema))

    def close(self) -> None:
        if self.waiting:
            self._write(bytes(self.waiting))
        self.stream.close()
        self.sink.close()


class TokenFile:
    """Random access to the sequences of one file. A local file is memory-mapped and never copied."""

    def __init__(self, path: str) -> None:
        files, base = pa.fs.FileSystem.from_uri(path)
        local = isinstance(files, pa.fs.LocalFileSystem)
        source = pa.memory_map(base) if local else files.open_input_file(base)
        self.batches = list(pa.ipc.open_stream(source))

    def __len__(self) -> int:
        return sum(len(b) for b in self.batches)

    def sequence(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of sequence ``i``, as views."""
        batch = self.batches[i // BATCH_SEQUENCES]
        ids, mask = (batch.column(c)[i % BATCH_SEQUENCES].values for c in ("ids", "mask"))
        return ids.to_numpy(zero_copy_only=True), mask.to_numpy(zero_copy_only=True)

    def ids(self, first: int, n: int) -> np.ndarray:
        """``n`` ids from position ``first`` on, across sequences and batches."""
        parts, size = [], BATCH_SEQUENCES * self.batches[0].schema.field("ids").type.list_size
        while n > 0:
            whole = self.batches[first // size].column("ids").flatten().to_numpy(zero_copy_only=True)
            part = whole[first % size : first % size + n]
            parts.append(part)
            first, n = first + len(part), n - len(part)
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, sequence_length: int = 2048, end_id: int = 1
) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) into a new ``folder`` that all executors can write to.

    Returns the index: ``doc_id``, ``part``, ``file``, ``first``, ``n_tokens``. Each document ends with
    ``end_id``; null and empty texts consist of it alone. Documents without an id come first. Rows that
    repeat an id each have an entry. No documents: an empty index and no file. The tokenizer must drop
    white space and separate letters from signs."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    folder = folder.rstrip("/")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, writer = word_encoder(definition), None
        end = array(encoder.kind, [end_id]).tobytes()
        part = TaskContext.get().partitionId()
        name = f"tokens-{part:05d}-{uuid.uuid4().hex}.arrow"
        for batch in batches:
            writer = writer or SequenceWriter(folder, name, sequence_length, encoder.kind)
            first, n_tokens = [], []
            for ids in encoder.encode(batch["text"]):
                first.append(writer.position)
                n_tokens.append(writer.add(ids + end))
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "part": part, "file": f"{folder}/{name}", "first": first, "n_tokens": n_tokens}
            )
        if writer:
            writer.close()

    order = ["doc_id", F.xxhash64("text")]
    ordered = docs.select(F.col("doc_id").cast("string"), F.col("text").cast("string"), F.col("doc_id").cast("long").alias("__id"))
    written = (
        ordered.repartitionByRange("__id", order[1])
        .sortWithinPartitions("__id", order[1])
        .drop("__id")
        .mapInPandas(write, "doc_id string, part int, file string, first long, n_tokens long")
    )
    written.withColumn("doc_id", F.col("doc_id").cast("long")).write.parquet(f"{folder}/index")
    return read_index(docs.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    schema = "doc_id long, part int, file string, first long, n_tokens long"
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/index")


def read_documents(index: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document, its ids read from the token files.

    ``start`` counts the ids of all documents before it. ``ids_crc32`` is the unsigned CRC-32 of its
    ids as little-endian unsigned 32-bit integers."""
    from zlib import crc32

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, tokens = None, None
        for batch in batches:
            sums = []
            for file, first, n in zip(batch["file"], batch["first"], batch["n_tokens"]):
                if file != path:
                    path, tokens = file, TokenFile(file)
                sums.append(crc32(tokens.ids(first, n).astype("<u4").tobytes()))
            yield batch[["doc_id", "start", "n_tokens"]].assign(ids_crc32=np.array(sums, dtype=np.int64))

    # One row per file: its tokens, and those of all files before it.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("part", "file").agg(F.sum("n_tokens").alias("tokens"))
    offsets = files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("offset"))
    placed = index.join(offsets, "file").select(
        F.col("doc_id").cast("string"), "file", "first", (F.col("offset") + F.col("first")).alias("start"), "n_tokens"
    )
    return (
        placed.repartition("file")
        .sortWithinPartitions("file", "first")
        .mapInPandas(read, "doc_id string, start long, n_tokens long, ids_crc32 long")
        .withColumn("doc_id", F.col("doc_id").cast("long"))
    )
