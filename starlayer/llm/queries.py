"""The text operators applied to the tables of one folder. Each function takes ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.llm.decontamination import benchmark_leaks
from starlayer.llm.jaccard_join import similar_document_groups
from starlayer.llm.line_dedup import without_repeated_lines
from starlayer.llm.simhash import near_duplicate_groups
from starlayer.llm.site_quality import quality_scores
from starlayer.llm.source_mixing import mixing_plan
from starlayer.llm.tokenizer_alignment import token_alignment
from starlayer.llm.token_files import read_documents, write_token_files
from starlayer.llm.topk_search import exact_top_k
from starlayer.llm.toxicity import toxicity_scores
from starlayer.llm.url_filter import judge_urls, visible_text, word_counts
from starlayer.sources.workdir import scratch_root

TOKENIZER = "word_bpe_49k.json"
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Host names with one of these words are the naive Bayes model's examples of unwanted sites.
UNWANTED_HOST_WORDS = ("adult", "ads", "bets", "casino", "pills", "spam")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The tokenizer in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier one has, with counts of lines."""
    return without_repeated_lines(_table(spark, folder, "documents")).select("doc_id", "text", "n_lines", "n_removed")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest integer inner product for every 50th vector."""
    rows = _table(spark, folder, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = rows.where(finite).select("vec_id", scaled.alias("vector"))
    queries = vectors.where(F.col("vec_id") % 50 == 0).select(F.col("vec_id").alias("query_id"), "vector")
    return exact_top_k(queries, vectors, k=5)


def token_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, length and checksum in the token files written for it."""
    index = write_token_files(_table(spark, folder, "documents"), scratch_root(spark, "tokens"), tokenizer_file())
    return read_documents(index)


def tokenizer_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a sentencepiece tokenizer divide every document, and how well their tokens agree."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    return token_alignment(_table(spark, folder, "documents"), *files)


def documents_with_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold a benchmark item, literally or paraphrased."""
    return benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and group of near duplicates of every document."""
    return near_duplicate_groups(_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Size and group of every document's set of five-word shingles, linked from a similarity of 0.8 on."""
    return similar_document_groups(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for every page. The text of all pages tells the word splitter which words there are."""
    pages = _table(spark, folder, "pages")
    texts = pages.select(visible_text(F.col("html")).alias("text"))
    unwanted = F.col("host").rlike("|".join(UNWANTED_HOST_WORDS))
    return judge_urls(pages, word_counts(texts, "text"), F.when(F.col("host") != "", unwanted), URL_RULES)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes."""
    plan = mixing_plan(_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, with its source as the site and its language as the section."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", F.col("source").alias("site"), F.col("lang").alias("section"))
    return quality_scores(docs, _table(spark, folder, "labels").select("doc_id", F.col("quality").alias("good")))


def held_out(doc_id: Column) -> Column:
    """One document in five, by checksum of its id: its label is never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of those that are not held out."""
    labels = _table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    scores = toxicity_scores(_table(spark, folder, "documents"), labels)
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
