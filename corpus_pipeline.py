"""From raw documents to token files for training: filter, deduplicate, decontaminate, mix, encode.

``STAGES`` names the steps in order. Each takes ``(spark, docs, folder)``: the documents that the step
before it kept, and the folder with the tables of labels and benchmark items. All but the last return
documents with the same columns; the last writes token files and returns their index by document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.llm.decontamination import without_benchmark_leaks
from starlayer.llm.queries import tokenizer_file
from starlayer.llm.simhash import without_near_duplicates
from starlayer.llm.site_quality import without_poor_documents
from starlayer.llm.source_mixing import mixed
from starlayer.llm.tables import stored
from starlayer.llm.token_files import read_documents, write_token_files
from starlayer.sources.workdir import scratch_root


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("good"))
    return without_poor_documents(docs, labels, site="source", section="lang")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_benchmark_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return read_documents(write_token_files(docs, scratch_root(spark, "tokens"), tokenizer_file()))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token files", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``, each written as Parquet and read again by the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.lower().replace(" ", "-"))
    return docs
