"""Layered table storage: ``<root>/<layer>/<table>``, each write replacing the whole table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class SchemaMismatchError(ValueError):
    """A table about to be written does not have its declared columns and types."""


def check_schema(df: DataFrame, declared: str, table: str) -> None:
    """Raise unless ``df`` has exactly the declared column names, order and types (nullability is
    not compared)."""
    want = [(f.name, f.dataType.simpleString()) for f in StructType.fromDDL(declared).fields]
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    if want != got:
        raise SchemaMismatchError(f"{table}: expected {want}, got {got}")


class Lake:
    """Tables addressed by layer and name under one root folder.

    ``fmt`` is ``parquet`` by default; any format with a Spark data source (``delta`` where its
    package is installed) can be named instead. Writes replace the whole table, so a rerun never
    appends. A plain Parquet overwrite is not atomic; jobs that need all-or-nothing publication
    write into a fresh run folder and commit it afterwards (see ``plans.jobs``).
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet") -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.read.format(self.fmt).load(self.path(layer, table))

    def count(self, layer: str, table: str) -> int:
        """Rows of a stored table. For Parquet Spark answers this from the file footers without
        reading any column data."""
        return self.read(layer, table).count()

    def write(
        self,
        layer: str,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] | None = None,
        schema: str | None = None,
    ) -> str:
        """Replace ``layer/table`` with ``df``; with ``schema`` (DDL), refuse a frame whose columns
        or types differ from it, before anything is written."""
        if schema is not None:
            check_schema(df, schema, f"{layer}/{table}")
        path = self.path(layer, table)
        writer = df.write.format(self.fmt).mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        return path
