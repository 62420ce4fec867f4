"""Raw exports: one file (or folder of part files) per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.sources.csv import read_csv
from starlayer.spec import TableSpec


def raw_path(root: str, spec: TableSpec, fmt: str) -> str:
    return f"{root.rstrip('/')}/{spec.name}.{fmt}"


def as_text(df: DataFrame) -> DataFrame:
    """Every column as a nullable string, names and order unchanged."""
    return df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])


def read_typed(
    spark: SparkSession, root: str, spec: TableSpec, fmt: str = "parquet", path: str | None = None
) -> DataFrame:
    """One raw table with the column types it was stored with. ``fmt`` is ``csv`` for header CSV exports or any format Spark reads.
    The table is read from ``<root>/<table>.<fmt>`` unless ``path`` names its file or folder."""
    path = path or raw_path(root, spec, fmt)
    if fmt == "csv":
        return read_csv(spark, path, multiline=spec.multiline)
    return spark.read.format(fmt).load(path)


def read_raw(
    spark: SparkSession, root: str, spec: TableSpec, fmt: str = "parquet", path: str | None = None
) -> DataFrame:
    """One raw table as in :func:`read_typed`, all text."""
    return as_text(read_typed(spark, root, spec, fmt, path))
