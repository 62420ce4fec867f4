"""Streaming readers of raw export folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlayer.sources.csv import CSV_READ_OPTIONS
from starlayer.spec import TableSpec


def export_stream(
    spark: SparkSession,
    folder: str,
    spec: TableSpec,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Rows of files arriving in ``folder``, with ``spec``'s all-text schema declared up front."""
    reader = spark.readStream.schema(spec.schema_ddl).format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_READ_OPTIONS).option("multiLine", str(spec.multiline).lower())
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)
