"""CSV exports: written and read back intact.

Writing: a header, every field quoted with '"' only when needed and inner quotes doubled, NULL as an
empty unquoted field, an empty string as ``""``, spaces kept at both ends.
Reading: header names, every column text, quoted line breaks (``\\n``, ``\\r\\n``) kept inside one
record, NULL for an empty unquoted field and ``''`` for ``""``.

A file read with ``multiLine`` is parsed by one task from its start, so large exports should be many
files; Spark still reads the files of a folder in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Stands for a quoted empty field while reading, so it can be told apart from an unquoted one
# (NULL); a private-use character that real exports do not contain.
_EMPTY_MARK = "\ue000"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": _EMPTY_MARK,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` (all columns cast to text) as CSV part files under ``path``, replacing it."""
    text = df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])
    text.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, multiline: bool = False, schema: str | None = None) -> DataFrame:
    """Read CSV with a header: names from the header (or ``schema``), every column a nullable
    string, no type inference."""
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", str(multiline).lower())
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    return df.select(
        *[F.when(F.col(f"`{c}`") == _EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{c}`")).alias(c) for c in df.columns]
    )
