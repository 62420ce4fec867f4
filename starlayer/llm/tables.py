"""Intermediate tables of the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from starlayer.sources.workdir import scratch_root


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the session's shared folder and read it back.

    This cuts the lineage, so an expensive step runs once however often its result is read, and a
    lost executor costs only the reading of the files. Spark then also knows the table's size, and
    broadcasts it in a join only when it is under ``spark.sql.autoBroadcastJoinThreshold``."""
    path = scratch_root(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(StructType(df.schema.fields)).parquet(path)
