"""Tables whose new versions replace the old ones in one step.

A version is written to folders of its own and becomes the current one when its row group appears in
the commit log under ``<root>/_versions``. One commit can switch many tables: its rows arrive as one
file, so a reader sees either all of them or none. Nothing that was committed is changed later, so
frames read earlier stay readable and a run that fails leaves every table as it was.

A table can consist of several portions, each in its own folder (for example one per month). A new
version names the folders of all its portions, and those that did not change are not written again.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starlayer.sources.lake import Lake, check_schema

LOG = "_versions"
LOG_SCHEMA = "layer string, table_name string, columns string, portion string, path string, table_format string, commit_id string, committed_at timestamp"
WHOLE = "whole"


@dataclass(frozen=True)
class TableVersion:
    """The folders that make up one version of a table, by portion."""

    layer: str
    table: str
    columns: StructType
    fmt: str
    portions: Mapping[str, str] = field(default_factory=dict)


class VersionedLake(Lake):
    """A lake in which :meth:`write` adds a version and :meth:`read` returns the newest one."""

    _pinned: dict[tuple[str, str], TableVersion] | None = None

    def snapshot(self) -> VersionedLake:
        """This lake as it is now: what is read from it stays the same when new versions are committed,
        so tables read one after the other fit together."""
        pinned = VersionedLake(self.spark, self.root, self.fmt)
        pinned._pinned = self.current()
        return pinned

    def log(self) -> DataFrame:
        """Every committed portion of every version."""
        return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/{LOG}")

    def current(self) -> dict[tuple[str, str], TableVersion]:
        """The newest version of every table. Only the log is read: one row per table and portion."""
        if self._pinned is not None:
            return self._pinned
        newest = F.max(F.struct("committed_at", "commit_id")).alias("newest")
        try:
            log = self.log()
            latest = log.groupBy("layer", "table_name").agg(newest).select("layer", "table_name", F.col("newest.commit_id").alias("commit_id"))
            rows = log.join(latest, ["layer", "table_name", "commit_id"]).collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        versions: dict[tuple[str, str], TableVersion] = {}
        for row in rows:
            new = TableVersion(row.layer, row.table_name, StructType.fromDDL(row.columns), row.table_format, {})
            version = versions.setdefault((row.layer, row.table_name), new)
            if row.path is not None:
                version.portions[row.portion] = row.path
        return versions

    def load(self, version: TableVersion) -> DataFrame:
        """The rows of one version, committed or not."""
        if not version.portions:
            return self.spark.createDataFrame([], version.columns)
        reader = self.spark.read.schema(version.columns).format(version.fmt)
        return reader.load(sorted(version.portions.values())).select(*version.columns.names)

    def read(self, layer: str, table: str) -> DataFrame:
        version = self.current().get((layer, table))
        if version is None:
            raise FileNotFoundError(f"{self.root} has no table {layer}/{table}")
        return self.load(version)

    def stage(
        self,
        layer: str,
        table: str,
        df: DataFrame,
        schema: str | None = None,
        portion: Column | None = None,
        partition_by: Sequence[str] = (),
    ) -> TableVersion:
        """Write ``df`` without making it current. ``portion`` gives the name of the portion that a row
        belongs to; there should be few of them, and rows of one can be written by several tasks.
        ``partition_by`` divides a table within its folder, for scans that read some of it."""
        if schema is not None:
            check_schema(df, schema, f"{layer}/{table}")
        path = f"{self.root}/{layer}/{table}/{uuid.uuid4().hex[:16]}"
        columns = StructType.fromDDL(_ddl(df.schema))
        if portion is None:
            df.write.partitionBy(*partition_by).format(self.fmt).save(path)
            return TableVersion(layer, table, columns, self.fmt, {WHOLE: path})
        named = df.withColumn("__portion", portion).hint("rebalance", "__portion")
        named.write.partitionBy("__portion").format(self.fmt).save(path)
        written = self.spark.read.schema("__portion string").format(self.fmt).load(path)
        names = [row[0] for row in written.distinct().collect()]
        return TableVersion(layer, table, columns, self.fmt, {n: f"{path}/__portion={n}" for n in names})

    def commit(self, *versions: TableVersion) -> None:
        """Make these versions current, all in one step."""
        commit_id = uuid.uuid4().hex
        rows = [
            (v.layer, v.table, _ddl(v.columns), portion, path, v.fmt, commit_id)
            for v in versions
            for portion, path in (v.portions or {None: None}).items()
        ]
        if rows:
            entry = self.spark.createDataFrame(rows, LOG_SCHEMA.rsplit(",", 1)[0])
            entry.withColumn("committed_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{self.root}/{LOG}")

    def write(self, layer, table, df, partition_by=None, schema=None) -> str:
        """Write a new version of the whole table, make it current and return its folder."""
        version = self.stage(layer, table, df, schema, partition_by=partition_by or ())
        self.commit(version)
        return version.portions[WHOLE]

    def path(self, layer: str, table: str) -> str:
        """The folder of the newest version of a table written as a whole."""
        return self.current()[(layer, table)].portions[WHOLE]


def _ddl(columns: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.fields)

