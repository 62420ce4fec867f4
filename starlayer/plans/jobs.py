"""Layer jobs: land raw sources in bronze, rebuild silver, rebuild gold, or all three.

Every job writes whole tables (overwrite), so a rerun never appends, and returns one row per table
written with its row count. Written Parquet tables are counted from their file footers, which reads
no column data; rows before the key step come from a count over the prepared rows, which Catalyst
prunes to the few columns the filters need.

``full_refresh`` adds all-or-nothing publication on top of plain Parquet: it writes the 24 tables into
a fresh run folder and, only when all of them succeeded, appends the run id to a commit log. Readers
(:func:`committed_lake`) use the latest committed run, so they never see a mix of old and new tables,
and a failed run is simply never committed; the next run starts again from the sources.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.operators.cleaning import enforce_key
from starlayer.plans import schemas
from starlayer.plans.commerce import GOLD_TABLES, Commerce
from starlayer.plans.silver import SILVER_BY_NAME, SILVER_TABLES
from starlayer.plans.tables import RAW_TABLES
from starlayer.sources.lake import Lake
from starlayer.sources.raw import read_raw
from starlayer.sources.workdir import shared_dir

log = logging.getLogger(__name__)

R = TypeVar("R")

# Tables of one layer are independent, so their writes run as concurrent Spark jobs: small tables do
# not wait behind large ones and the cluster stays busy between stages.
PARALLEL_TABLES = 4


def run_in_order(tasks: Sequence[tuple[str, Callable[[], R]]], what: str, workers: int = PARALLEL_TABLES) -> list[R]:
    """Run independent table tasks concurrently and return their results in the given order.

    The first failure, in that order, is logged and raised, and tasks not yet started are
    cancelled, so a failed layer stops as soon as its error is known."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = [(name, pool.submit(task)) for name, task in tasks]
        results = []
        for i, (name, future) in enumerate(futures):
            try:
                results.append(future.result())
            except Exception:
                for _, pending in futures[i + 1 :]:
                    pending.cancel()
                log.exception("%s failed at %s", what, name)
                raise
        return results


@dataclass(frozen=True)
class SilverAudit:
    table_name: str
    rows_read: int
    rows_before_key: int
    rows_out: int

    @property
    def dropped(self) -> int:
        return self.rows_before_key - self.rows_out


def ingest_bronze(
    spark: SparkSession,
    source_root: str,
    lake: Lake,
    source_format: str = "csv",
    files: Mapping[str, str] | None = None,
) -> DataFrame:
    """Land each raw source unchanged (header names, all text, repeats and NULLs kept, no added
    columns) as ``bronze/<table>``. Returns ``table_name, row_count``.

    Sources are ``<source_root>/<table>.<format>``; ``files`` maps table names to other paths, for
    exports whose files are named differently."""
    files = dict(files or {})

    def land(spec):
        def task() -> tuple[str, int]:
            lake.write("bronze", spec.name, read_raw(spark, source_root, spec, source_format, files.get(spec.name)))
            count = lake.count("bronze", spec.name)
            log.info("bronze %s: %d rows", spec.name, count)
            return spec.name, count

        return spec.name, task

    rows = run_in_order([land(spec) for spec in RAW_TABLES], "bronze ingest")
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def write_silver_table(model: Commerce, lake: Lake, name: str, layer: str = "silver") -> SilverAudit:
    """Clean one table from ``model``'s raw tables and write it; count rows read, rows before the
    key step and rows out."""
    table = SILVER_BY_NAME[name]
    lake.write(layer, name, enforce_key(model.prepared(name), table.spec.key), schema=schemas.SILVER[name])
    audit = SilverAudit(name, model.raw(name).count(), model.prepared(name).count(), lake.count(layer, name))
    log.info(
        "silver %s: read %d, before key %d, out %d, dropped by key step %d",
        name,
        audit.rows_read,
        audit.rows_before_key,
        audit.rows_out,
        audit.dropped,
    )
    return audit


def _audit_frame(spark: SparkSession, audits: list[SilverAudit]) -> DataFrame:
    return spark.createDataFrame(
        [(a.table_name, a.rows_read, a.rows_before_key, a.rows_out, a.dropped) for a in audits],
        "table_name string, rows_read bigint, rows_before_key bigint, rows_out bigint, dropped bigint",
    )


def build_silver(spark: SparkSession, lake: Lake, source: Lake | None = None) -> DataFrame:
    """Rebuild the nine silver tables from the bronze tables of ``source`` (default: ``lake``).

    Stops at the first error. Writes the per-table audit to ``audit/silver``. Returns
    ``table_name, rows_written``.
    """
    bronze = source or lake
    model = _BronzeModel(spark, bronze)
    for table in SILVER_TABLES:
        for name in table.inputs:
            model.raw(name)
    tasks = [(t.name, (lambda n=t.name: write_silver_table(model, lake, n))) for t in SILVER_TABLES]
    audits = run_in_order(tasks, "silver build")
    lake.write("audit", "silver", _audit_frame(spark, audits))
    return spark.createDataFrame([(a.table_name, a.rows_out) for a in audits], "table_name string, rows_written bigint")


class _BronzeModel(Commerce):
    """A model whose raw tables are the bronze tables of a lake."""

    def __init__(self, spark: SparkSession, lake: Lake) -> None:
        super().__init__(spark, lake.root)
        self._lake = lake

    def raw(self, name: str) -> DataFrame:
        return self._memo("raw", name, lambda: self._lake.read("bronze", name))


def write_gold_tables(model: Commerce, lake: Lake, layer: str = "gold") -> list[tuple[str, int]]:
    """Write the six gold tables of ``model``. The zip locations are computed once, checkpointed to
    the shared checkpoint folder, and used by both location dimensions."""
    shared_dir(model.spark)
    model.use_zip_locations(model.zip_locations().checkpoint(eager=True))

    def build(name: str) -> tuple[str, int]:
        lake.write(layer, name, model.gold(name), schema=schemas.GOLD[name])
        count = lake.count(layer, name)
        log.info("gold %s: %d rows", name, count)
        return name, count

    for name in GOLD_TABLES:
        model.gold(name)
    return run_in_order([(n, (lambda n=n: build(n))) for n in GOLD_TABLES], "gold build")


def build_gold(spark: SparkSession, lake: Lake, source: Lake | None = None) -> DataFrame:
    """Rebuild the six gold tables from the silver tables of ``source`` (default: ``lake``).
    Returns ``table_name, rows_written``."""
    model = Commerce.from_lake(source or lake)
    return spark.createDataFrame(write_gold_tables(model, lake), "table_name string, rows_written bigint")


def write_partitioned_fact(fact: DataFrame, lake: Lake, layer: str, table: str) -> str:
    """Write a fact with ``year`` and ``month`` columns partitioned by them, replacing the table.
    Returns the table path; reading it back gives the same rows and columns."""
    path = lake.path(layer, table)
    balanced = fact.hint("rebalance", "year", "month")
    balanced.write.mode("overwrite").partitionBy("year", "month").format(lake.fmt).save(path)
    return path


COMMITS = "_commits"


def full_refresh(
    spark: SparkSession,
    source_root: str,
    lake_root: str,
    source_format: str = "csv",
    files: Mapping[str, str] | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Sources to bronze, silver and gold in a new run folder, then commit the run.

    ``files`` names sources as in :func:`ingest_bronze`; tables are written in ``table_format``.

    Returns ``layer, table_name, row_count`` for the 24 tables written. A failure stops the run
    before its commit, so readers keep seeing the previous complete run.
    """
    run_id = f"{uuid.uuid4().hex[:16]}"
    run = Lake(spark, f"{lake_root.rstrip('/')}/runs/{run_id}", table_format)
    bronze = ingest_bronze(spark, source_root, run, source_format, files).collect()
    silver = build_silver(spark, run).collect()
    gold = build_gold(spark, run).collect()
    rows = (
        [("bronze", r.table_name, r.row_count) for r in bronze]
        + [("silver", r.table_name, r.rows_written) for r in silver]
        + [("gold", r.table_name, r.rows_written) for r in gold]
    )
    commit = spark.createDataFrame([(run_id, table_format)], "run_id string, table_format string").withColumn("committed_at", F.current_timestamp())
    commit.coalesce(1).write.mode("append").parquet(f"{lake_root.rstrip('/')}/{COMMITS}")
    log.info("full refresh committed run %s", run_id)
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")


def committed_lake(spark: SparkSession, lake_root: str) -> Lake:
    """The lake of the latest committed full refresh under ``lake_root``, in the format it was written in."""
    log_schema = "run_id string, table_format string, committed_at timestamp"
    commits = spark.read.schema(log_schema).parquet(f"{lake_root.rstrip('/')}/{COMMITS}")
    latest = commits.orderBy(F.col("committed_at").desc(), F.col("run_id").desc()).first()
    if latest is None:
        raise FileNotFoundError(f"no committed run under {lake_root}")
    return Lake(spark, f"{lake_root.rstrip('/')}/runs/{latest.run_id}", latest.table_format or "parquet")
