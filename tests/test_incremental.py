"""Deliveries merged into a versioned lake: the merged tables equal those of all rows together."""

from __future__ import annotations

import pytest
from starlayer.plans.commerce import Commerce
from starlayer.plans.tables import RAW_TABLES
from starlayer.sources.versions import VersionedLake

PRODUCT = ("p1", "brinquedos", "1", "2", "3", "4", "5", "6", "7")


def _export(spark, folder, tables):
    """Write made-up exports under names of their own and return the manifest."""
    specs = {s.name: s for s in RAW_TABLES}
    manifest = {}
    for name, rows in tables.items():
        manifest[name] = f"{folder}/export of {name}"
        spark.createDataFrame(rows, specs[name].schema_ddl).write.parquet(manifest[name])
    return manifest


def _same(left, right):
    return left.columns == right.columns and left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


@pytest.fixture(scope="module")
def halves(spark, data_dir, tmp_path_factory):
    """The odd tables in two deliveries, divided by the first key column."""
    from pyspark.sql import functions as F

    src, folder = f"{data_dir}/odd", tmp_path_factory.mktemp("halves")
    manifests = [{}, {}]
    for spec in RAW_TABLES:
        raw = Commerce(spark, src).raw(spec.name)
        for half, manifest in enumerate(manifests):
            manifest[spec.name] = f"{folder}/{half}/{spec.name}_dump"
            raw.where(F.pmod(F.xxhash64(raw.columns[0]), F.lit(2)) == half).write.parquet(manifest[spec.name])
    return src, manifests


def test_the_newest_version_is_read_and_earlier_frames_stay(spark, tmp_path):
    lake = VersionedLake(spark, str(tmp_path))
    lake.write("silver", "t", spark.range(3).toDF("n"))
    first = lake.read("silver", "t")
    lake.write("silver", "t", spark.range(2).toDF("n"))
    assert (first.count(), lake.read("silver", "t").count(), lake.count("silver", "t")) == (3, 2, 2)
    with pytest.raises(FileNotFoundError):
        lake.read("silver", "unknown")
