"""Merging by key: laws of the merge and of the change log, on small made-up rows."""

from __future__ import annotations

SCHEMA = "k string, v string"


def test_lake_refuses_an_undeclared_schema(spark, tmp_path):
    import pytest

    from starlayer.sources.lake import Lake, SchemaMismatchError

    lake = Lake(spark, str(tmp_path))
    df = spark.createDataFrame([("a", 1)], "k string, v int")
    with pytest.raises(SchemaMismatchError):
        lake.write("silver", "t", df, schema="k string, v string")
    lake.write("silver", "t", df, schema="k string, v int")
    assert lake.count("silver", "t") == 1
