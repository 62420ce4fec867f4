"""Data quality views against their cross-check SQL in DuckDB, plus the laws they promise."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starlayer.plans import layers, quality, quality_sql
from starlayer.plans.commerce import Commerce
from tests.compare import assert_matches

CASES = [
    (quality.row_audit, quality_sql.ROW_AUDIT_SQL),
    (quality.source_schema_check, quality_sql.SOURCE_SCHEMA_CHECK_SQL),
    (quality.referential_orphans, quality_sql.REFERENTIAL_ORPHANS_SQL),
    (layers.quality_report, quality_sql.QUALITY_REPORT_SQL),
    (layers.reject_quarantine, quality_sql.REJECT_QUARANTINE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb_sql(spark, data_dir, folder, query, sql):
    src = f"{data_dir}/{folder}"
    assert_matches(query(spark, src), src, sql)


def test_silver_plus_rejects_equals_raw(spark, data_dir):
    model = Commerce(spark, f"{data_dir}/odd")
    rejects = quality.reject_quarantine_of(model)
    for name in quality.QUARANTINED:
        raw = model.raw(name).count()
        kept = model.silver(name).count()
        dropped = rejects.where(F.col("table_name") == name).count()
        assert kept + dropped == raw, name


def test_schema_check_fails_on_missing_column(spark, tmp_path):
    # A made-up source folder whose sellers export lacks its state column.
    from starlayer.plans.tables import RAW_TABLES

    for spec in RAW_TABLES:
        cols = [c for c in spec.columns if not (spec.name == "sellers" and c == "seller_state")]
        spark.createDataFrame([tuple("x" for _ in cols)], ", ".join(f"{c} string" for c in cols)).write.parquet(
            str(tmp_path / f"{spec.name}.parquet")
        )
    with pytest.raises(quality.MissingColumnsError):
        quality.source_schema_check(spark, str(tmp_path))
    report = quality.source_schema_check(spark, str(tmp_path), strict=False)
    missing = report.where("status = 'missing'").collect()
    assert [(r.table_name, r.column_name, r.data_type) for r in missing] == [("sellers", "seller_state", None)]


def test_schema_check_reports_stored_types(spark, tmp_path):
    from starlayer.plans import quality, tables

    for table in tables.RAW_TABLES:
        cells = [f"CAST(1 AS DOUBLE) AS {c}" if c == "price" else f"'x' AS {c}" for c in table.columns]
        spark.sql(f"SELECT {', '.join(cells)}").write.parquet(f"{tmp_path}/{table.name}.parquet")
    types = {(r.table_name, r.column_name): r.data_type for r in quality.source_schema_check(spark, str(tmp_path)).collect()}
    assert types["order_items", "price"] == "double"
    assert types["order_items", "order_id"] == "string"
