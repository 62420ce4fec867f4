"""Layer jobs: committed runs, failure isolation, and results independent of ANSI mode."""

from __future__ import annotations

import pytest

from starlayer.plans import jobs, layers, model_sql, reports, reports_sql
from tests.compare import assert_matches


def test_failed_refresh_keeps_the_last_committed_run(spark, data_dir, tmp_path):
    root = str(tmp_path / "lake")
    written = {(r.layer, r.table_name): r.row_count for r in jobs.full_refresh(spark, f"{data_dir}/odd", root, "parquet").collect()}
    assert len(written) == 24
    lake = jobs.committed_lake(spark, root)
    assert lake.count("gold", "fact_sales") == written[("gold", "fact_sales")]
    with pytest.raises(Exception):
        jobs.full_refresh(spark, str(tmp_path / "no-such-exports"), root, "parquet")
    assert jobs.committed_lake(spark, root).root == lake.root


def test_rerun_replaces_instead_of_appending(spark, data_dir, tmp_path):
    from starlayer.sources.lake import Lake

    lake = Lake(spark, str(tmp_path / "lake"))
    first = {r.table_name: r.row_count for r in jobs.ingest_bronze(spark, f"{data_dir}/sf0.001", lake, "parquet").collect()}
    again = {r.table_name: r.row_count for r in jobs.ingest_bronze(spark, f"{data_dir}/sf0.001", lake, "parquet").collect()}
    assert first == again


@pytest.mark.parametrize(
    "query,sql",
    [
        (layers.fact_sales, model_sql.FACT_SALES_SQL),
        (layers.silver_order_payments, model_sql.SILVER_ORDER_PAYMENTS_SQL),
        (reports.payment_mix_by_month, reports_sql.PAYMENT_MIX_BY_MONTH_SQL),
        (reports.freight_share_by_category, reports_sql.FREIGHT_SHARE_BY_CATEGORY_SQL),
    ],
)
def test_same_results_with_ansi_off(spark, data_dir, query, sql):
    src = f"{data_dir}/odd"
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert_matches(query(spark, src), src, sql)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_command_line_report(spark, data_dir, tmp_path):
    from starlayer.__main__ import main

    out = str(tmp_path / "heat")
    main(["report", "weekday_hour_heatmap", "--source", f"{data_dir}/sf0.001", "--output", out])
    assert spark.read.parquet(out).count() == reports.weekday_hour_heatmap(spark, f"{data_dir}/sf0.001").count()


def test_command_line_refresh_in_another_format_from_named_files(spark, data_dir, tmp_path):
    from starlayer.__main__ import main

    root, sellers = str(tmp_path / "lake"), str(tmp_path / "exported sellers=1")
    spark.read.parquet(f"{data_dir}/odd/sellers.parquet").limit(5).write.parquet(sellers)
    options = ["--format", "parquet", "--file", f"sellers={sellers}", "--table-format", "orc"]
    main(["refresh", "--source", f"{data_dir}/odd", "--lake", root, *options])
    lake = jobs.committed_lake(spark, root)
    assert lake.fmt == "orc" and lake.count("bronze", "sellers") == 5
    stored, fact = lake.read("gold", "fact_sales"), layers.fact_sales(spark, f"{data_dir}/odd")
    assert stored.schema.simpleString() == fact.schema.simpleString()
    assert stored.exceptAll(fact).count() == 0 and stored.count() == fact.count()


def test_ingest_with_named_export_files(spark, data_dir, tmp_path):
    from starlayer.plans.tables import RAW_TABLES
    from starlayer.sources.csv import write_csv
    from starlayer.sources.lake import Lake

    files = {}
    for spec in RAW_TABLES:
        path = str(tmp_path / "exports" / f"export_{spec.name}_dataset.csv")
        write_csv(spark.read.parquet(f"{data_dir}/sf0.001/{spec.name}.parquet"), path)
        files[spec.name] = path
    lake = Lake(spark, str(tmp_path / "lake"))
    counts = {r.table_name: r.row_count for r in jobs.ingest_bronze(spark, "unused", lake, "csv", files).collect()}
    for spec in RAW_TABLES:
        raw = spark.read.parquet(f"{data_dir}/sf0.001/{spec.name}.parquet")
        assert counts[spec.name] == raw.count()
        assert lake.read("bronze", spec.name).exceptAll(raw).count() == 0


def test_reports_over_a_built_lake_equal_reports_over_sources(spark, data_dir, tmp_path):
    from starlayer.plans.commerce import Commerce
    from starlayer.sources.lake import Lake

    src = f"{data_dir}/odd"
    lake = Lake(spark, str(tmp_path / "lake"))
    jobs.ingest_bronze(spark, src, lake, "parquet")
    jobs.build_silver(spark, lake)
    jobs.build_gold(spark, lake)
    stored = Commerce.from_lake(lake, gold_layer="gold")
    for report in (reports.monthly_revenue_by_state, reports.seller_scorecard, reports.cohort_retention):
        a, b = report.over_model(stored), report(spark, src)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, report.__name__
