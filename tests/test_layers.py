"""Silver and gold tables against their cross-check SQL in DuckDB, on clean and on odd inputs."""

from __future__ import annotations

import pytest

from starlayer.plans import layers, model_sql
from starlayer.plans.commerce import Commerce
from starlayer.plans.gold import FACT_SALES_COLUMNS
from starlayer.plans.jobs import write_partitioned_fact
from starlayer.sources.lake import Lake
from tests.compare import assert_matches

CASES = [
    (layers.silver_orders, model_sql.SILVER_ORDERS_SQL),
    (layers.silver_products, model_sql.SILVER_PRODUCTS_SQL),
    (layers.silver_order_items, model_sql.SILVER_ORDER_ITEMS_SQL),
    (layers.silver_order_payments, model_sql.SILVER_ORDER_PAYMENTS_SQL),
    (layers.silver_order_reviews, model_sql.SILVER_ORDER_REVIEWS_SQL),
    (layers.silver_customers, model_sql.SILVER_CUSTOMERS_SQL),
    (layers.silver_sellers, model_sql.SILVER_SELLERS_SQL),
    (layers.silver_geolocation, model_sql.SILVER_GEOLOCATION_SQL),
    (layers.silver_category_translation, model_sql.SILVER_CATEGORY_TRANSLATION_SQL),
    (layers.zip_locations, model_sql.ZIP_LOCATIONS_SQL),
    (layers.dim_products, model_sql.DIM_PRODUCTS_SQL),
    (layers.dim_customers, model_sql.DIM_CUSTOMERS_SQL),
    (layers.dim_sellers, model_sql.DIM_SELLERS_SQL),
    (layers.fact_sales, model_sql.FACT_SALES_SQL),
    (layers.fact_reviews, model_sql.FACT_REVIEWS_SQL),
    (layers.fact_payments, model_sql.FACT_PAYMENTS_SQL),
    (layers.dim_dates, model_sql.DIM_DATES_SQL),
    (layers.sales_rollup, model_sql.SALES_ROLLUP_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb_sql(spark, data_dir, folder, query, sql):
    src = f"{data_dir}/{folder}"
    assert_matches(query(spark, src), src, sql)


def test_partitioned_fact_reads_back_whole(spark, data_dir, tmp_path):
    src = f"{data_dir}/odd"
    fact = Commerce(spark, src).gold("fact_sales")
    lake = Lake(spark, str(tmp_path / "lake"))
    write_partitioned_fact(fact, lake, "gold", "fact_sales_by_month")
    written = lake.read("gold", "fact_sales_by_month").select(*FACT_SALES_COLUMNS)
    assert written.schema.simpleString() == fact.schema.simpleString()
    assert written.exceptAll(fact).count() == 0 and fact.exceptAll(written).count() == 0
    counts = layers.fact_sales_partitioned_write(spark, src)
    assert counts.agg({"n_rows": "sum"}).first()[0] == fact.count()
    assert counts.where("year IS NULL").count() == 1


def test_a_second_run_leaves_the_first_result_readable(spark, data_dir):
    first = layers.silver_sellers(spark, f"{data_dir}/odd")
    second = layers.silver_sellers(spark, f"{data_dir}/odd")
    assert first.exceptAll(second).count() == 0 and first.count() == second.count() > 0
