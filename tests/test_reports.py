"""Reports against their cross-check SQL in DuckDB, in a session zone with daylight saving time."""

from __future__ import annotations

import pytest

from starlayer.plans import reports, reports_sql
from tests.compare import assert_matches

NAMES = [
    "monthly_revenue_by_state",
    "running_revenue_by_day",
    "category_growth_mom",
    "freight_share_by_category",
    "seller_state_flows",
    "seller_scorecard",
    "top_sellers_per_month",
    "dormant_sellers",
    "products_never_sold",
    "heavy_hitter_products",
    "price_outliers",
    "product_pair_counts",
    "category_review_scores",
    "payment_mix_by_month",
    "installment_profile",
    "payment_reconciliation",
    "customer_rfm",
    "customer_order_history",
    "cohort_retention",
    "delivery_performance_by_state",
    "delivery_time_percentiles",
    "late_delivery_orders",
    "order_lifecycle",
    "weekday_hour_heatmap",
    "order_status_funnel",
    "orders_without_items",
    "seller_customer_distance",
    "review_response_time",
    "review_text_stats",
    "review_word_counts",
    "duplicate_review_texts",
    "untranslated_categories",
    "city_spelling_variants",
    "customer_identity_components",
    "sales_by_state_category_rollup",
    "seller_delivery_sla",
]


@pytest.fixture(scope="module")
def dst_spark(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", previous)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb_sql(dst_spark, data_dir, folder, name):
    src = f"{data_dir}/{folder}"
    sql = getattr(reports_sql, f"{name.upper()}_SQL")
    assert_matches(getattr(reports, name)(dst_spark, src), src, sql)
