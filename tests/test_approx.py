"""Approximate aggregates within their stated error of the exact answer."""

from __future__ import annotations

from pyspark.sql import functions as F

from starlayer.functions import days_between, is_finite
from starlayer.plans import reports
from starlayer.plans.commerce import Commerce


def _rank_ok(values, estimate, p, tolerance=0.01):
    """``estimate`` is one of ``values`` and its rank is within tolerance * n of p * n."""
    ordered = sorted(values)
    n = len(ordered)
    if estimate not in ordered:
        return False
    lo = ordered.index(estimate)
    hi = n - 1 - ordered[::-1].index(estimate)
    target = p * n
    return lo - tolerance * n - 1 <= target <= hi + tolerance * n + 1


def test_distinct_persons_within_five_percent(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    model = Commerce(spark, src)
    persons = reports.customer_persons(model.silver("customers"))
    exact = (
        model.gold("fact_sales")
        .where("year IS NOT NULL")
        .join(persons, "customer_id")
        .groupBy("year", "month")
        .agg(F.count_distinct("customer_unique_id").alias("exact"))
    )
    est = reports.approx_distinct_customers_by_month(spark, src)
    joined = est.join(exact, ["year", "month"], "full_outer").collect()
    assert joined and all(r.exact and abs(r.est_persons - r.exact) <= 0.05 * r.exact for r in joined)


def test_median_price_rank_rule(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    model = Commerce(spark, src)
    prices = (
        model.gold("fact_sales")
        .where(is_finite("price"))
        .join(model.gold("dim_products").select("product_id", "category"), "product_id", "left")
        .groupBy("category")
        .agg(F.collect_list("price").alias("prices"))
    )
    exact = {r.category: r.prices for r in prices.collect()}
    for r in reports.approx_median_price_by_category(spark, src).collect():
        assert r.n_items == len(exact[r.category])
        assert _rank_ok(exact[r.category], r.median_price, 0.5)


def test_delivery_percentiles_rank_rule(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    exact = {r.state: r for r in reports.delivery_time_percentiles(spark, src).collect()}
    model = Commerce(spark, src)
    states = reports.customer_states(model.silver("customers"))
    days = (
        model.silver("order_headers")
        .where("order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL")
        .join(states, "customer_id", "left")
        .groupBy("state")
        .agg(F.collect_list(days_between("order_purchase_timestamp", "order_delivered_customer_date")).alias("d"))
    )
    values = {r.state: r.d for r in days.collect()}
    for r in reports.approx_delivery_percentiles(spark, src).collect():
        assert r.n_orders == exact[r.state].n_orders
        assert _rank_ok(values[r.state], r.p50_days, 0.5)
        assert _rank_ok(values[r.state], r.p90_days, 0.9)
