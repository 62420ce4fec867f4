"""Timeline, basket and forecast queries against plain SQL, brute force and their own laws."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starlayer.plans import baskets, baskets_sql, forecast, layers, places, places_sql, promises, timelines, timelines_sql
from starlayer.plans.commerce import Commerce
from tests.compare import assert_matches

CASES = [
    (timelines.daily_order_backlog, timelines_sql.DAILY_ORDER_BACKLOG_SQL),
    (layers.customer_address_history, timelines_sql.CUSTOMER_ADDRESS_HISTORY_SQL),
    (timelines.purchase_last_view, timelines_sql.PURCHASE_LAST_VIEW_SQL),
    (timelines.seller_record_at_purchase, timelines_sql.SELLER_RECORD_AT_PURCHASE_SQL),
    (baskets.basket_size_distribution, baskets_sql.BASKET_SIZE_DISTRIBUTION_SQL),
    (baskets.seller_settlement, baskets_sql.SELLER_SETTLEMENT_SQL),
    (places.nearest_sellers, places_sql.NEAREST_SELLERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb_sql(spark, data_dir, folder, query, sql):
    assert_matches(query(spark, f"{data_dir}/{folder}"), f"{data_dir}/{folder}", sql)


def test_versions_return_to_an_earlier_value(spark):
    """Made-up moves within a day, across days, and back."""
    rows = [("a", "2023-01-01 01:00:00", "x"), ("a", "2023-01-01 02:00:00", "y"), ("a", "2023-01-01 03:00:00", "y")]
    rows += [("a", "2023-01-05 00:00:00", "y"), ("a", "2023-02-01 00:00:00", "x"), ("b", "2023-01-01 00:00:00", "x")]
    observed = spark.createDataFrame(rows, "k string, at string, v string").withColumn("at", F.col("at").cast("timestamp_ntz"))
    got = timelines.value_versions(observed, "k", "at", "v").orderBy("k", "version").collect()
    assert [(r.k, r.version, r.v, str(r.valid_from), r.valid_to and str(r.valid_to)) for r in got] == [
        ("a", 1, "x", "2023-01-01 01:00:00", "2023-01-01 02:00:00"),
        ("a", 2, "y", "2023-01-01 02:00:00", "2023-02-01 00:00:00"),
        ("a", 3, "x", "2023-02-01 00:00:00", None),
        ("b", 1, "x", "2023-01-01 00:00:00", None),
    ]


def test_rules_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    orders = [sorted(set(rng.choice(list("abcdefg"), size=rng.integers(0, 6)).tolist())) for _ in range(60)]
    counts = Counter(s for o in orders for k in range(1, len(o) + 1) for s in combinations(o, k))
    total = sum(map(bool, orders))
    want = {}
    for items, n in counts.items():
        for consequent in items if len(items) > 1 and n >= 3 else ():
            given = tuple(i for i in items if i != consequent)
            want[given, consequent] = (n, n / counts[given], n / counts[given] / (counts[(consequent,)] / total))
    frame = spark.createDataFrame([(o,) for o in orders], "items array<string>")
    rules = baskets.association_rules(frame, least_orders=3).collect()
    got = {(tuple(r.antecedent), r.consequent): (r.n_orders, r.confidence, r.lift) for r in rules}
    assert got.keys() == want.keys() and len(rules) == len(want) > 50
    assert all(got[k] == pytest.approx(want[k]) for k in want)
    assert baskets.association_rules(frame.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_the_mean_of_the_past(spark, data_dir, folder):
    src = f"{data_dir}/{folder}"
    rows = forecast.category_demand_forecast(spark, src).toPandas()
    sales = Commerce(spark, src).gold("fact_sales").where("year IS NOT NULL")
    names = Commerce(spark, src).gold("dim_products").select("product_id", "category")
    past = sales.where(F.col("order_date") < forecast.CUTOFF)
    months = sales.agg(F.expr(f"months_between('{forecast.CUTOFF}', trunc(min(order_date), 'month'))")).first()[0]
    means = {r.category: r.n / months for r in past.join(names, "product_id", "left").groupBy("category").agg(F.count("*").alias("n")).collect()}
    categories = [None if c != c else c for c in rows["category"]]
    assert set(categories) == set(means) and len(rows) == 6 * len(means)
    assert (rows["forecast_items"] >= 0).all() and np.isfinite(rows["forecast_items"]).all()
    error = (rows["forecast_items"] - rows["actual_items"]).abs().sum()
    assert error < sum(abs(means[c] - n) for c, n in zip(categories, rows["actual_items"]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_promises_are_kept_and_earlier_than_estimates(spark, data_dir, folder):
    src = f"{data_dir}/{folder}"
    orders = timelines.order_times(Commerce(spark, src)).where(F.col("order_purchase_timestamp") >= promises.CUTOFF)
    promised = promises.delivery_promise_model(spark, src)
    assert promised.where("promised_date IS NULL").count() == 0
    assert promised.count() == promised.join(orders, "order_id").count() == orders.count()
    bought, arrived, estimated = (F.to_date(f"order_{c}") for c in ("purchase_timestamp", "delivered_customer_date", "estimated_delivery_date"))
    both = promised.join(orders, "order_id").where(arrived.isNotNull() & estimated.isNotNull())
    kept, days, shop_days, earliest = both.select(
        F.avg((arrived <= F.col("promised_date")).cast("int")), F.avg(F.date_diff("promised_date", bought)), F.avg(F.date_diff(estimated, bought)), F.min(F.date_diff("promised_date", bought))
    ).first()
    assert kept >= 0.9 and days < shop_days and earliest >= 0, (kept, days, shop_days)
