"""Cleaning rules on small made-up tables: step order, key comparison, NULL handling, joins."""

from __future__ import annotations

from pyspark.sql import functions as F

from starlayer.operators.aggregates import group_representative
from starlayer.operators.cleaning import enforce_key, filter_id_format, filter_non_negative
from starlayer.plans import gold as G
from starlayer.plans import silver as S

ITEMS = "order_id string, order_item_id string, product_id string, seller_id string, shipping_limit_date string, price string, freight_value string"
PAYMENTS = "order_id string, payment_sequential string, payment_type string, payment_installments string, payment_value string"


def test_non_negative_filter(spark):
    df = spark.createDataFrame([(0.0,), (-0.01,), (None,), (float("nan"),), (float("inf"),)], "v double")
    kept = [r.v for r in filter_non_negative(df, "v").collect()]
    assert len(kept) == 3 and 0.0 in kept and float("inf") in kept


def test_id_format(spark):
    ok = "0123456789abcdef0123456789abcdef"
    df = spark.createDataFrame([(ok,), (ok.upper(),), (ok[:31],), (None,), (ok + "\n",)], "id string")
    assert [r.id for r in filter_id_format(df, "id").collect()] == [ok]


def test_filter_runs_before_dedupe(spark):
    # Made-up item rows: one key, an invalid price and a valid one.
    raw = spark.createDataFrame(
        [("o", "1", "p", "s", "2021-01-01 00:00:00", "-1.00", "1"), ("o", "1", "p", "s", "2021-01-01 00:00:00", "10", "1")],
        ITEMS,
    )
    assert [r.price for r in S.clean_order_items(raw).collect()] == [10.0]


def test_payment_keys_compare_after_parsing(spark):
    raw = spark.createDataFrame(
        [("o", "1", "card", "1", "5"), ("o", "01", "card", "2", "5"), ("o", "x", "card", "1", "5")], PAYMENTS
    )
    rows = S.clean_order_payments(raw).collect()
    assert [(r.payment_sequential, r.payment_installments) for r in rows] == [(1, 1)]


def test_keyed_keeps_null_payload_keyless_drops_any_null(spark):
    df = spark.createDataFrame([("a", None), ("a", None), (None, "x")], "k string, v string")
    assert enforce_key(df, ["k"]).collect() == [("a", None)]
    assert enforce_key(df, None).count() == 0


def test_tiebreak_prefers_values_over_nulls_and_nan(spark):
    df = spark.createDataFrame([("a", None), ("a", float("nan")), ("a", 3.0)], "k string, v double")
    assert enforce_key(df, ["k"]).first().v == 3.0


def test_fact_fans_out_over_two_customers(spark):
    orders = spark.createDataFrame(
        [("o", "c1", "delivered", None, None, None, None, None), ("o", "c2", "delivered", None, None, None, None, None)],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
        "order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz",
    )
    items = spark.createDataFrame(
        [("o", "1", "p", "s", None, 1.0, 1.0), ("orphan", "1", "p", "s", None, 1.0, 1.0)],
        "order_id string, order_item_id string, product_id string, seller_id string, "
        "shipping_limit_date timestamp_ntz, price double, freight_value double",
    )
    fact = G.fact_sales(orders, items)
    assert sorted(r.customer_id for r in fact.collect()) == ["c1", "c2"]
    assert fact.where(F.col("year").isNotNull()).count() == 0


def test_unmatched_zip_keeps_row_with_null_location(spark):
    customers = spark.createDataFrame(
        [("c", "u", "99999", "sao paulo", "SP")],
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string",
    )
    zips = spark.createDataFrame([("01310", "1", "2", "x", "SP")], "zip_code string, lat string, lng string, city string, state string")
    row = G.dim_customers(customers, zips).first()
    assert (row.zip_code, row.city, row.state, row.lat, row.lng) == ("99999", None, None, None, None)


def test_representative_is_a_whole_row(spark):
    df = spark.createDataFrame([("z", "1", "9"), ("z", "2", "3")], "zip string, lat string, lng string")
    assert [tuple(r) for r in group_representative(df, ["zip"], ["lat", "lng"]).collect()] == [("z", "1", "9")]
