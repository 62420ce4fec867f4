"""Laws of the cleaning and merge steps, and plan shapes of every query."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starlayer.functions import parse_int
from starlayer.plans import layers, quality, reports
from starlayer.plans.commerce import Commerce
from starlayer.plans.silver import SILVER_TABLES, clean_orders
from starlayer.plans.tables import ORDERS
from starlayer.sources.raw import as_text
from starlayer.streaming.jobs import read_upserted_orders, start_order_upsert
from starlayer.streaming.sources import export_stream


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("table", SILVER_TABLES, ids=[t.name for t in SILVER_TABLES])
def test_silver_ignores_row_order_and_partitioning(spark, data_dir, table):
    model = Commerce(spark, f"{data_dir}/odd")
    raw = {n: model.raw(n) for n in table.inputs}
    shuffled = {n: df.repartition(7, F.rand(11)).orderBy(F.rand(5)) for n, df in raw.items()}
    assert _same(table.clean(raw), table.clean(shuffled))


def test_silver_orders_is_idempotent(spark, data_dir):
    silver = Commerce(spark, f"{data_dir}/odd").silver("order_headers")
    again = clean_orders(as_text(silver).select(*ORDERS.columns))
    assert _same(silver, again)


def _python_int(text):
    m = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]+)?", text.strip(" "))
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**31) <= v < 2**31 else None


@settings(max_examples=40, deadline=None)
@given(st.lists(st.from_regex(r"\A[ ]?[+-]?[0-9]{0,11}(\.[0-9]{0,2})?[ ]?\Z") | st.text(max_size=6), max_size=20))
def test_parse_int_matches_its_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = [r[0] for r in df.select(parse_int("x")).collect()]
    assert got == [_python_int(t) for t in texts]


def test_merged_order_stream_equals_silver_whatever_the_batches(spark, data_dir, tmp_path):
    raw = spark.read.parquet(f"{data_dir}/odd/order_headers.parquet")
    landing, table, checkpoint = (str(tmp_path / p) for p in ("landing", "orders", "checkpoint"))
    for part in raw.randomSplit([0.5, 0.3, 0.2], seed=3):
        part.write.mode("append").parquet(landing)
        for _ in range(2):
            start_order_upsert(export_stream(spark, landing, ORDERS), table, checkpoint).awaitTermination()
    merged = read_upserted_orders(spark, table)
    assert merged.schema.simpleString() == clean_orders(raw).schema.simpleString()
    assert _same(merged, clean_orders(raw))


LAZY_QUERIES = [
    layers.zip_locations,
    layers.sales_rollup,
    quality.row_audit,
    quality.referential_orphans,
    reports.monthly_revenue_by_state,
    reports.seller_scorecard,
    reports.price_outliers,
    reports.product_pair_counts,
    reports.customer_rfm,
    reports.cohort_retention,
    reports.review_word_counts,
    reports.payment_reconciliation,
    reports.delivery_time_percentiles,
    reports.seller_customer_distance,
    reports.sales_by_state_category_rollup,
]


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=[q.__name__ for q in LAZY_QUERIES])
def test_plans_have_no_python_udf_or_cartesian_product(spark, data_dir, query):
    df = query(spark, f"{data_dir}/sf0.001")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    plan = out.getvalue()
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan
