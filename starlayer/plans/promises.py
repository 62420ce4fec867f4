"""The delivery date to promise when an order is placed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.functions import date_of
from starlayer.plans.commerce import Commerce, over_sources
from starlayer.plans.models import CUTOFF
from starlayer.plans.reports import customer_states
from starlayer.plans.timelines import order_times

KEPT = 0.95
#: A route needs this many delivered orders to speak for itself: its slowest twentieth then has ten.
LEAST_ORDERS = 200
#: Promised where no delivery has been seen yet.
UNKNOWN_DAYS = 30
#: From the most particular to the most general; the last holds all orders.
LEVELS = (("customer_state", "seller_state"), ("customer_state",), ())


def _routes(m: Commerce) -> DataFrame:
    """``order_id, customer_state, seller_state``: from the order's first seller to its first customer record."""
    customers = m.silver("order_headers").groupBy("order_id").agg(F.min("customer_id").alias("customer_id"))
    to = customers.join(customer_states(m.silver("customers")), "customer_id", "left").select("order_id", F.col("state").alias("customer_state"))
    first_seller = m.silver("order_items").groupBy("order_id").agg(F.min("seller_id").alias("seller_id"))
    sellers = m.silver("sellers").select("seller_id", F.upper(F.trim("seller_state")).alias("seller_state"))
    return to.join(first_seller.join(sellers, "seller_id"), "order_id", "left").select(
        "order_id", *[F.coalesce(c, F.lit("?")).alias(c) for c in ("customer_state", "seller_state")]
    )


@over_sources
def delivery_promise_model(m: Commerce) -> DataFrame:
    """For each order purchased since the cut-off, a date by which ``KEPT`` of such orders arrive.

    The days are those within which that share of the earlier orders on the same route arrived; on a route with few
    of them, of all orders to the same state, or of all orders. Days are whole numbers, so each level is a small
    count and nothing is sorted. The shop's own estimate is not used."""
    orders = order_times(m).join(_routes(m), "order_id")
    bought = date_of("order_purchase_timestamp")
    taken = F.greatest(F.date_diff(date_of("order_delivered_customer_date"), bought), F.lit(0))
    known = orders.where(F.col("order_purchase_timestamp") < F.lit(CUTOFF).cast("timestamp_ntz")).withColumn("taken", taken).where("taken IS NOT NULL")

    def with_level(rows: DataFrame, level: int) -> DataFrame:
        keys, name = list(LEVELS[level]), f"days_{level}"
        days = F.percentile_approx("taken", KEPT).alias(name)
        if not keys:
            return rows.withColumn(name, known.select(days).scalar())
        seen = known.groupBy(*keys).agg(days, F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_ORDERS).drop("n")
        return rows.join(seen, keys, "left")

    later = orders.where(F.col("order_purchase_timestamp") >= F.lit(CUTOFF).cast("timestamp_ntz"))
    rows = reduce(with_level, range(len(LEVELS)), later)
    days = F.coalesce(*[f"days_{i}" for i in range(len(LEVELS))], F.lit(UNKNOWN_DAYS))
    return rows.select("order_id", F.date_add(bought, days).alias("promised_date"))
