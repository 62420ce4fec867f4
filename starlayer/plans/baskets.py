"""What customers buy together, and how an order's money is divided among its sellers."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.functions import cents, month_of, year_of
from starlayer.plans.commerce import Commerce, over_sources

LEAST_ORDERS = 2
LEAST_SHARE = 1 / 10_000


@over_sources
def basket_size_distribution(m: Commerce) -> DataFrame:
    """Orders per purchase month by number of items and of sellers."""
    orders = m.gold("fact_sales").groupBy("order_id").agg(
        F.count_distinct("order_item_id").alias("n_items"),
        F.count_distinct("seller_id").alias("n_sellers"),
        F.min("order_purchase_timestamp").alias("bought"),
    )
    month = [year_of("bought").alias("year"), month_of("bought").alias("month")]
    return orders.groupBy(*month, "n_items", "n_sellers").agg(F.count(F.lit(1)).alias("n_orders"))


@over_sources
def seller_settlement(m: Commerce) -> DataFrame:
    """Monthly statement per seller: what it charged and its part of what customers paid.

    Items are first added up per order and seller, so the shares are computed on one row for each of a
    seller's orders. A share is the order's payments times the seller's part of the order's charges, or of
    its items if nothing was charged."""
    zero = F.lit(0).cast("decimal(28,2)")
    charge = F.coalesce(cents("price"), zero) + F.coalesce(cents("freight_value"), zero)
    parts = m.silver("order_items").groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.sum(charge).alias("charged")
    )
    whole = parts.groupBy("order_id").agg(F.sum("n_items").alias("order_items"), F.sum("charged").alias("order_charged"))
    paid = m.silver("order_payments").groupBy("order_id").agg(F.sum(cents("payment_value")).alias("paid"))
    bought = m.silver("order_headers").groupBy("order_id").agg(F.min("order_purchase_timestamp").alias("bought"))
    share = F.when(F.col("order_charged") != 0, F.col("charged").cast("double") / F.col("order_charged").cast("double")).otherwise(
        F.col("n_items") / F.col("order_items")
    )
    rows = parts.join(whole, "order_id").join(paid, "order_id", "left").join(bought, "order_id", "left")
    received = F.coalesce(F.col("paid").cast("double"), F.lit(0.0)) * share
    # Millionths of a cent in a decimal: the sum does not depend on the order of the rows.
    return rows.groupBy("seller_id", year_of("bought").alias("year"), month_of("bought").alias("month")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("n_items").cast("bigint").alias("n_items"),
        F.sum("charged").cast("double").alias("charged"),
        F.sum(received.cast("decimal(38,10)")).cast("double").alias("received"),
    )


def association_rules(baskets: DataFrame, least_orders: int = LEAST_ORDERS, least_share: float = LEAST_SHARE) -> DataFrame:
    """Rules over frequent sets of ``items`` (an array of distinct texts per basket): ``antecedent,
    consequent, n_orders, confidence, lift``.

    Spark's parallel FP-growth finds the sets; every set of two or more gives a rule for each of its
    items. All parts of a frequent set are frequent too, so the counts that a rule needs are joined from
    the found sets."""
    baskets = baskets.where(F.size("items") > 0).select("items").persist()
    try:
        total = baskets.count()
        if total == 0:
            return baskets.sparkSession.createDataFrame(
                [], "antecedent array<string>, consequent string, n_orders bigint, confidence double, lift double"
            )
        # Half an order below the limit, so that rounding in the share can't exclude a set at the limit.
        least = max(least_orders, -(-total // round(1 / least_share)))
        found = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / total).fit(baskets).freqItemsets
        sets = found.select(F.array_sort("items").alias("items"), F.col("freq").alias("n_orders")).checkpoint()
    finally:
        baskets.unpersist()
    rules = sets.where(F.size("items") > 1).select("items", "n_orders", F.explode("items").alias("consequent"))
    rules = rules.withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    given = sets.select(F.col("items").alias("antecedent"), F.col("n_orders").alias("n_given"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("n_orders").alias("n_consequent"))
    confidence = F.col("n_orders") / F.col("n_given")
    return rules.join(given, "antecedent").join(single, "consequent").select(
        "antecedent",
        "consequent",
        "n_orders",
        confidence.alias("confidence"),
        (confidence / (F.col("n_consequent") / F.lit(total))).alias("lift"),
    )


@over_sources
def basket_rules(m: Commerce) -> DataFrame:
    """Product categories bought together, and how strongly some of them point to another."""
    categories = m.gold("dim_products").select("product_id", "category").where(F.col("category").isNotNull())
    bought = m.gold("fact_sales").select("order_id", "product_id").join(categories, "product_id")
    return association_rules(bought.groupBy("order_id").agg(F.collect_set("category").alias("items")))
