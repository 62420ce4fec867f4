"""Gold: the star schema (three dimensions, three facts) plus the date dimension and the sales rollup.

Only ``fact_sales`` carries dimension keys; payments and reviews link to it through ``order_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.functions import cents, date_of, month_of, weekday_of, year_of
from starlayer.operators.aggregates import group_representative
from starlayer.operators.joins import enrich_with_location, header_detail_join

DIM_PRODUCTS_COLUMNS = (
    "product_id",
    "category",
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
FACT_SALES_COLUMNS = (
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "customer_id",
    "price",
    "freight_value",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "order_date",
    "year",
    "month",
    "weekday",
)
FACT_REVIEWS_COLUMNS = (
    "review_id",
    "order_id",
    "review_score",
    "review_comment_title",
    "review_comment_message",
    "review_creation_date",
    "review_answer_timestamp",
)
FACT_PAYMENTS_COLUMNS = ("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value")


def zip_locations(silver_geolocation: DataFrame) -> DataFrame:
    """One location per zip prefix: the whole point with the smallest (lat, lng, city, state) as
    text. Computed once and shared by both location dimensions, so a zip has one location."""
    geo = silver_geolocation.select(
        F.col("geolocation_zip_code_prefix").alias("zip_code"),
        F.col("geolocation_lat").alias("lat"),
        F.col("geolocation_lng").alias("lng"),
        F.col("geolocation_city").alias("city"),
        F.col("geolocation_state").alias("state"),
    )
    return group_representative(geo, ["zip_code"], ["lat", "lng", "city", "state"])


def dim_products(silver_products: DataFrame) -> DataFrame:
    return silver_products.select(*DIM_PRODUCTS_COLUMNS)


def _with_location(df: DataFrame, zip_column: str, zips: DataFrame) -> DataFrame:
    """Left join on the exact zip text; the row count is preserved because ``zips`` has one row per
    zip. The zip table is bounded by the number of distinct prefixes, so it is normally broadcast,
    but only when its measured size allows."""
    return enrich_with_location(df, zip_column, zips)


def dim_customers(silver_customers: DataFrame, zips: DataFrame) -> DataFrame:
    """Each customer record with its zip prefix's location; the customer's own city is not used."""
    joined = _with_location(silver_customers, "customer_zip_code_prefix", zips)
    return joined.select(
        "customer_id",
        "customer_unique_id",
        F.col("customer_zip_code_prefix").alias("zip_code"),
        "city",
        "state",
        "lat",
        "lng",
    )


def dim_sellers(silver_sellers: DataFrame, zips: DataFrame) -> DataFrame:
    joined = _with_location(silver_sellers, "seller_zip_code_prefix", zips)
    return joined.select(
        "seller_id",
        F.col("seller_zip_code_prefix").alias("zip_code"),
        "city",
        "state",
        "lat",
        "lng",
    )


def fact_sales(silver_orders: DataFrame, silver_items: DataFrame) -> DataFrame:
    """One row per order item joined to its order (inner): orphan items and orders without items
    drop out, every status stays, and an order under two customer ids gives its items twice."""
    items = silver_items.drop("shipping_limit_date")
    joined = header_detail_join(items, silver_orders, "order_id")
    ts = F.col("order_purchase_timestamp")
    return joined.withColumns(
        {
            "order_date": date_of(ts),
            "year": year_of(ts),
            "month": month_of(ts),
            "weekday": weekday_of(ts),
        }
    ).select(*FACT_SALES_COLUMNS)


def fact_reviews(silver_reviews: DataFrame) -> DataFrame:
    return silver_reviews.select(*FACT_REVIEWS_COLUMNS)


def fact_payments(silver_payments: DataFrame) -> DataFrame:
    return silver_payments.select(*FACT_PAYMENTS_COLUMNS)


def dim_dates(silver_orders: DataFrame) -> DataFrame:
    """One row per calendar day from the earliest to the latest purchase date, gaps included."""
    d = date_of("order_purchase_timestamp")
    bounds = silver_orders.agg(F.min(d).alias("lo"), F.max(d).alias("hi")).where(F.col("lo").isNotNull())
    days = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
    return days.select(
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        F.dayofweek("date").alias("weekday"),
    )


def sales_rollup(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Item count and revenue by purchase year, month and product category.

    The facts are first reduced to one row per (year, month, product) with partial aggregation, so
    the join to the product dimension sees that many rows, not one per item, and a best-selling
    product cannot skew it. Revenue sums finite prices exactly to the cent; NULL when none.
    """
    per_product = sales.groupBy("year", "month", "product_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum(cents("price")).alias("revenue_cents"),
    )
    categories = products.select("product_id", "category")
    joined = per_product.join(categories, "product_id", "left")
    return joined.groupBy("year", "month", "category").agg(
        F.sum("n_items").cast("bigint").alias("n_items"),
        F.sum("revenue_cents").cast("double").alias("revenue"),
    )
