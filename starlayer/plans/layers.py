"""Silver and gold tables over a folder of raw sources, each written to the lake and read back.

Each function takes ``(spark, source_root)``: it cleans or models the raw tables under
``source_root``, writes the result as a new version in that source's lake (under the session's shared
``spark.checkpoint.dir``) and returns it. :func:`source_lake` reads the newest version of each table;
frames returned earlier stay readable. Silver writes log rows read, rows before the key step and rows out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.plans import gold as G
from starlayer.plans import schemas
from starlayer.plans.commerce import Commerce, over_sources
from starlayer.plans.jobs import write_silver_table
from starlayer.plans.timelines import customer_addresses
from starlayer.sources.versions import VersionedLake
from starlayer.sources.workdir import lake_root


def source_lake(spark: SparkSession, source_root: str) -> VersionedLake:
    """The lake that belongs to one folder of raw sources."""
    return VersionedLake(spark, lake_root(spark, source_root))


def _publish_silver(spark: SparkSession, source_root: str, name: str) -> DataFrame:
    lake = source_lake(spark, source_root)
    write_silver_table(Commerce(spark, source_root), lake, name)
    return lake.read("silver", name)


def _publish_gold(spark: SparkSession, source_root: str, name: str) -> DataFrame:
    lake = source_lake(spark, source_root)
    lake.write("gold", name, Commerce(spark, source_root).gold(name), schema=schemas.GOLD[name])
    return lake.read("gold", name)


def silver_orders(spark: SparkSession, source_root: str) -> DataFrame:
    return _publish_silver(spark, source_root, "order_headers")


def silver_products(spark: SparkSession, source_root: str) -> DataFrame:
    return _publish_silver(spark, source_root, "products")


def silver_order_items(spark: SparkSession, source_root: str) -> DataFrame:
    return _publish_silver(spark, source_root, "order_items")


def silver_order_payments(spark: SparkSession, source_root: str) -> DataFrame:
    return _publish_silver(spark, source_root, "order_payments")


def silver_order_reviews(spark: SparkSession, source_root: str) -> DataFrame:
    return _publish_silver(spark, source_root, "order_reviews")


def silver_customers(spark: SparkSession, source_root: str) -> DataFrame:
    return _publish_silver(spark, source_root, "customers")


def silver_sellers(spark: SparkSession, source_root: str) -> DataFrame:
    return _publish_silver(spark, source_root, "sellers")


def silver_geolocation(spark: SparkSession, source_root: str) -> DataFrame:
    return _publish_silver(spark, source_root, "geolocation")


def silver_category_translation(spark: SparkSession, source_root: str) -> DataFrame:
    return _publish_silver(spark, source_root, "category_name_translate")


def dim_products(spark: SparkSession, source_root: str) -> DataFrame:
    return _publish_gold(spark, source_root, "dim_products")


def dim_customers(spark: SparkSession, source_root: str) -> DataFrame:
    return _publish_gold(spark, source_root, "dim_customers")


def dim_sellers(spark: SparkSession, source_root: str) -> DataFrame:
    return _publish_gold(spark, source_root, "dim_sellers")


def fact_sales(spark: SparkSession, source_root: str) -> DataFrame:
    return _publish_gold(spark, source_root, "fact_sales")


def fact_reviews(spark: SparkSession, source_root: str) -> DataFrame:
    return _publish_gold(spark, source_root, "fact_reviews")


def fact_payments(spark: SparkSession, source_root: str) -> DataFrame:
    return _publish_gold(spark, source_root, "fact_payments")


def customer_address_history(spark: SparkSession, source_root: str) -> DataFrame:
    """Where each person lived, by zip prefix, and from when to when."""
    lake = source_lake(spark, source_root)
    lake.write("gold", "customer_address_history", customer_addresses(Commerce(spark, source_root)))
    return lake.read("gold", "customer_address_history")


def dim_dates(spark: SparkSession, source_root: str) -> DataFrame:
    return _publish_gold(spark, source_root, "dim_dates")


@over_sources
def zip_locations(model: Commerce) -> DataFrame:
    """One representative location per zip prefix (lazy; not written)."""
    return model.zip_locations()


@over_sources
def sales_rollup(model: Commerce) -> DataFrame:
    """Item count and revenue by purchase year, month and product category (lazy; not written)."""
    return G.sales_rollup(model.gold("fact_sales"), model.gold("dim_products"))


def quality_report(spark: SparkSession, source_root: str) -> DataFrame:
    """Rule violations of the raw tables, written as ``reports/quality_report`` and read back."""
    from starlayer.plans.quality import quality_report_of

    lake = source_lake(spark, source_root)
    lake.write("reports", "quality_report", quality_report_of(Commerce(spark, source_root)))
    return lake.read("reports", "quality_report")


def reject_quarantine(spark: SparkSession, source_root: str) -> DataFrame:
    """Raw rows that silver cleaning removes, with the reason, written beside silver and read back."""
    from starlayer.plans.quality import reject_quarantine_of

    lake = source_lake(spark, source_root)
    lake.write("quarantine", "silver_rejects", reject_quarantine_of(Commerce(spark, source_root)))
    return lake.read("quarantine", "silver_rejects")


def fact_sales_partitioned_write(spark: SparkSession, source_root: str) -> DataFrame:
    """Write the sales fact partitioned by year and month; return rows per partition.

    The rows are rebalanced on (year, month) before the write, which lets adaptive execution split a
    heavy month across several writers and merge light ones, instead of one task per month or one
    file per month per task. NULL year and month land in their own (default) partition."""

    lake = source_lake(spark, source_root)
    fact = Commerce(spark, source_root).gold("fact_sales").hint("rebalance", "year", "month")
    lake.write("gold", "fact_sales_by_month", fact, ["year", "month"], schemas.GOLD["fact_sales"])
    return lake.read("gold", "fact_sales_by_month").groupBy("year", "month").agg(F.count(F.lit(1)).alias("n_rows"))
