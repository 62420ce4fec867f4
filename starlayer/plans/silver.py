"""Silver: typed, filtered, deduplicated versions of the nine raw tables.

Each table has a *prepare* step (parse, filter, join: everything before the key) and then the shared
key step, :func:`starlayer.operators.cleaning.enforce_key`. Keeping the two apart lets jobs count rows
on both sides of the key step, and lets streaming reuse the prepare step per batch.

Ordering rules that matter for results:

- casts come before filters, and filters before the key step, so a valid repeat beats an invalid one
  and keys compare after parsing ('1' and '01' are one payment sequence number);
- among rows sharing a key the one with the smallest other columns wins (ascending, NULLs last, NaN
  last), so the result never depends on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlayer.functions import normalize_city, parse_double, parse_int, parse_timestamp
from starlayer.operators.cleaning import enforce_key, filter_id_format, filter_non_negative
from starlayer.operators.joins import lookup_join
from starlayer.plans import tables as T
from starlayer.spec import TableSpec

ORDER_TIMES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
PRODUCT_MEASURES = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)


def prepare_orders(orders: DataFrame) -> DataFrame:
    """Parse the five lifecycle times; a bad time becomes NULL and the row stays."""
    return orders.select(
        "order_id",
        "customer_id",
        "order_status",
        *[parse_timestamp(c).alias(c) for c in ORDER_TIMES],
    )


def prepare_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Replace the Portuguese category by its English name (exact match, no fallback) and parse the
    seven measures. A name with two English names fans out here; the key step keeps the smaller."""
    names = translation.select(
        F.col("product_category_name").alias("__category_pt"),
        F.col("product_category_name_english").alias("category"),
    )
    joined = lookup_join(products, names, "product_category_name", "__category_pt")
    return joined.select(
        "product_id",
        "category",
        *[parse_int(c).alias(c) for c in PRODUCT_MEASURES],
    )


def prepare_order_items(items: DataFrame) -> DataFrame:
    """Price and freight to double, shipping limit to timestamp, then keep price >= 0."""
    typed = items.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        parse_timestamp("shipping_limit_date").alias("shipping_limit_date"),
        parse_double("price").alias("price"),
        parse_double("freight_value").alias("freight_value"),
    )
    return filter_non_negative(typed, "price")


def prepare_order_payments(payments: DataFrame) -> DataFrame:
    """Value to double, sequence and installments to int, then keep value >= 0."""
    typed = payments.select(
        "order_id",
        parse_int("payment_sequential").alias("payment_sequential"),
        "payment_type",
        parse_int("payment_installments").alias("payment_installments"),
        parse_double("payment_value").alias("payment_value"),
    )
    return filter_non_negative(typed, "payment_value")


def prepare_order_reviews(reviews: DataFrame) -> DataFrame:
    """Score to int (no range check), both dates to timestamps, keep well-formed review ids."""
    typed = reviews.select(
        "review_id",
        "order_id",
        parse_int("review_score").alias("review_score"),
        "review_comment_title",
        "review_comment_message",
        parse_timestamp("review_creation_date").alias("review_creation_date"),
        parse_timestamp("review_answer_timestamp").alias("review_answer_timestamp"),
    )
    return filter_id_format(typed, "review_id")


def _normalized(df: DataFrame, spec: TableSpec, city: str) -> DataFrame:
    return df.select(*[normalize_city(c).alias(c) if c == city else F.col(c) for c in spec.columns])


def prepare_customers(customers: DataFrame) -> DataFrame:
    return _normalized(customers, T.CUSTOMERS, "customer_city")


def prepare_sellers(sellers: DataFrame) -> DataFrame:
    return _normalized(sellers, T.SELLERS, "seller_city")


def prepare_geolocation(geolocation: DataFrame) -> DataFrame:
    """Normalise the city, so rows differing only in its spelling collapse in the key step."""
    return _normalized(geolocation, T.GEOLOCATION, "geolocation_city")


def prepare_category_translation(translation: DataFrame) -> DataFrame:
    return translation.select(*T.CATEGORY_TRANSLATION.columns)


@dataclass(frozen=True)
class SilverTable:
    """How one silver table is made: its spec, the raw tables it reads and its prepare step."""

    spec: TableSpec
    inputs: tuple[str, ...]
    prepare: Callable[..., DataFrame]

    @property
    def name(self) -> str:
        return self.spec.name

    def prepared(self, raw: Mapping[str, DataFrame]) -> DataFrame:
        return self.prepare(*[raw[n] for n in self.inputs])

    def clean(self, raw: Mapping[str, DataFrame]) -> DataFrame:
        return enforce_key(self.prepared(raw), self.spec.key)


SILVER_TABLES: tuple[SilverTable, ...] = (
    SilverTable(T.ORDERS, ("order_headers",), prepare_orders),
    SilverTable(T.PRODUCTS, ("products", "category_name_translate"), prepare_products),
    SilverTable(T.ORDER_ITEMS, ("order_items",), prepare_order_items),
    SilverTable(T.ORDER_PAYMENTS, ("order_payments",), prepare_order_payments),
    SilverTable(T.ORDER_REVIEWS, ("order_reviews",), prepare_order_reviews),
    SilverTable(T.CUSTOMERS, ("customers",), prepare_customers),
    SilverTable(T.GEOLOCATION, ("geolocation",), prepare_geolocation),
    SilverTable(T.SELLERS, ("sellers",), prepare_sellers),
    SilverTable(T.CATEGORY_TRANSLATION, ("category_name_translate",), prepare_category_translation),
)
SILVER_BY_NAME: dict[str, SilverTable] = {s.name: s for s in SILVER_TABLES}


def clean_orders(orders: DataFrame) -> DataFrame:
    return enforce_key(prepare_orders(orders), T.ORDERS.key)


def clean_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    return enforce_key(prepare_products(products, translation), T.PRODUCTS.key)


def clean_order_items(items: DataFrame) -> DataFrame:
    return enforce_key(prepare_order_items(items), T.ORDER_ITEMS.key)


def clean_order_payments(payments: DataFrame) -> DataFrame:
    return enforce_key(prepare_order_payments(payments), T.ORDER_PAYMENTS.key)


def clean_order_reviews(reviews: DataFrame) -> DataFrame:
    return enforce_key(prepare_order_reviews(reviews), T.ORDER_REVIEWS.key)


def clean_customers(customers: DataFrame) -> DataFrame:
    return enforce_key(prepare_customers(customers), T.CUSTOMERS.key)


def clean_sellers(sellers: DataFrame) -> DataFrame:
    return enforce_key(prepare_sellers(sellers), T.SELLERS.key)


def clean_geolocation(geolocation: DataFrame) -> DataFrame:
    return enforce_key(prepare_geolocation(geolocation), None)


def clean_category_translation(translation: DataFrame) -> DataFrame:
    return enforce_key(prepare_category_translation(translation), None)
