"""The nine raw sources of the marketplace export and the keys silver enforces on them."""

from __future__ import annotations

from starlayer.spec import TableSpec

ORDERS = TableSpec(
    "order_headers",
    (
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    key=("order_id", "customer_id"),
)
CUSTOMERS = TableSpec(
    "customers",
    ("customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"),
    key=("customer_id", "customer_unique_id"),
)
ORDER_ITEMS = TableSpec(
    "order_items",
    ("order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"),
    key=("order_id", "order_item_id"),
)
ORDER_PAYMENTS = TableSpec(
    "order_payments",
    ("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"),
    key=("order_id", "payment_sequential"),
)
ORDER_REVIEWS = TableSpec(
    "order_reviews",
    (
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ),
    key=("review_id",),
    multiline=True,
)
PRODUCTS = TableSpec(
    "products",
    (
        "product_id",
        "product_category_name",
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
    key=("product_id",),
)
SELLERS = TableSpec(
    "sellers",
    ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
    key=("seller_id",),
)
GEOLOCATION = TableSpec(
    "geolocation",
    (
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        "geolocation_city",
        "geolocation_state",
    ),
)
CATEGORY_TRANSLATION = TableSpec(
    "category_name_translate",
    ("product_category_name", "product_category_name_english"),
)

# Manifest order: the order in which jobs land and clean the tables.
RAW_TABLES: tuple[TableSpec, ...] = (
    ORDERS,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    PRODUCTS,
    SELLERS,
    GEOLOCATION,
    CATEGORY_TRANSLATION,
)
BY_NAME: dict[str, TableSpec] = {t.name: t for t in RAW_TABLES}


def spec_of(name: str) -> TableSpec:
    """The spec of a raw table; an unknown name is an error, never a silently keyless table."""
    try:
        return BY_NAME[name]
    except KeyError:
        raise KeyError(f"unknown table {name!r}; known: {sorted(BY_NAME)}") from None
