"""Declared schemas of the silver and gold tables, checked before every write."""

from __future__ import annotations

_TIMES = (
    "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
    "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
    "order_estimated_delivery_date timestamp_ntz"
)
_MEASURES = (
    "product_name_lenght int, product_description_lenght int, product_photos_qty int, product_weight_g int, "
    "product_length_cm int, product_height_cm int, product_width_cm int"
)

SILVER = {
    "order_headers": f"order_id string, customer_id string, order_status string, {_TIMES}",
    "products": f"product_id string, category string, {_MEASURES}",
    "order_items": (
        "order_id string, order_item_id string, product_id string, seller_id string, "
        "shipping_limit_date timestamp_ntz, price double, freight_value double"
    ),
    "order_payments": (
        "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value double"
    ),
    "order_reviews": (
        "review_id string, order_id string, review_score int, review_comment_title string, "
        "review_comment_message string, review_creation_date timestamp_ntz, review_answer_timestamp timestamp_ntz"
    ),
    "customers": (
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, "
        "customer_state string"
    ),
    "sellers": "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string",
    "geolocation": (
        "geolocation_zip_code_prefix string, geolocation_lat string, geolocation_lng string, "
        "geolocation_city string, geolocation_state string"
    ),
    "category_name_translate": "product_category_name string, product_category_name_english string",
}

GOLD = {
    "dim_products": SILVER["products"],
    "dim_customers": (
        "customer_id string, customer_unique_id string, zip_code string, city string, state string, lat string, "
        "lng string"
    ),
    "dim_sellers": "seller_id string, zip_code string, city string, state string, lat string, lng string",
    "fact_sales": (
        "order_id string, order_item_id string, product_id string, seller_id string, customer_id string, "
        f"price double, freight_value double, order_status string, {_TIMES}, order_date date, year int, "
        "month int, weekday int"
    ),
    "fact_reviews": SILVER["order_reviews"],
    "fact_payments": SILVER["order_payments"],
    "dim_dates": "date date, year int, month int, day int, weekday int",
}
