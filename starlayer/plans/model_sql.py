"""Cross-check SQL (DuckDB dialect) for the silver and gold tables, over the raw tables as views.

These state what the Spark code computes in a second, independent form; tests run both and compare.
The CTE blocks are shared by the cross-check SQL of the reports (see ``reports_sql``).
"""

from __future__ import annotations

# Accepted text forms, the same patterns the Spark parsers use.
_TS = "[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?)?"
_INT = "([+-]?[0-9]+)([.][0-9]+)?"
_DOUBLE = "(?i)[+-]?(nan|inf|infinity|([0-9]+([.][0-9]*)?|[.][0-9]+)(e[+-]?[0-9]+)?)"


def _ts(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}, ' '), '{_TS}') THEN TRY_CAST(trim({c}, ' ') AS TIMESTAMP) END"


def _int(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({c}, ' '), '{_INT}') "
        f"THEN TRY_CAST(regexp_extract(trim({c}, ' '), '^([+-]?[0-9]+)', 1) AS INTEGER) END"
    )


def _double(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}, ' '), '{_DOUBLE}') THEN TRY_CAST(trim({c}, ' ') AS DOUBLE) END"


def _city(c: str) -> str:
    return f"lower(trim(translate({c}, 'áéíóúÁÉÍÓÚãõÃÕâêîôûÂÊÎÔÛçÇ', 'aeiouAEIOUaoAOaeiouAEIOUcC'), ' '))"


def _cents(c: str) -> str:
    return f"CASE WHEN isfinite({c}) THEN CAST({c} AS DECIMAL(28,2)) END"


def exact_sum_sql(c: str) -> str:
    """Sum of finite amounts exact to the cent, as double."""
    return f"CAST(sum({_cents(c)}) AS DOUBLE)"


SILVER_CTES = f"""
silver_orders AS (
  SELECT * FROM (
    SELECT order_id, customer_id, order_status,
      {_ts('order_purchase_timestamp')} AS order_purchase_timestamp,
      {_ts('order_approved_at')} AS order_approved_at,
      {_ts('order_delivered_carrier_date')} AS order_delivered_carrier_date,
      {_ts('order_delivered_customer_date')} AS order_delivered_customer_date,
      {_ts('order_estimated_delivery_date')} AS order_estimated_delivery_date
    FROM order_headers) t
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, customer_id ORDER BY
    order_status NULLS LAST, order_purchase_timestamp NULLS LAST, order_approved_at NULLS LAST,
    order_delivered_carrier_date NULLS LAST, order_delivered_customer_date NULLS LAST,
    order_estimated_delivery_date NULLS LAST) = 1
),
silver_products AS (
  SELECT * FROM (
    SELECT p.product_id, t.product_category_name_english AS category,
      {_int('p.product_name_lenght')} AS product_name_lenght,
      {_int('p.product_description_lenght')} AS product_description_lenght,
      {_int('p.product_photos_qty')} AS product_photos_qty,
      {_int('p.product_weight_g')} AS product_weight_g,
      {_int('p.product_length_cm')} AS product_length_cm,
      {_int('p.product_height_cm')} AS product_height_cm,
      {_int('p.product_width_cm')} AS product_width_cm
    FROM products p LEFT JOIN category_name_translate t
      ON p.product_category_name = t.product_category_name) t
  WHERE product_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY
    category NULLS LAST, product_name_lenght NULLS LAST, product_description_lenght NULLS LAST,
    product_photos_qty NULLS LAST, product_weight_g NULLS LAST, product_length_cm NULLS LAST,
    product_height_cm NULLS LAST, product_width_cm NULLS LAST) = 1
),
silver_order_items AS (
  SELECT * FROM (
    SELECT order_id, order_item_id, product_id, seller_id,
      {_ts('shipping_limit_date')} AS shipping_limit_date,
      {_double('price')} AS price,
      {_double('freight_value')} AS freight_value
    FROM order_items) t
  WHERE price >= 0 AND order_id IS NOT NULL AND order_item_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY
    product_id NULLS LAST, seller_id NULLS LAST, shipping_limit_date NULLS LAST,
    price NULLS LAST, freight_value NULLS LAST) = 1
),
silver_order_payments AS (
  SELECT * FROM (
    SELECT order_id,
      {_int('payment_sequential')} AS payment_sequential,
      payment_type,
      {_int('payment_installments')} AS payment_installments,
      {_double('payment_value')} AS payment_value
    FROM order_payments) t
  WHERE payment_value >= 0 AND order_id IS NOT NULL AND payment_sequential IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY
    payment_type NULLS LAST, payment_installments NULLS LAST, payment_value NULLS LAST) = 1
),
silver_order_reviews AS (
  SELECT * FROM (
    SELECT review_id, order_id,
      {_int('review_score')} AS review_score,
      review_comment_title, review_comment_message,
      {_ts('review_creation_date')} AS review_creation_date,
      {_ts('review_answer_timestamp')} AS review_answer_timestamp
    FROM order_reviews) t
  WHERE regexp_full_match(review_id, '[0-9a-f]{{32}}')
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY
    order_id NULLS LAST, review_score NULLS LAST, review_comment_title NULLS LAST,
    review_comment_message NULLS LAST, review_creation_date NULLS LAST,
    review_answer_timestamp NULLS LAST) = 1
),
silver_customers AS (
  SELECT * FROM (
    SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
      {_city('customer_city')} AS customer_city, customer_state
    FROM customers) t
  WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, customer_unique_id ORDER BY
    customer_zip_code_prefix NULLS LAST, customer_city NULLS LAST, customer_state NULLS LAST) = 1
),
silver_sellers AS (
  SELECT * FROM (
    SELECT seller_id, seller_zip_code_prefix, {_city('seller_city')} AS seller_city, seller_state
    FROM sellers) t
  WHERE seller_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY
    seller_zip_code_prefix NULLS LAST, seller_city NULLS LAST, seller_state NULLS LAST) = 1
),
silver_geolocation AS (
  SELECT DISTINCT * FROM (
    SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng,
      {_city('geolocation_city')} AS geolocation_city, geolocation_state
    FROM geolocation) t
  WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_lat IS NOT NULL
    AND geolocation_lng IS NOT NULL AND geolocation_city IS NOT NULL AND geolocation_state IS NOT NULL
),
silver_category_translation AS (
  SELECT DISTINCT product_category_name, product_category_name_english
  FROM category_name_translate
  WHERE product_category_name IS NOT NULL AND product_category_name_english IS NOT NULL
)"""

GOLD_CTES = """
zip_locations AS (
  SELECT geolocation_zip_code_prefix AS zip_code, geolocation_lat AS lat, geolocation_lng AS lng,
    geolocation_city AS city, geolocation_state AS state
  FROM silver_geolocation
  QUALIFY row_number() OVER (PARTITION BY geolocation_zip_code_prefix
    ORDER BY geolocation_lat, geolocation_lng, geolocation_city, geolocation_state) = 1
),
dim_products AS (
  SELECT product_id, category, product_name_lenght, product_description_lenght, product_photos_qty,
    product_weight_g, product_length_cm, product_height_cm, product_width_cm
  FROM silver_products
),
dim_customers AS (
  SELECT c.customer_id, c.customer_unique_id, c.customer_zip_code_prefix AS zip_code,
    z.city, z.state, z.lat, z.lng
  FROM silver_customers c LEFT JOIN zip_locations z ON c.customer_zip_code_prefix = z.zip_code
),
dim_sellers AS (
  SELECT s.seller_id, s.seller_zip_code_prefix AS zip_code, z.city, z.state, z.lat, z.lng
  FROM silver_sellers s LEFT JOIN zip_locations z ON s.seller_zip_code_prefix = z.zip_code
),
fact_sales AS (
  SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, o.customer_id, i.price,
    i.freight_value, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
    o.order_delivered_carrier_date, o.order_delivered_customer_date,
    o.order_estimated_delivery_date,
    CAST(o.order_purchase_timestamp AS DATE) AS order_date,
    CAST(year(o.order_purchase_timestamp) AS INTEGER) AS year,
    CAST(month(o.order_purchase_timestamp) AS INTEGER) AS month,
    CAST(dayofweek(o.order_purchase_timestamp) + 1 AS INTEGER) AS weekday
  FROM silver_order_items i JOIN silver_orders o ON i.order_id = o.order_id
),
fact_reviews AS (
  SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
    review_creation_date, review_answer_timestamp
  FROM silver_order_reviews
),
fact_payments AS (
  SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value
  FROM silver_order_payments
),
customer_state AS (
  SELECT customer_id, min(upper(trim(customer_state, ' '))) AS state
  FROM silver_customers GROUP BY customer_id
),
customer_person AS (
  SELECT customer_id, min(customer_unique_id) AS person
  FROM silver_customers GROUP BY customer_id
)"""


def over_model(select: str) -> str:
    """A full statement: the silver and gold CTEs, then ``select``."""
    body = select.lstrip()
    if body[:14].upper() == "WITH RECURSIVE":
        return f"WITH RECURSIVE {SILVER_CTES},{GOLD_CTES},\n{body[14:].lstrip()}"
    if body[:4].upper() == "WITH":
        return f"WITH {SILVER_CTES},{GOLD_CTES},\n{body[4:].lstrip()}"
    return f"WITH {SILVER_CTES},{GOLD_CTES}\n{body}"


SILVER_ORDERS_SQL = over_model("SELECT * FROM silver_orders")
SILVER_PRODUCTS_SQL = over_model("SELECT * FROM silver_products")
SILVER_ORDER_ITEMS_SQL = over_model("SELECT * FROM silver_order_items")
SILVER_ORDER_PAYMENTS_SQL = over_model("SELECT * FROM silver_order_payments")
SILVER_ORDER_REVIEWS_SQL = over_model("SELECT * FROM silver_order_reviews")
SILVER_CUSTOMERS_SQL = over_model("SELECT * FROM silver_customers")
SILVER_SELLERS_SQL = over_model("SELECT * FROM silver_sellers")
SILVER_GEOLOCATION_SQL = over_model("SELECT * FROM silver_geolocation")
SILVER_CATEGORY_TRANSLATION_SQL = over_model("SELECT * FROM silver_category_translation")
ZIP_LOCATIONS_SQL = over_model("SELECT * FROM zip_locations")
DIM_PRODUCTS_SQL = over_model("SELECT * FROM dim_products")
DIM_CUSTOMERS_SQL = over_model("SELECT * FROM dim_customers")
DIM_SELLERS_SQL = over_model("SELECT * FROM dim_sellers")
FACT_SALES_SQL = over_model("SELECT * FROM fact_sales")
FACT_REVIEWS_SQL = over_model("SELECT * FROM fact_reviews")
FACT_PAYMENTS_SQL = over_model("SELECT * FROM fact_payments")
DIM_DATES_SQL = over_model(
    """SELECT d AS date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
  CAST(day(d) AS INTEGER) AS day, CAST(dayofweek(d) + 1 AS INTEGER) AS weekday
FROM (
  SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d
  FROM (SELECT min(CAST(order_purchase_timestamp AS DATE)) AS lo,
               max(CAST(order_purchase_timestamp AS DATE)) AS hi FROM silver_orders) b
  WHERE lo IS NOT NULL) days"""
)
SALES_ROLLUP_SQL = over_model(
    f"""SELECT f.year, f.month, p.category, count(*) AS n_items, {exact_sum_sql('f.price')} AS revenue
FROM fact_sales f LEFT JOIN dim_products p ON f.product_id = p.product_id
GROUP BY f.year, f.month, p.category"""
)
FACT_SALES_PARTITIONED_WRITE_SQL = over_model(
    "SELECT year, month, count(*) AS n_rows FROM fact_sales GROUP BY year, month"
)

SALES_OVERVIEW_SQL = over_model("""SELECT f.order_id, f.order_item_id, f.customer_id, f.order_status, f.order_date, f.price,
  p.category, c.state AS customer_state, s.state AS seller_state,
  (SELECT CAST(sum(CAST(y.payment_value AS DECIMAL(18,2))) AS DOUBLE) FROM fact_payments y
   WHERE y.order_id = f.order_id AND isfinite(y.payment_value)) AS paid_total,
  (SELECT avg(r.review_score) FROM fact_reviews r WHERE r.order_id = f.order_id) AS avg_review_score
FROM fact_sales f
LEFT JOIN dim_products p ON p.product_id = f.product_id
LEFT JOIN dim_sellers s ON s.seller_id = f.seller_id
LEFT JOIN (SELECT * FROM dim_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_unique_id) = 1) c
  ON c.customer_id = f.customer_id""")
