"""Cross-check SQL (DuckDB dialect) for the reports, over the raw tables as views.

Built on the silver and gold CTEs of ``model_sql``; each statement is written from the report's
definition, independently of the Spark code, and tests compare the two.
"""

from __future__ import annotations

from starlayer.plans.model_sql import exact_sum_sql, over_model

_CENTS0 = "CAST(0 AS DECIMAL(38,2))"


def _secs(a: str, b: str) -> str:
    return f"((epoch_us({b}) - epoch_us({a})) / 1000000.0)"


MONTHLY_REVENUE_BY_STATE_SQL = over_model(
    f"""SELECT f.year, f.month, s.state, count(DISTINCT f.order_id) AS n_orders, count(*) AS n_items,
  {exact_sum_sql('f.price')} AS revenue, {exact_sum_sql('f.freight_value')} AS freight
FROM fact_sales f LEFT JOIN customer_state s ON f.customer_id = s.customer_id
WHERE f.year IS NOT NULL
GROUP BY f.year, f.month, s.state"""
)

RUNNING_REVENUE_BY_DAY_SQL = over_model(
    f"""SELECT order_date, CAST(revenue AS DOUBLE) AS revenue,
  CAST(sum(revenue) OVER (ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
    AS cumulative_revenue
FROM (SELECT order_date, coalesce(sum(CASE WHEN isfinite(price) THEN CAST(price AS DECIMAL(28,2)) END),
             {_CENTS0}) AS revenue
      FROM fact_sales WHERE order_date IS NOT NULL GROUP BY order_date) d"""
)

CATEGORY_GROWTH_MOM_SQL = over_model(
    f"""WITH m AS (
  SELECT p.category, f.year, f.month,
    coalesce(sum(CASE WHEN isfinite(f.price) THEN CAST(f.price AS DECIMAL(28,2)) END), {_CENTS0}) AS revenue
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_id = p.product_id
  WHERE f.year IS NOT NULL GROUP BY p.category, f.year, f.month)
SELECT cur.category, cur.year, cur.month, CAST(cur.revenue AS DOUBLE) AS revenue,
  CAST(prev.revenue AS DOUBLE) AS prev_revenue,
  CASE WHEN prev.revenue <> 0 THEN (CAST(cur.revenue AS DOUBLE) - CAST(prev.revenue AS DOUBLE))
       / CAST(prev.revenue AS DOUBLE) END AS growth
FROM m cur LEFT JOIN m prev
  ON cur.category IS NOT DISTINCT FROM prev.category
 AND prev.year * 12 + prev.month = cur.year * 12 + cur.month - 1"""
)

FREIGHT_SHARE_BY_CATEGORY_SQL = over_model(
    """SELECT p.category, count(*) AS n_items,
  CAST(sum(CAST(f.price AS DECIMAL(28,2))) AS DOUBLE) AS total_price,
  CAST(sum(CAST(f.freight_value AS DECIMAL(28,2))) AS DOUBLE) AS total_freight,
  CASE WHEN sum(CAST(f.price AS DECIMAL(28,2))) <> 0 THEN
    CAST(sum(CAST(f.freight_value AS DECIMAL(28,2))) AS DOUBLE) / CAST(sum(CAST(f.price AS DECIMAL(28,2))) AS DOUBLE)
  END AS freight_share
FROM fact_sales f LEFT JOIN dim_products p ON f.product_id = p.product_id
WHERE isfinite(f.price) AND isfinite(f.freight_value)
GROUP BY p.category"""
)

SELLER_STATE_FLOWS_SQL = over_model(
    f"""SELECT upper(trim(s.seller_state, ' ')) AS seller_state, c.state AS customer_state, count(*) AS n_items,
  CAST(coalesce(sum(CASE WHEN isfinite(f.price) THEN CAST(f.price AS DECIMAL(28,2)) END), {_CENTS0}) AS DOUBLE)
    AS revenue
FROM fact_sales f
LEFT JOIN silver_sellers s ON f.seller_id = s.seller_id
LEFT JOIN customer_state c ON f.customer_id = c.customer_id
GROUP BY 1, 2"""
)

SELLER_SCORECARD_SQL = over_model(
    f"""WITH so AS (
  SELECT seller_id, order_id,
    bool_or(order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL) AS has_times,
    bool_or(order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
            AND CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE)) AS is_late
  FROM fact_sales WHERE seller_id IS NOT NULL GROUP BY seller_id, order_id),
t AS (
  SELECT seller_id, count(DISTINCT order_id) AS n_orders, count(*) AS n_items, {exact_sum_sql('price')} AS revenue
  FROM fact_sales WHERE seller_id IS NOT NULL GROUP BY seller_id),
r AS (
  SELECT seller_id, avg(review_score) AS avg_review_score FROM (
    SELECT DISTINCT so.seller_id, fr.review_id, fr.review_score
    FROM so JOIN fact_reviews fr ON so.order_id = fr.order_id) x
  GROUP BY seller_id),
l AS (
  SELECT seller_id, avg(CASE WHEN is_late THEN 1.0 ELSE 0.0 END) AS late_share
  FROM so WHERE has_times GROUP BY seller_id)
SELECT t.seller_id, t.n_orders, t.n_items, t.revenue, r.avg_review_score, l.late_share
FROM t LEFT JOIN r ON t.seller_id = r.seller_id LEFT JOIN l ON t.seller_id = l.seller_id"""
)

TOP_SELLERS_PER_MONTH_SQL = over_model(
    """SELECT year, month, seller_id, CAST(revenue AS DOUBLE) AS revenue, CAST(rank AS INTEGER) AS rank
FROM (
  SELECT year, month, seller_id, revenue, rank() OVER (PARTITION BY year, month ORDER BY revenue DESC) AS rank
  FROM (SELECT year, month, seller_id,
          sum(CASE WHEN isfinite(price) THEN CAST(price AS DECIMAL(28,2)) END) AS revenue
        FROM fact_sales WHERE year IS NOT NULL AND seller_id IS NOT NULL
        GROUP BY year, month, seller_id) a
  WHERE revenue IS NOT NULL) b
WHERE rank <= 10"""
)

DORMANT_SELLERS_SQL = over_model(
    """WITH d AS (SELECT max(order_date) AS d FROM fact_sales),
last AS (SELECT seller_id, max(order_date) AS last_sale_date FROM fact_sales
         WHERE order_date IS NOT NULL GROUP BY seller_id)
SELECT s.seller_id, l.last_sale_date
FROM silver_sellers s LEFT JOIN last l ON s.seller_id = l.seller_id, d
WHERE l.last_sale_date IS NULL OR l.last_sale_date < d.d - INTERVAL 90 DAY"""
)

PRODUCTS_NEVER_SOLD_SQL = over_model(
    """SELECT p.product_id, p.category FROM dim_products p
WHERE NOT EXISTS (SELECT 1 FROM fact_sales f WHERE f.product_id = p.product_id)"""
)

HEAVY_HITTER_PRODUCTS_SQL = over_model(
    """SELECT product_id, n_items, n_items / total AS share FROM (
  SELECT product_id, count(*) AS n_items, sum(count(*)) OVER () AS total
  FROM fact_sales WHERE product_id IS NOT NULL GROUP BY product_id) x
WHERE n_items / total >= 0.005"""
)

PRICE_OUTLIERS_SQL = over_model(
    """WITH s AS (SELECT * FROM fact_sales WHERE product_id IS NOT NULL AND isfinite(price)),
med AS (SELECT product_id, quantile_cont(price, 0.5) AS median_price FROM s
        GROUP BY product_id HAVING count(*) >= 5)
SELECT s.order_id, s.order_item_id, s.customer_id, s.product_id, s.price, med.median_price,
  CASE WHEN med.median_price <> 0 THEN s.price / med.median_price END AS ratio
FROM s JOIN med ON s.product_id = med.product_id
WHERE s.price > 3 * med.median_price"""
)

PRODUCT_PAIR_COUNTS_SQL = over_model(
    """WITH b AS (SELECT DISTINCT order_id, product_id FROM fact_sales WHERE product_id IS NOT NULL)
SELECT a.product_id AS product_a, c.product_id AS product_b, count(*) AS n_orders
FROM b a JOIN b c ON a.order_id = c.order_id AND a.product_id < c.product_id
GROUP BY 1, 2 HAVING count(*) >= 2"""
)

CATEGORY_REVIEW_SCORES_SQL = over_model(
    """WITH pairs AS (
  SELECT DISTINCT r.review_id, p.category, r.review_score
  FROM fact_reviews r JOIN fact_sales f ON r.order_id = f.order_id
  LEFT JOIN dim_products p ON f.product_id = p.product_id)
SELECT category, count(*) AS n_reviews, avg(review_score) AS avg_score,
  avg(CASE WHEN review_score IS NULL THEN NULL WHEN review_score <= 2 THEN 1.0 ELSE 0.0 END) AS low_share
FROM pairs GROUP BY category"""
)

PAYMENT_MIX_BY_MONTH_SQL = over_model(
    """WITH om AS (SELECT order_id, min(order_purchase_timestamp) AS ts FROM silver_orders
               WHERE order_purchase_timestamp IS NOT NULL GROUP BY order_id),
t AS (SELECT CAST(year(om.ts) AS INTEGER) AS year, CAST(month(om.ts) AS INTEGER) AS month, p.payment_type,
        count(*) AS n_payments,
        sum(CASE WHEN isfinite(p.payment_value) THEN CAST(p.payment_value AS DECIMAL(28,2)) END) AS total
      FROM silver_order_payments p JOIN om ON p.order_id = om.order_id
      GROUP BY 1, 2, 3)
SELECT year, month, payment_type, n_payments, CAST(total AS DOUBLE) AS total_value,
  CASE WHEN sum(total) OVER (PARTITION BY year, month) <> 0 THEN
    CAST(total AS DOUBLE) / CAST(sum(total) OVER (PARTITION BY year, month) AS DOUBLE) END AS value_share
FROM t"""
)

INSTALLMENT_PROFILE_SQL = over_model(
    """SELECT payment_type, payment_installments, count(*) AS n_payments,
  CAST(sum(CASE WHEN isfinite(payment_value) THEN CAST(payment_value AS DECIMAL(28,2)) END) AS DOUBLE) AS total_value,
  CAST(sum(CASE WHEN isfinite(payment_value) THEN CAST(payment_value AS DECIMAL(28,2)) END) AS DOUBLE)
    / count(CASE WHEN isfinite(payment_value) THEN 1 END) AS avg_value
FROM silver_order_payments GROUP BY payment_type, payment_installments"""
)

PAYMENT_RECONCILIATION_SQL = over_model(
    f"""WITH i AS (
  SELECT order_id,
    coalesce(sum(CASE WHEN isfinite(price) THEN CAST(price AS DECIMAL(28,2)) END), {_CENTS0})
    + coalesce(sum(CASE WHEN isfinite(coalesce(freight_value, 0)) THEN CAST(coalesce(freight_value, 0) AS DECIMAL(28,2)) END), {_CENTS0})
      AS items_total
  FROM silver_order_items GROUP BY order_id),
p AS (
  SELECT order_id,
    coalesce(sum(CASE WHEN isfinite(payment_value) THEN CAST(payment_value AS DECIMAL(28,2)) END), {_CENTS0}) AS paid_total
  FROM silver_order_payments GROUP BY order_id),
j AS (
  SELECT coalesce(i.order_id, p.order_id) AS order_id, coalesce(i.items_total, {_CENTS0}) AS items_total,
    coalesce(p.paid_total, {_CENTS0}) AS paid_total
  FROM i FULL OUTER JOIN p ON i.order_id = p.order_id)
SELECT order_id, CAST(items_total AS DOUBLE) AS items_total, CAST(paid_total AS DOUBLE) AS paid_total,
  CAST(paid_total - items_total AS DOUBLE) AS difference, abs(paid_total - items_total) <= 0.01 AS matched
FROM j"""
)

CUSTOMER_RFM_SQL = over_model(
    f"""WITH s AS (SELECT f.*, cp.person FROM fact_sales f JOIN customer_person cp ON f.customer_id = cp.customer_id
             WHERE f.order_date IS NOT NULL),
ref AS (SELECT max(order_date) + INTERVAL 1 DAY AS d FROM s)
SELECT person AS customer_unique_id, CAST(date_diff('day', max(order_date), CAST(any_value(ref.d) AS DATE)) AS INTEGER)
    AS recency_days,
  count(DISTINCT order_id) AS frequency,
  CAST(coalesce(sum(CASE WHEN isfinite(price) THEN CAST(price AS DECIMAL(28,2)) END), {_CENTS0}) AS DOUBLE) AS monetary
FROM s, ref GROUP BY person"""
)

CUSTOMER_ORDER_HISTORY_SQL = over_model(
    f"""WITH po AS (
  SELECT cp.person, o.order_id, min(o.order_purchase_timestamp) AS ts
  FROM silver_orders o JOIN customer_person cp ON o.customer_id = cp.customer_id
  WHERE o.order_purchase_timestamp IS NOT NULL GROUP BY cp.person, o.order_id)
SELECT po.person AS customer_unique_id, min(po.ts) AS first_purchase, max(po.ts) AS last_purchase,
  count(*) AS n_orders, any_value(gaps.avg_gap) AS avg_gap_days
FROM po LEFT JOIN (
  SELECT person, avg({_secs('prev_ts', 'ts')} / 86400.0) AS avg_gap FROM (
    SELECT person, ts, lag(ts) OVER (PARTITION BY person ORDER BY ts) AS prev_ts FROM po) x
  WHERE prev_ts IS NOT NULL GROUP BY person) gaps ON po.person = gaps.person
GROUP BY po.person"""
)

COHORT_RETENTION_SQL = over_model(
    """WITH pm AS (
  SELECT DISTINCT cp.person, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month
  FROM silver_orders o JOIN customer_person cp ON o.customer_id = cp.customer_id
  WHERE o.order_purchase_timestamp IS NOT NULL),
c AS (SELECT person, min(month) AS cohort_month FROM pm GROUP BY person),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, pm.month) AS INTEGER) AS months_after,
  count(*) AS active, any_value(sz.cohort_size) AS cohort_size, count(*) / any_value(sz.cohort_size) AS retention
FROM pm JOIN c ON pm.person = c.person JOIN sz ON c.cohort_month = sz.cohort_month
GROUP BY 1, 2"""
)

DELIVERY_PERFORMANCE_BY_STATE_SQL = over_model(
    f"""SELECT s.state, count(*) AS n_orders,
  CAST(sum(CAST({_secs('o.order_purchase_timestamp', 'o.order_delivered_customer_date')} AS DECIMAL(38,6))) AS DOUBLE)
    / count(*) / 86400.0 AS avg_delivery_days,
  avg(CASE WHEN CAST(o.order_delivered_customer_date AS DATE) > CAST(o.order_estimated_delivery_date AS DATE)
      THEN 1.0 ELSE 0.0 END) AS late_share
FROM silver_orders o LEFT JOIN customer_state s ON o.customer_id = s.customer_id
WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL
  AND o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL
GROUP BY s.state"""
)

DELIVERY_TIME_PERCENTILES_SQL = over_model(
    f"""SELECT s.state, count(*) AS n_orders,
  quantile_cont({_secs('o.order_purchase_timestamp', 'o.order_delivered_customer_date')} / 86400.0, 0.5) AS p50_days,
  quantile_cont({_secs('o.order_purchase_timestamp', 'o.order_delivered_customer_date')} / 86400.0, 0.9) AS p90_days
FROM silver_orders o LEFT JOIN customer_state s ON o.customer_id = s.customer_id
WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL
  AND o.order_delivered_customer_date IS NOT NULL
GROUP BY s.state"""
)

LATE_DELIVERY_ORDERS_SQL = over_model(
    """SELECT o.order_id, o.customer_id, s.state,
  CAST(o.order_estimated_delivery_date AS DATE) AS estimated_date,
  CAST(o.order_delivered_customer_date AS DATE) AS delivered_date,
  CAST(date_diff('day', CAST(o.order_estimated_delivery_date AS DATE), CAST(o.order_delivered_customer_date AS DATE))
       AS INTEGER) AS days_late
FROM silver_orders o LEFT JOIN customer_state s ON o.customer_id = s.customer_id
WHERE CAST(o.order_delivered_customer_date AS DATE) > CAST(o.order_estimated_delivery_date AS DATE)"""
)

ORDER_LIFECYCLE_SQL = over_model(
    f"""SELECT order_id, customer_id,
  {_secs('order_purchase_timestamp', 'order_approved_at')} / 3600.0 AS hours_to_approval,
  {_secs('order_approved_at', 'order_delivered_carrier_date')} / 86400.0 AS days_to_carrier,
  {_secs('order_delivered_carrier_date', 'order_delivered_customer_date')} / 86400.0 AS days_to_customer,
  CAST(date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE))
       AS INTEGER) AS days_vs_estimate,
  coalesce(order_approved_at < order_purchase_timestamp, false)
    OR coalesce(order_delivered_carrier_date < order_approved_at, false)
    OR coalesce(order_delivered_customer_date < order_delivered_carrier_date, false) AS anomaly
FROM silver_orders"""
)

WEEKDAY_HOUR_HEATMAP_SQL = over_model(
    """SELECT CAST(dayofweek(ts) + 1 AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS n_orders
FROM (SELECT DISTINCT order_id, order_purchase_timestamp AS ts FROM silver_orders
      WHERE order_purchase_timestamp IS NOT NULL) x
GROUP BY 1, 2"""
)

ORDER_STATUS_FUNNEL_SQL = over_model(
    """SELECT CAST(year(order_purchase_timestamp) AS INTEGER) AS year, CAST(month(order_purchase_timestamp) AS INTEGER)
    AS month, lower(trim(order_status, ' ')) AS status, count(DISTINCT order_id) AS n_orders
FROM silver_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1, 2, 3"""
)

ORDERS_WITHOUT_ITEMS_SQL = over_model(
    """SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp FROM silver_orders o
WHERE NOT EXISTS (SELECT 1 FROM silver_order_items i WHERE i.order_id = o.order_id)"""
)

_DBL = "(?i)[+-]?(nan|inf|infinity|([0-9]+([.][0-9]*)?|[.][0-9]+)(e[+-]?[0-9]+)?)"


def _dbl(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}, ' '), '{_DBL}') THEN TRY_CAST(trim({c}, ' ') AS DOUBLE) END"


SELLER_CUSTOMER_DISTANCE_SQL = over_model(
    f"""WITH z AS (SELECT zip_code, {_dbl('lat')} AS lat, {_dbl('lng')} AS lng FROM zip_locations),
sl AS (SELECT s.seller_id, z.lat, z.lng FROM silver_sellers s JOIN z ON s.seller_zip_code_prefix = z.zip_code
       WHERE z.lat IS NOT NULL AND z.lng IS NOT NULL),
cz AS (SELECT customer_id, min(customer_zip_code_prefix) AS zip_code FROM silver_customers GROUP BY customer_id),
cl AS (SELECT cz.customer_id, z.lat, z.lng FROM cz JOIN z ON cz.zip_code = z.zip_code
       WHERE z.lat IS NOT NULL AND z.lng IS NOT NULL)
SELECT f.order_id, f.order_item_id, f.customer_id,
  2 * 6371.0 * asin(least(1.0, sqrt(
      pow(sin((radians(cl.lat) - radians(sl.lat)) / 2), 2)
    + cos(radians(sl.lat)) * cos(radians(cl.lat)) * pow(sin((radians(cl.lng) - radians(sl.lng)) / 2), 2)))) AS distance_km,
  f.freight_value, f.price
FROM fact_sales f JOIN sl ON f.seller_id = sl.seller_id JOIN cl ON f.customer_id = cl.customer_id"""
)

REVIEW_RESPONSE_TIME_SQL = over_model(
    f"""SELECT review_score, count(*) AS n_reviews,
  CAST(sum(CAST({_secs('review_creation_date', 'review_answer_timestamp')} AS DECIMAL(38,6))) AS DOUBLE)
    / count(*) / 3600.0 AS avg_hours,
  max({_secs('review_creation_date', 'review_answer_timestamp')} / 3600.0) AS max_hours
FROM silver_order_reviews
WHERE review_creation_date IS NOT NULL AND review_answer_timestamp IS NOT NULL
GROUP BY review_score"""
)

REVIEW_TEXT_STATS_SQL = over_model(
    """SELECT review_score, count(*) AS n_reviews,
  count(CASE WHEN regexp_matches(review_comment_message, '[^ \\t\\n\\r\\f\\v]') THEN 1 END) AS n_with_message,
  avg(CASE WHEN regexp_matches(review_comment_message, '[^ \\t\\n\\r\\f\\v]') THEN length(review_comment_message) END)
    AS avg_chars,
  CAST(max(CASE WHEN regexp_matches(review_comment_message, '[^ \\t\\n\\r\\f\\v]') THEN length(review_comment_message) END)
    AS INTEGER) AS max_chars
FROM silver_order_reviews GROUP BY review_score"""
)

REVIEW_WORD_COUNTS_SQL = over_model(
    """WITH t AS (
  SELECT review_id, review_score, unnest(regexp_extract_all(lower(review_comment_message), '\\p{L}+')) AS word
  FROM silver_order_reviews WHERE review_comment_message IS NOT NULL AND review_score IS NOT NULL),
w AS (SELECT review_score, word, count(DISTINCT review_id) AS n_reviews, count(*) AS n_occurrences
      FROM t GROUP BY review_score, word)
SELECT review_score, word, n_reviews, n_occurrences, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY review_score ORDER BY n_reviews DESC, word ASC) AS rank FROM w) x
WHERE rank <= 20"""
)

DUPLICATE_REVIEW_TEXTS_SQL = over_model(
    """SELECT message_norm, count(DISTINCT review_id) AS n_reviews, count(DISTINCT order_id) AS n_orders
FROM (SELECT review_id, order_id,
        trim(regexp_replace(lower(review_comment_message), '[ \\t\\r\\n]+', ' ', 'g'), ' ') AS message_norm
      FROM silver_order_reviews WHERE review_comment_message IS NOT NULL) x
WHERE message_norm <> ''
GROUP BY message_norm HAVING count(DISTINCT review_id) >= 2"""
)

UNTRANSLATED_CATEGORIES_SQL = over_model(
    """SELECT p.product_category_name, count(DISTINCT p.product_id) AS n_products
FROM products p
WHERE p.product_category_name IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM category_name_translate t
  WHERE t.product_category_name = p.product_category_name AND t.product_category_name_english IS NOT NULL)
GROUP BY p.product_category_name"""
)

CITY_SPELLING_VARIANTS_SQL = over_model(
    """SELECT lower(trim(translate(city, 'áéíóúÁÉÍÓÚãõÃÕâêîôûÂÊÎÔÛçÇ', 'aeiouAEIOUaoAOaeiouAEIOUcC'), ' ')) AS city_norm,
  count(DISTINCT city) AS n_spellings, count(*) AS n_rows
FROM (SELECT customer_city AS city FROM customers UNION ALL SELECT seller_city FROM sellers
      UNION ALL SELECT geolocation_city FROM geolocation) c
WHERE city IS NOT NULL GROUP BY 1"""
)

CUSTOMER_IDENTITY_COMPONENTS_SQL = over_model(
    """WITH RECURSIVE
person_links AS (
  SELECT a.customer_unique_id AS x, b.customer_unique_id AS y
  FROM silver_customers a JOIN silver_customers b ON a.customer_id = b.customer_id
  UNION
  SELECT ca.customer_unique_id, cb.customer_unique_id
  FROM silver_orders oa JOIN silver_orders ob ON oa.order_id = ob.order_id
  JOIN silver_customers ca ON ca.customer_id = oa.customer_id
  JOIN silver_customers cb ON cb.customer_id = ob.customer_id),
reach(x, y) AS (
  SELECT x, y FROM person_links
  UNION
  SELECT r.x, l.y FROM reach r JOIN person_links l ON r.y = l.x)
SELECT x AS customer_unique_id, min(y) AS component_id, count(DISTINCT y) AS component_size
FROM reach GROUP BY x"""
)

SALES_BY_STATE_CATEGORY_ROLLUP_SQL = over_model(
    """SELECT f.year, f.month, s.state, p.category,
  CAST(grouping_id(f.year, f.month, s.state, p.category) AS INTEGER) AS grouping_level,
  count(*) AS n_items,
  CAST(sum(CASE WHEN isfinite(f.price) THEN CAST(f.price AS DECIMAL(28,2)) END) AS DOUBLE) AS revenue
FROM fact_sales f
LEFT JOIN customer_state s ON f.customer_id = s.customer_id
LEFT JOIN dim_products p ON f.product_id = p.product_id
GROUP BY ROLLUP (f.year, f.month, s.state, p.category)"""
)

SELLER_DELIVERY_SLA_SQL = over_model(
    """SELECT i.seller_id, CAST(year(o.order_purchase_timestamp) AS INTEGER) AS year,
  CAST(month(o.order_purchase_timestamp) AS INTEGER) AS month, count(*) AS n_items,
  CAST(sum(CASE WHEN o.order_delivered_carrier_date > i.shipping_limit_date THEN 1 ELSE 0 END) AS BIGINT)
    AS n_late_handover,
  sum(CASE WHEN o.order_delivered_carrier_date > i.shipping_limit_date THEN 1 ELSE 0 END) / count(*)
    AS late_handover_share
FROM silver_order_items i JOIN silver_orders o ON i.order_id = o.order_id
WHERE i.seller_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL
  AND o.order_delivered_carrier_date IS NOT NULL AND i.shipping_limit_date IS NOT NULL
GROUP BY 1, 2, 3"""
)
