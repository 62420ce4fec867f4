"""Cross-check SQL for the timeline queries, written the plain way: day by day, row by row."""

from starlayer.plans.model_sql import over_model

DAILY_ORDER_BACKLOG_SQL = over_model(
    """WITH o AS (
  SELECT order_id, CAST(order_purchase_timestamp AS DATE) AS p, CAST(order_approved_at AS DATE) AS a,
    CAST(order_delivered_carrier_date AS DATE) AS c, CAST(order_delivered_customer_date AS DATE) AS d,
    CAST(order_estimated_delivery_date AS DATE) AS e
  FROM silver_orders
  WHERE order_purchase_timestamp IS NOT NULL
    AND coalesce(lower(trim(order_status)), '') NOT IN ('canceled', 'unavailable')
    AND NOT (coalesce(lower(trim(order_status)), '') = 'delivered' AND order_delivered_customer_date IS NULL)
), days AS (
  SELECT CAST(unnest(generate_series(min(p), max(p), INTERVAL 1 DAY)) AS DATE) AS date FROM o
), stages AS (SELECT unnest(['purchased', 'approved', 'in_transit']) AS stage
), open AS (
  SELECT date, order_id, e, CASE WHEN c <= date THEN 'in_transit' WHEN a <= date THEN 'approved' ELSE 'purchased' END AS stage
  FROM days JOIN o ON p <= date AND (d > date OR d IS NULL)
)
SELECT days.date, stages.stage, count(DISTINCT order_id) AS n_open,
  count(DISTINCT CASE WHEN e < days.date THEN order_id END) AS n_overdue
FROM days CROSS JOIN stages LEFT JOIN open ON open.date = days.date AND open.stage = stages.stage
GROUP BY 1, 2"""
)

CUSTOMER_ADDRESS_HISTORY_SQL = over_model(
    """WITH person AS (
  SELECT customer_id, customer_unique_id, customer_zip_code_prefix AS z FROM silver_customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_unique_id) = 1
), seen AS (
  SELECT customer_unique_id, order_purchase_timestamp AS t,
    min(CASE WHEN length(z) < 5 THEN lpad(z, 5, '0') ELSE z END) AS zip_code
  FROM silver_orders JOIN person USING (customer_id)
  WHERE order_purchase_timestamp IS NOT NULL AND z IS NOT NULL GROUP BY 1, 2
), moved AS (
  SELECT * FROM (SELECT *, lag(zip_code) OVER (PARTITION BY customer_unique_id ORDER BY t) AS b FROM seen)
  WHERE b IS DISTINCT FROM zip_code
)
SELECT customer_unique_id, CAST(row_number() OVER w AS INTEGER) AS version, zip_code, t AS valid_from,
  lead(t) OVER w AS valid_to, lead(t) OVER w IS NULL AS is_current
FROM moved WINDOW w AS (PARTITION BY customer_unique_id ORDER BY t)"""
)

PURCHASE_LAST_VIEW_SQL = """WITH p AS (
  SELECT DISTINCT event_id, user_id, ts FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL AND event_type = 'purchase')
SELECT p.event_id, p.user_id, p.ts AS purchase_time, v.event_id AS view_id, v.ts AS view_time
FROM p LEFT JOIN LATERAL (
  SELECT event_id, ts FROM events e WHERE e.event_type = 'view' AND e.user_id = p.user_id AND e.ts < p.ts
  ORDER BY ts DESC, event_id DESC NULLS LAST LIMIT 1) v ON true"""


SELLER_RECORD_AT_PURCHASE_SQL = over_model(
    """WITH o AS (
  SELECT order_id, order_purchase_timestamp AS t, order_delivered_customer_date AS d, order_estimated_delivery_date AS e
  FROM silver_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY customer_id) = 1
), s AS (SELECT * FROM (SELECT DISTINCT seller_id, order_id FROM fact_sales) JOIN o USING (order_id) WHERE t IS NOT NULL),
past AS (
  SELECT a.seller_id, a.order_id, count(b.order_id) AS n_orders, count(b.order_id) FILTER (b.d < a.t) AS n_delivered,
    count(b.order_id) FILTER (b.d < a.t AND CAST(b.d AS DATE) > CAST(b.e AS DATE)) AS n_late
  FROM s a LEFT JOIN s b ON a.seller_id = b.seller_id AND b.t < a.t GROUP BY 1, 2
), scored AS (
  SELECT a.seller_id, a.order_id, avg(r.review_score) AS avg_score
  FROM s a JOIN s b ON a.seller_id = b.seller_id AND b.t < a.t
  JOIN silver_order_reviews r ON r.order_id = b.order_id AND r.review_answer_timestamp < a.t GROUP BY 1, 2
)
SELECT s.seller_id, s.order_id, s.t AS purchase_time, n_orders, n_delivered, n_late, avg_score
FROM s JOIN past USING (seller_id, order_id) LEFT JOIN scored USING (seller_id, order_id)"""
)
