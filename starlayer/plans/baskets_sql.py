"""Cross-check SQL for the basket queries."""

from starlayer.plans.model_sql import over_model

BASKET_SIZE_DISTRIBUTION_SQL = over_model(
    """WITH b AS (
  SELECT order_id, count(DISTINCT order_item_id) AS n_items, count(DISTINCT seller_id) AS n_sellers,
    min(order_purchase_timestamp) AS t FROM fact_sales GROUP BY order_id)
SELECT CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, n_items, n_sellers, count(*) AS n_orders
FROM b GROUP BY 1, 2, 3, 4"""
)

SELLER_SETTLEMENT_SQL = over_model(
    """WITH i AS (
  SELECT order_id, seller_id,
    CASE WHEN isfinite(price) THEN CAST(price AS DECIMAL(28,2)) ELSE 0 END
    + CASE WHEN isfinite(freight_value) THEN CAST(freight_value AS DECIMAL(28,2)) ELSE 0 END AS charge
  FROM silver_order_items
), paid AS (
  SELECT order_id, sum(payment_value) AS paid FROM silver_order_payments WHERE isfinite(payment_value) GROUP BY 1
), shared AS (
  SELECT i.*, coalesce(paid, 0) * CASE WHEN sum(charge) OVER w = 0 THEN 1.0 / count(*) OVER w
    ELSE CAST(charge AS DOUBLE) / CAST(sum(charge) OVER w AS DOUBLE) END AS share
  FROM i LEFT JOIN paid ON paid.order_id = i.order_id WINDOW w AS (PARTITION BY i.order_id)
), bought AS (SELECT order_id, min(order_purchase_timestamp) AS t FROM silver_orders GROUP BY 1)
SELECT seller_id, CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month,
  count(DISTINCT s.order_id) AS n_orders, count(*) AS n_items, CAST(sum(charge) AS DOUBLE) AS charged, sum(share) AS received
FROM shared s LEFT JOIN bought b ON b.order_id = s.order_id GROUP BY 1, 2, 3"""
)
