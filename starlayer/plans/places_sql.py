"""Cross-check SQL for the nearest sellers: every seller against every zip prefix."""

from starlayer.plans.model_sql import over_model

NEAREST_SELLERS_SQL = over_model(
    """WITH place AS (
  SELECT zip_code, TRY_CAST(trim(lat) AS DOUBLE) AS lat, TRY_CAST(trim(lng) AS DOUBLE) AS lng FROM zip_locations
  WHERE TRY_CAST(trim(lat) AS DOUBLE) BETWEEN -90 AND 90 AND TRY_CAST(trim(lng) AS DOUBLE) BETWEEN -180 AND 180
), c AS (SELECT * FROM place WHERE zip_code IN (SELECT customer_zip_code_prefix FROM silver_customers)
), s AS (SELECT seller_id, lat, lng FROM silver_sellers JOIN place ON zip_code = seller_zip_code_prefix
), pairs AS (
  SELECT zip_code, seller_id, 2 * 6371 * asin(least(1, sqrt(
    sin((radians(s.lat) - radians(c.lat)) / 2) ** 2
    + cos(radians(c.lat)) * cos(radians(s.lat)) * sin((radians(s.lng) - radians(c.lng)) / 2) ** 2))) AS distance_km
  FROM c CROSS JOIN s
)
SELECT zip_code, CAST(row_number() OVER (PARTITION BY zip_code ORDER BY distance_km, seller_id) AS INTEGER) AS rank,
  seller_id, distance_km
FROM pairs QUALIFY rank <= 3"""
)
