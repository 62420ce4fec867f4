"""Cross-check SQL (DuckDB dialect) for the data quality views, over the raw tables as views."""

from __future__ import annotations

from starlayer.plans.model_sql import _double, _int, _ts, over_model

_PREPARED_COUNTS = {
    "order_headers": "SELECT count(*) FROM order_headers",
    "products": """SELECT count(*) FROM products p LEFT JOIN category_name_translate t
      ON p.product_category_name = t.product_category_name""",
    "order_items": f"SELECT count(*) FROM order_items WHERE {_double('price')} >= 0",
    "order_payments": f"SELECT count(*) FROM order_payments WHERE {_double('payment_value')} >= 0",
    "order_reviews": "SELECT count(*) FROM order_reviews WHERE regexp_full_match(review_id, '[0-9a-f]{32}')",
    "customers": "SELECT count(*) FROM customers",
    "geolocation": "SELECT count(*) FROM geolocation",
    "sellers": "SELECT count(*) FROM sellers",
    "category_name_translate": "SELECT count(*) FROM category_name_translate",
}
_SILVER_CTE = {
    "order_headers": "silver_orders",
    "products": "silver_products",
    "order_items": "silver_order_items",
    "order_payments": "silver_order_payments",
    "order_reviews": "silver_order_reviews",
    "customers": "silver_customers",
    "geolocation": "silver_geolocation",
    "sellers": "silver_sellers",
    "category_name_translate": "silver_category_translation",
}

ROW_AUDIT_SQL = over_model(
    "\nUNION ALL\n".join(
        f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_read,
  ({_PREPARED_COUNTS[t]}) AS rows_before_key, (SELECT count(*) FROM {_SILVER_CTE[t]}) AS rows_out,
  ({_PREPARED_COUNTS[t]}) - (SELECT count(*) FROM {_SILVER_CTE[t]}) AS dropped"""
        for t in _PREPARED_COUNTS
    )
)

REFERENTIAL_ORPHANS_SQL = over_model(
    "\nUNION ALL\n".join(
        f"""SELECT '{child}' AS child_table, '{ccol}' AS child_column, c.{ccol} AS key_value, count(*) AS n_rows
FROM {_SILVER_CTE[child]} c
WHERE c.{ccol} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {_SILVER_CTE[parent]} p WHERE p.{pcol} = c.{ccol})
GROUP BY c.{ccol}"""
        for child, ccol, parent, pcol in (
            ("order_items", "order_id", "order_headers", "order_id"),
            ("order_payments", "order_id", "order_headers", "order_id"),
            ("order_reviews", "order_id", "order_headers", "order_id"),
            ("order_headers", "customer_id", "customers", "customer_id"),
            ("order_items", "product_id", "products", "product_id"),
            ("order_items", "seller_id", "sellers", "seller_id"),
        )
    )
)

_KEYS = {
    "order_headers": ["order_id", "customer_id"],
    "customers": ["customer_id", "customer_unique_id"],
    "order_items": ["order_id", "order_item_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "order_reviews": ["review_id"],
    "products": ["product_id"],
    "sellers": ["seller_id"],
    "geolocation": [
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
        "geolocation_city",
        "geolocation_state",
    ],
    "category_name_translate": ["product_category_name", "product_category_name_english"],
}
_TIMES = [
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]
_MEASURES = [
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
]
_PARSED = {
    "order_headers": [(c, _ts) for c in _TIMES],
    "order_items": [("shipping_limit_date", _ts), ("price", _double), ("freight_value", _double)],
    "order_payments": [("payment_sequential", _int), ("payment_installments", _int), ("payment_value", _double)],
    "order_reviews": [("review_score", _int), ("review_creation_date", _ts), ("review_answer_timestamp", _ts)],
    "products": [(c, _int) for c in _MEASURES],
}


def _key_expr(table: str, c: str) -> str:
    if table == "order_payments" and c == "payment_sequential":
        return _int(c)
    if table == "geolocation" and c == "geolocation_city":
        return f"lower(trim(translate({c}, 'áéíóúÁÉÍÓÚãõÃÕâêîôûÂÊÎÔÛçÇ', 'aeiouAEIOUaoAOaeiouAEIOUcC'), ' '))"
    return c


def _quality_parts() -> list[str]:
    parts = []
    for t, keys in _KEYS.items():
        for c in keys:
            parts.append(f"SELECT '{t}' AS table_name, 'null' AS rule, '{c}' AS column_name, count(*) AS violations FROM {t} WHERE {c} IS NULL")
        for c, parse in _PARSED.get(t, []):
            parts.append(
                f"SELECT '{t}', 'failed_parse', '{c}', count(*) FROM {t} WHERE {c} IS NOT NULL AND ({parse(c)}) IS NULL"
            )
        exprs = ", ".join(f"{_key_expr(t, c)} AS k{i}" for i, c in enumerate(keys))
        not_null = " AND ".join(f"k{i} IS NOT NULL" for i in range(len(keys)))
        group = ", ".join(f"k{i}" for i in range(len(keys)))
        parts.append(
            f"""SELECT '{t}', 'duplicate_key', '{",".join(keys)}', coalesce(sum(n - 1), 0) FROM (
  SELECT count(*) AS n FROM (SELECT {exprs} FROM {t}) x WHERE {not_null} GROUP BY {group}) y"""
        )
    for t, c in (("order_items", "price"), ("order_items", "freight_value"), ("order_payments", "payment_value")):
        parts.append(f"SELECT '{t}', 'negative', '{c}', count(*) FROM {t} WHERE ({_double(c)}) < 0")
    parts.append(
        "SELECT 'order_reviews', 'bad_format', 'review_id', count(*) FROM order_reviews "
        "WHERE NOT coalesce(regexp_full_match(review_id, '[0-9a-f]{32}'), false)"
    )
    for child, ccol, parent, pcol in (
        ("order_items", "order_id", "silver_orders", "order_id"),
        ("order_payments", "order_id", "silver_orders", "order_id"),
        ("order_reviews", "order_id", "silver_orders", "order_id"),
        ("order_headers", "customer_id", "silver_customers", "customer_id"),
        ("order_items", "product_id", "silver_products", "product_id"),
        ("order_items", "seller_id", "silver_sellers", "seller_id"),
    ):
        parts.append(
            f"SELECT '{child}', 'orphan', '{ccol}', count(*) FROM {child} c WHERE c.{ccol} IS NOT NULL "
            f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{ccol})"
        )
    return parts


QUALITY_REPORT_SQL = over_model(
    "SELECT table_name, rule, column_name, CAST(violations AS BIGINT) AS violations FROM (\n"
    + "\nUNION ALL\n".join(_quality_parts())
    + "\n) q WHERE violations > 0"
)


def _raw_map(cols: list[str]) -> str:
    return f"MAP([{', '.join(repr(c) for c in cols)}], [{', '.join(cols)}])"


_QUARANTINE = {
    "order_headers": (
        ["order_id", "customer_id", "order_status", *_TIMES],
        [(c, _ts) for c in _TIMES],
        "NULL",
    ),
    "order_items": (
        ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"],
        _PARSED["order_items"],
        "CASE WHEN coalesce(p_price >= 0, false) THEN NULL ELSE 'bad_value' END",
    ),
    "order_payments": (
        ["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"],
        _PARSED["order_payments"],
        "CASE WHEN coalesce(p_payment_value >= 0, false) THEN NULL ELSE 'bad_value' END",
    ),
    "order_reviews": (
        [
            "review_id",
            "order_id",
            "review_score",
            "review_comment_title",
            "review_comment_message",
            "review_creation_date",
            "review_answer_timestamp",
        ],
        _PARSED["order_reviews"],
        "CASE WHEN coalesce(regexp_full_match(p_review_id, '[0-9a-f]{32}'), false) THEN NULL ELSE 'bad_id' END",
    ),
}


def _rejects(t: str) -> str:
    cols, parsed, first = _QUARANTINE[t]
    parsers = dict(parsed)
    typed = ", ".join(f"{parsers[c](c) if c in parsers else c} AS p_{c}" for c in cols)
    keys = _KEYS[t]
    null_key = " OR ".join(f"p_{k} IS NULL" for k in keys)
    others = ", ".join([f"p_{c} NULLS LAST" for c in cols if c not in keys] + [f"{c} NULLS LAST" for c in cols])
    return f"""SELECT '{t}' AS table_name, reason, raw FROM (
  SELECT raw, coalesce(r0, CASE WHEN {null_key} THEN 'null_key' END,
    CASE WHEN row_number() OVER (PARTITION BY {', '.join('p_' + k for k in keys)},
      (coalesce(r0, CASE WHEN {null_key} THEN 'null_key' END) IS NULL) ORDER BY {others}) > 1 THEN 'duplicate' END) AS reason
  FROM (SELECT *, {first} AS r0 FROM (SELECT {_raw_map(cols)} AS raw, {typed}, {", ".join(cols)} FROM {t}) a) b) c
WHERE reason IS NOT NULL"""


REJECT_QUARANTINE_SQL = over_model("\nUNION ALL\n".join(_rejects(t) for t in _QUARANTINE))

_EXPECTED = {
    "order_headers": ["order_id", "customer_id", "order_status", *_TIMES],
    "customers": ["customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"],
    "order_items": _QUARANTINE["order_items"][0],
    "order_payments": _QUARANTINE["order_payments"][0],
    "order_reviews": _QUARANTINE["order_reviews"][0],
    "products": ["product_id", "product_category_name", *_MEASURES],
    "sellers": ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"],
    "geolocation": _KEYS["geolocation"],
    "category_name_translate": _KEYS["category_name_translate"],
}

SOURCE_SCHEMA_CHECK_SQL = over_model(
    """SELECT e.table_name, e.column_name,
  CASE WHEN c.column_name IS NULL THEN 'missing' ELSE 'present' END AS status,
  CASE WHEN c.data_type = 'VARCHAR' THEN 'string' ELSE lower(c.data_type) END AS data_type
FROM (VALUES """
    + ",\n  ".join(f"('{t}', '{c}')" for t, cols in _EXPECTED.items() for c in cols)
    + """) e(table_name, column_name)
LEFT JOIN information_schema.columns c ON c.table_name = e.table_name AND c.column_name = e.column_name
UNION ALL
SELECT c.table_name, c.column_name, 'extra',
  CASE WHEN c.data_type = 'VARCHAR' THEN 'string' ELSE lower(c.data_type) END
FROM information_schema.columns c
WHERE c.table_name IN ('order_headers', 'customers', 'order_items', 'order_payments', 'order_reviews', 'products',
                       'sellers', 'geolocation', 'category_name_translate')
  AND NOT EXISTS (SELECT 1 FROM (VALUES """
    + ",\n  ".join(f"('{t}', '{c}')" for t, cols in _EXPECTED.items() for c in cols)
    + """) e(table_name, column_name) WHERE e.table_name = c.table_name AND e.column_name = c.column_name)"""
)
