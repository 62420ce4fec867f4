"""Data quality views: row audit, schema check, orphans, rule violations and rejected rows.

All of them are lazy aggregations over the raw and silver tables except the schema check, which only
reads table schemas. Cell-level rules of one table are computed in a single pass (one aggregation
with one counter per rule and column) and then unpivoted, rather than one scan per rule.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlayer.functions import normalize_city, parse_double, parse_int, parse_timestamp
from starlayer.operators.cleaning import HEX32_PATTERN
from starlayer.plans import tables as T
from starlayer.plans.commerce import Commerce, over_sources
from starlayer.plans.silver import ORDER_TIMES, PRODUCT_MEASURES, SILVER_TABLES
from starlayer.sources.raw import read_typed

log = logging.getLogger(__name__)


# --- row audit -----------------------------------------------------------------------------------


@over_sources
def row_audit(m: Commerce) -> DataFrame:
    """Rows read, rows before the key step and rows out per silver table.

    The key step keeps exactly one row per distinct non-NULL key (per distinct complete row for
    keyless tables), and SQL's ``count(DISTINCT ...)`` skips rows with a NULL in any argument, so
    rows out come from the same aggregation as rows before the key: no deduplication runs. Each
    table costs one count of the raw rows and one aggregation of its prepared rows."""
    rows = []
    for table in SILVER_TABLES:
        prepared = m.prepared(table.name)
        key = table.spec.key or tuple(prepared.columns)
        counts = prepared.agg(
            F.count(F.lit(1)).alias("rows_before_key"), F.count_distinct(*[F.col(k) for k in key]).alias("rows_out")
        )
        rows.append(
            counts.select(
                F.lit(table.name).alias("table_name"),
                m.raw(table.name).select(F.count(F.lit(1))).scalar().alias("rows_read"),
                "rows_before_key",
                "rows_out",
            )
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.withColumn("dropped", F.col("rows_before_key") - F.col("rows_out"))


# --- schema check --------------------------------------------------------------------------------


class MissingColumnsError(ValueError):
    """A raw source lacks columns that the model needs."""


def schema_report(df: DataFrame, table_name: str, expected: Sequence[str]) -> list[tuple]:
    """``(table_name, column_name, status, data_type)`` for every expected or found column."""
    found = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    rows = [(table_name, c, "present" if c in found else "missing", found.get(c)) for c in expected]
    rows += [(table_name, c, "extra", t) for c, t in found.items() if c not in set(expected)]
    return rows


def source_schema_check(spark: SparkSession, source_root: str, fmt: str = "parquet", strict: bool = True) -> DataFrame:
    """Compare each raw source's columns with the expected ones. Only schemas are read.

    With ``strict`` (the default) a missing column fails the run, after logging the whole report."""
    from starlayer.plans.jobs import run_in_order

    reports = run_in_order(
        [
            (spec.name, (lambda spec=spec: schema_report(read_typed(spark, source_root, spec, fmt), spec.name, spec.columns)))
            for spec in T.RAW_TABLES
        ],
        "schema check",
    )
    rows: list[tuple] = [r for report in reports for r in report]
    missing = [r for r in rows if r[2] == "missing"]
    if missing:
        log.error("missing source columns: %s", missing)
        if strict:
            raise MissingColumnsError(f"missing source columns: {[(r[0], r[1]) for r in missing]}")
    return spark.createDataFrame(rows, "table_name string, column_name string, status string, data_type string")


# --- referential orphans -------------------------------------------------------------------------

# (child table, child column, parent table, parent column); silver tables named by their raw table.
REFERENCES = (
    ("order_items", "order_id", "order_headers", "order_id"),
    ("order_payments", "order_id", "order_headers", "order_id"),
    ("order_reviews", "order_id", "order_headers", "order_id"),
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
)


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


@over_sources
def referential_orphans(m: Commerce) -> DataFrame:
    """Child key values in silver tables with no parent row, and how many child rows carry them.

    Child rows are first counted per key value (partial aggregation), so the anti join against the
    parent's keys sees one row per value."""
    parts = []
    for child, ccol, parent, pcol in REFERENCES:
        counts = (
            m.silver(child)
            .where(F.col(ccol).isNotNull())
            .groupBy(F.col(ccol).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
        )
        parents = m.silver(parent).select(F.col(pcol).alias("key_value"))
        orphans = counts.join(parents, "key_value", "left_anti")
        parts.append(orphans.select(F.lit(child).alias("child_table"), F.lit(ccol).alias("child_column"), "key_value", "n_rows"))
    return _union_all(parts)


# --- quality report ------------------------------------------------------------------------------

# Columns that silver parses, with their parser.
PARSED = {
    "order_headers": {c: parse_timestamp for c in ORDER_TIMES},
    "order_items": {"shipping_limit_date": parse_timestamp, "price": parse_double, "freight_value": parse_double},
    "order_payments": {"payment_sequential": parse_int, "payment_installments": parse_int, "payment_value": parse_double},
    "order_reviews": {
        "review_score": parse_int,
        "review_creation_date": parse_timestamp,
        "review_answer_timestamp": parse_timestamp,
    },
    "products": {c: parse_int for c in PRODUCT_MEASURES},
}
# Amounts that must not be negative once parsed.
AMOUNTS = {"order_items": ("price", "freight_value"), "order_payments": ("payment_value",)}


def silver_key(name: str) -> tuple[str, ...]:
    """The key silver enforces; keyless tables are keyed by all their columns."""
    spec = T.spec_of(name)
    return spec.key if spec.key else spec.columns


def _key_values(name: str) -> dict[str, Column]:
    """Key columns as silver compares them: payment sequence parsed, geolocation city normalised."""
    cols = {c: F.col(c) for c in silver_key(name)}
    if name == "order_payments":
        cols["payment_sequential"] = parse_int("payment_sequential")
    if name == "geolocation":
        cols["geolocation_city"] = normalize_city("geolocation_city")
    return cols


def _table_rules(name: str, raw: DataFrame) -> DataFrame:
    """All cell-level rules and the duplicate-key rule of one raw table in one pass, unpivoted.

    Rows are grouped by their key as silver compares it (partial aggregation, so a hot key costs
    one row per task), carrying per-key sums of every cell check; a second, global aggregation adds
    those up together with the rows beyond the first of every complete key."""
    checks: list[tuple[str, str, Column]] = []
    for c in silver_key(name):
        checks.append(("null", c, F.col(c).isNull()))
    for c, parse in PARSED.get(name, {}).items():
        checks.append(("failed_parse", c, F.col(c).isNotNull() & parse(c).isNull()))
    for c in AMOUNTS.get(name, ()):
        checks.append(("negative", c, parse_double(c) < 0))
    if name == "order_reviews":
        checks.append(("bad_format", "review_id", ~F.coalesce(F.col("review_id").rlike(HEX32_PATTERN), F.lit(False))))
    keys = _key_values(name)
    flagged = raw.select(
        *[v.alias(f"__k_{k}") for k, v in keys.items()],
        *[F.coalesce(cond, F.lit(False)).cast("int").alias(f"c{i}") for i, (_, _, cond) in enumerate(checks)],
    )
    key_cols = [f"__k_{k}" for k in keys]
    complete = None
    for k in key_cols:
        c = F.col(k).isNotNull()
        complete = c if complete is None else complete & c
    per_key = flagged.groupBy(*key_cols).agg(
        F.count(F.lit(1)).alias("__n"), *[F.sum(f"c{i}").alias(f"c{i}") for i in range(len(checks))]
    )
    totals = per_key.agg(
        *[F.sum(f"c{i}").alias(f"c{i}") for i in range(len(checks))],
        F.sum(F.when(complete, F.col("__n") - 1).otherwise(0)).alias("dup"),
    )
    rules = [
        F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"), F.col(f"c{i}").cast("bigint").alias("violations"))
        for i, (rule, col, _) in enumerate(checks)
    ]
    rules.append(
        F.struct(
            F.lit("duplicate_key").alias("rule"),
            F.lit(",".join(keys)).alias("column_name"),
            F.coalesce(F.col("dup"), F.lit(0)).cast("bigint").alias("violations"),
        )
    )
    return totals.select(F.explode(F.array(*rules)).alias("r")).select(F.lit(name).alias("table_name"), "r.*")


def _orphan_rows(m: Commerce) -> list[DataFrame]:
    """Child rows whose key has no silver parent. Child rows are counted per key value first, so the
    anti join and the final sum see one row per distinct value, not one per raw row."""
    parts = []
    for child, ccol, parent, pcol in REFERENCES:
        per_key = (
            m.raw(child).where(F.col(ccol).isNotNull()).groupBy(F.col(ccol).alias("k")).agg(F.count(F.lit(1)).alias("n"))
        )
        parents = m.silver(parent).select(F.col(pcol).alias("k"))
        parts.append(
            per_key.join(parents, "k", "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations")).select(
                F.lit(child).alias("table_name"),
                F.lit("orphan").alias("rule"),
                F.lit(ccol).alias("column_name"),
                "violations",
            )
        )
    return parts


def quality_report_of(m: Commerce) -> DataFrame:
    """Violations per (table, rule, column) over the nine raw tables; only rules that fired."""
    parts = []
    for spec in T.RAW_TABLES:
        parts.append(_table_rules(spec.name, m.raw(spec.name)))
    parts += _orphan_rows(m)
    report = _union_all(parts).withColumn("violations", F.col("violations").cast("bigint"))
    return report.where(F.col("violations") > 0)


# --- rejected rows -------------------------------------------------------------------------------

COPIES_AT_ONCE = 1000
QUARANTINED = ("order_headers", "order_items", "order_payments", "order_reviews")


def rejects_of(m: Commerce, name: str) -> DataFrame:
    """Every raw row of ``name`` that silver drops, once per occurrence, with the first reason:
    ``bad_value``, ``bad_id``, ``null_key`` or ``duplicate`` (lost the key's tie-break).

    The winner of each key is found with a partially aggregated ``min`` over the row ordered as the
    silver tie-break (parsed columns ascending, NULLs last), then by the raw text, so the raw row
    kept is always the same one. Identical rows are first collapsed into counted variants (partial
    aggregation), each key's winning variant is the smallest, and every other occurrence is
    re-emitted as a duplicate. No key's rows are ever gathered into one task."""
    spec = T.spec_of(name)
    raw = m.raw(name)
    raw_map = F.create_map(*[x for c in spec.columns for x in (F.lit(c), F.col(c))])
    parsed = raw.select(
        raw_map.alias("__raw"),
        *[F.col(c).alias(f"__raw_{c}") for c in spec.columns],
        *[_parsed(name, c).alias(c) for c in spec.columns],
    )
    reason = F.lit(None).cast("string")
    if name == "order_items":
        reason = F.when(~F.coalesce(F.col("price") >= 0, F.lit(False)), "bad_value")
    elif name == "order_payments":
        reason = F.when(~F.coalesce(F.col("payment_value") >= 0, F.lit(False)), "bad_value")
    elif name == "order_reviews":
        reason = F.when(~F.coalesce(F.col("review_id").rlike(HEX32_PATTERN), F.lit(False)), "bad_id")
    null_key = None
    for k in spec.key:
        c = F.col(k).isNull()
        null_key = c if null_key is None else null_key | c
    reason = F.coalesce(reason, F.when(null_key, "null_key"))
    tagged = parsed.withColumn("__reason", reason)
    rejected = tagged.where(F.col("__reason").isNotNull()).select(F.col("__reason").alias("reason"), "__raw")

    candidates = tagged.where(F.col("__reason").isNull())
    order_cols = [c for c in spec.columns if c not in set(spec.key)] + [f"__raw_{c}" for c in spec.columns]
    rank = F.struct(*[x for c in order_cols for x in (F.col(c).isNull().alias(f"n_{c}"), F.col(c).alias(f"v_{c}"))])
    variants = candidates.groupBy(*spec.key, rank.alias("__rank")).agg(
        F.count(F.lit(1)).alias("__n"), F.first("__raw").alias("__raw")
    )
    winners = variants.groupBy(*spec.key).agg(F.min("__rank").alias("__best"))
    judged = variants.join(winners, list(spec.key))
    lost = F.when(F.col("__rank") == F.col("__best"), F.col("__n") - 1).otherwise(F.col("__n"))
    # Many copies of one row are dealt over tasks in portions before they are written out one by one.
    portion = F.explode(F.sequence(F.lit(0).cast("long"), F.col("lost") - 1, F.lit(COPIES_AT_ONCE).cast("long"))).alias("from")
    portions = (
        judged.select("__rank", "__raw", lost.alias("lost"))
        .where(F.col("lost") > 0)
        .select("__rank", "__raw", "lost", portion)
        .repartition("__rank", "from")
    )
    copies = F.least(F.col("lost") - F.col("from"), F.lit(COPIES_AT_ONCE)).cast("int")
    duplicates = portions.select(F.lit("duplicate").alias("reason"), F.explode(F.array_repeat("__raw", copies)).alias("__raw"))
    out = rejected.unionByName(duplicates)
    return out.select(F.lit(name).alias("table_name"), "reason", F.col("__raw").alias("raw"))


def _parsed(name: str, c: str) -> Column:
    parse = PARSED.get(name, {}).get(c)
    return parse(c) if parse else F.col(c)


def reject_quarantine_of(m: Commerce) -> DataFrame:
    """Rejected rows of orders, items, payments and reviews; per table, silver rows plus these
    rows are exactly the raw rows."""
    return _union_all([rejects_of(m, n) for n in QUARANTINED])
