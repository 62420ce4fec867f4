"""Reports over the star schema.

Each report is a lazy DataFrame built from the model's silver and gold tables. Patterns used
throughout, because they hold at any scale:

- facts are reduced with partial (map-side) aggregation to the grain a join needs *before* joining
  to a dimension, so a best-selling product or a dominant seller never concentrates item rows in one
  join task;
- money is summed as whole cents (``functions.money``), so totals are exact and independent of
  partitioning; NaN and infinite amounts are left out;
- lookups by ``customer_id`` (state, person) are reduced to one row per id first, so joins to them
  never multiply fact rows;
- global scalars (the latest date) are scalar subqueries, never a window over all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlayer.functions import (
    cents,
    date_of,
    days_between,
    exact_sum,
    is_finite,
    month_start,
    normalize_city,
    normalize_message,
    parse_double,
    seconds_between,
    words,
)
from starlayer.functions.geo import haversine_km
from starlayer.operators.joins import header_detail_join
from starlayer.operators.quantiles import exact_percentiles
from starlayer.plans.commerce import Commerce, over_sources


def _money(c: Column) -> Column:
    """Decimal cents back to double."""
    return c.cast("double")


def _exact_mean_seconds(seconds: Column, unit: float) -> Column:
    """Aggregate: mean of a duration given in seconds, in ``unit`` seconds. Summed as a decimal of
    microseconds, so the result does not depend on the order rows are added in."""
    return F.sum(seconds.cast("decimal(38,6)")).cast("double") / F.count(seconds) / F.lit(unit)


def customer_states(silver_customers: DataFrame) -> DataFrame:
    """One state per customer id: trimmed and upper-cased, the smallest if the id has several."""
    return silver_customers.groupBy("customer_id").agg(F.min(F.upper(F.trim("customer_state"))).alias("state"))


def customer_persons(silver_customers: DataFrame) -> DataFrame:
    """One person per customer id: the smallest ``customer_unique_id`` among its rows."""
    return silver_customers.groupBy("customer_id").agg(F.min("customer_unique_id").alias("customer_unique_id"))


def _dated_sales(m: Commerce) -> DataFrame:
    return m.gold("fact_sales").where(F.col("year").isNotNull())


# --- revenue -------------------------------------------------------------------------------------


@over_sources
def monthly_revenue_by_state(m: Commerce) -> DataFrame:
    """Orders, items, revenue and freight per purchase month and customer state."""
    per_order = _dated_sales(m).groupBy("year", "month", "customer_id", "order_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum(cents("price")).alias("revenue"),
        F.sum(cents("freight_value")).alias("freight"),
    )
    states = customer_states(m.silver("customers"))
    joined = per_order.join(states, "customer_id", "left")
    return joined.groupBy("year", "month", "state").agg(
        F.count_distinct("order_id").alias("n_orders"),
        F.sum("n_items").cast("bigint").alias("n_items"),
        _money(F.sum("revenue")).alias("revenue"),
        _money(F.sum("freight")).alias("freight"),
    )


@over_sources
def running_revenue_by_day(m: Commerce) -> DataFrame:
    """Daily revenue and revenue to date. The running sum is over the daily table, whose size is
    bounded by the calendar span of the data, not by the number of sales."""
    daily = (
        m.gold("fact_sales")
        .where(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(F.coalesce(F.sum(cents("price")), F.lit(0).cast("decimal(38,2)")).alias("revenue"))
    )
    to_date = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "order_date",
        _money(F.col("revenue")).alias("revenue"),
        _money(F.sum("revenue").over(to_date)).alias("cumulative_revenue"),
    )


def _category_month_revenue(m: Commerce) -> DataFrame:
    per_product = (
        _dated_sales(m)
        .groupBy("year", "month", "product_id")
        .agg(F.sum(cents("price")).alias("revenue"))
    )
    cats = m.gold("dim_products").select("product_id", "category")
    return (
        per_product.join(cats, "product_id", "left")
        .groupBy("category", "year", "month")
        .agg(F.coalesce(F.sum("revenue"), F.lit(0).cast("decimal(38,2)")).alias("revenue"))
    )


@over_sources
def category_growth_mom(m: Commerce) -> DataFrame:
    """Monthly revenue per category and growth over the previous calendar month."""
    monthly = _category_month_revenue(m).withColumn("month_index", F.col("year") * 12 + F.col("month") - 1)
    w = Window.partitionBy("category").orderBy("month_index")
    prev = F.lag("revenue").over(w)
    prev_index = F.lag("month_index").over(w)
    with_prev = monthly.withColumn(
        "prev_revenue", F.when(prev_index == F.col("month_index") - 1, prev)
    )
    return with_prev.select(
        "category",
        "year",
        "month",
        _money(F.col("revenue")).alias("revenue"),
        _money(F.col("prev_revenue")).alias("prev_revenue"),
        F.when(
            F.col("prev_revenue") != 0,
            (F.col("revenue").cast("double") - F.col("prev_revenue").cast("double"))
            / F.col("prev_revenue").cast("double"),
        ).alias("growth"),
    )


@over_sources
def freight_share_by_category(m: Commerce) -> DataFrame:
    """Freight relative to price per product category, over items with finite price and freight."""
    finite = m.gold("fact_sales").where(is_finite("price") & is_finite("freight_value"))
    per_product = finite.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum(cents("price")).alias("total_price"),
        F.sum(cents("freight_value")).alias("total_freight"),
    )
    cats = m.gold("dim_products").select("product_id", "category")
    per_cat = per_product.join(cats, "product_id", "left").groupBy("category").agg(
        F.sum("n_items").cast("bigint").alias("n_items"),
        F.sum("total_price").alias("total_price"),
        F.sum("total_freight").alias("total_freight"),
    )
    return per_cat.select(
        "category",
        "n_items",
        _money(F.col("total_price")).alias("total_price"),
        _money(F.col("total_freight")).alias("total_freight"),
        F.when(
            F.col("total_price") != 0, F.col("total_freight").cast("double") / F.col("total_price").cast("double")
        ).alias("freight_share"),
    )


@over_sources
def seller_state_flows(m: Commerce) -> DataFrame:
    """Items and revenue from seller states to customer states."""
    per_pair = m.gold("fact_sales").groupBy("seller_id", "customer_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.sum(cents("price")).alias("revenue")
    )
    sellers = m.silver("sellers").select("seller_id", F.upper(F.trim("seller_state")).alias("seller_state"))
    customers = customer_states(m.silver("customers")).withColumnRenamed("state", "customer_state")
    joined = per_pair.join(sellers, "seller_id", "left").join(customers, "customer_id", "left")
    return joined.groupBy("seller_state", "customer_state").agg(
        F.sum("n_items").cast("bigint").alias("n_items"),
        _money(F.coalesce(F.sum("revenue"), F.lit(0).cast("decimal(38,2)"))).alias("revenue"),
    )


# --- sellers and products ------------------------------------------------------------------------


@over_sources
def seller_scorecard(m: Commerce) -> DataFrame:
    """Per seller: orders, items, revenue, average review score and late share."""
    sales = m.gold("fact_sales").where(F.col("seller_id").isNotNull())
    totals = sales.groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("n_orders"),
        F.count(F.lit(1)).alias("n_items"),
        exact_sum("price").alias("revenue"),
    )
    has_times = F.col("order_delivered_customer_date").isNotNull() & F.col("order_estimated_delivery_date").isNotNull()
    is_late = has_times & (date_of("order_delivered_customer_date") > date_of("order_estimated_delivery_date"))
    seller_orders = sales.groupBy("seller_id", "order_id").agg(
        F.max(has_times).alias("has_times"), F.max(is_late).alias("is_late")
    )
    late = seller_orders.where("has_times").groupBy("seller_id").agg(
        F.avg(F.col("is_late").cast("double")).alias("late_share")
    )
    reviews = m.gold("fact_reviews").select("review_id", "order_id", "review_score")
    scores = (
        seller_orders.select("seller_id", "order_id")
        .join(reviews, "order_id", "inner")
        .select("seller_id", "review_id", "review_score")
        .distinct()
        .groupBy("seller_id")
        .agg(F.avg("review_score").alias("avg_review_score"))
    )
    return (
        totals.join(scores, "seller_id", "left")
        .join(late, "seller_id", "left")
        .select("seller_id", "n_orders", "n_items", "revenue", "avg_review_score", "late_share")
    )


@over_sources
def top_sellers_per_month(m: Commerce) -> DataFrame:
    """The ten highest-revenue sellers per purchase month, ties kept (rank as in SQL ``RANK``)."""
    revenue = (
        _dated_sales(m)
        .where(F.col("seller_id").isNotNull())
        .groupBy("year", "month", "seller_id")
        .agg(F.sum(cents("price")).alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    w = Window.partitionBy("year", "month").orderBy(F.col("revenue").desc())
    ranked = revenue.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= 10)
    return ranked.select("year", "month", "seller_id", _money(F.col("revenue")).alias("revenue"), F.col("rank").cast("int"))


@over_sources
def dormant_sellers(m: Commerce) -> DataFrame:
    """Sellers with no sale in the last 90 days of the data, or none at all."""
    sales = m.gold("fact_sales").where(F.col("order_date").isNotNull())
    latest_day = sales.select(F.max("order_date")).scalar()
    last_sale = sales.groupBy("seller_id").agg(F.max("order_date").alias("last_sale_date"))
    sellers = m.silver("sellers").select("seller_id")
    joined = sellers.join(last_sale, "seller_id", "left")
    return joined.where(
        F.col("last_sale_date").isNull() | (F.col("last_sale_date") < F.date_sub(latest_day, 90))
    ).select("seller_id", "last_sale_date")


@over_sources
def products_never_sold(m: Commerce) -> DataFrame:
    sold = m.gold("fact_sales").select("product_id")
    return m.gold("dim_products").join(sold, "product_id", "left_anti").select("product_id", "category")


@over_sources
def heavy_hitter_products(m: Commerce) -> DataFrame:
    """Products holding at least 0.5% of all items sold, with exact counts.

    Counting per product is one partially aggregated group-by, so exact counts cost no more than a
    sketch here and every reported share is exact."""
    sales = m.gold("fact_sales").where(F.col("product_id").isNotNull())
    total = sales.select(F.count(F.lit(1))).scalar()
    counts = sales.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_items"))
    return counts.select("product_id", "n_items", (F.col("n_items") / total).alias("share")).where(
        F.col("share") >= 0.005
    )


@over_sources
def price_outliers(m: Commerce) -> DataFrame:
    """Sold items priced above three times their product's exact median price (products with at
    least five finite prices)."""
    sales = m.gold("fact_sales").where(F.col("product_id").isNotNull() & is_finite("price"))
    medians = exact_percentiles(sales, ["product_id"], "price", {"median_price": 0.5}, min_count=5)
    joined = sales.join(medians, "product_id", "inner")
    return joined.where(F.col("price") > 3 * F.col("median_price")).select(
        "order_id",
        "order_item_id",
        "customer_id",
        "product_id",
        "price",
        "median_price",
        F.when(F.col("median_price") != 0, F.col("price") / F.col("median_price")).alias("ratio"),
    )


@over_sources
def product_pair_counts(m: Commerce) -> DataFrame:
    """Pairs of products bought in the same order, kept when at least two orders hold both
    (``operators.pairs``: bounded work per order, however large an order is)."""
    from starlayer.operators.pairs import pair_counts

    baskets = m.gold("fact_sales").select(F.col("order_id").alias("basket"), F.col("product_id").alias("item"))
    return pair_counts(baskets).select(
        F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"), F.col("n_baskets").alias("n_orders")
    )


@over_sources
def category_review_scores(m: Commerce) -> DataFrame:
    """Review count, average score and low-score share per product category."""
    order_products = m.gold("fact_sales").select("order_id", "product_id").distinct()
    cats = m.gold("dim_products").select("product_id", "category")
    order_cats = order_products.join(cats, "product_id", "left").select("order_id", "category").distinct()
    reviews = m.gold("fact_reviews").select("review_id", "order_id", "review_score")
    pairs = reviews.join(order_cats, "order_id", "inner").select("review_id", "category", "review_score").distinct()
    return pairs.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg("review_score").alias("avg_score"),
        F.avg(F.when(F.col("review_score").isNotNull(), (F.col("review_score") <= 2).cast("double"))).alias(
            "low_share"
        ),
    )


# --- payments ------------------------------------------------------------------------------------


@over_sources
def payment_mix_by_month(m: Commerce) -> DataFrame:
    """Payments per type and purchase month, with each type's share of the month's value."""
    order_month = (
        m.silver("order_headers")
        .where(F.col("order_purchase_timestamp").isNotNull())
        .groupBy("order_id")
        .agg(F.min("order_purchase_timestamp").alias("ts"))
        .select("order_id", F.year("ts").alias("year"), F.month("ts").alias("month"))
    )
    per_type = (
        m.silver("order_payments")
        .join(order_month, "order_id", "inner")
        .groupBy("year", "month", "payment_type")
        .agg(F.count(F.lit(1)).alias("n_payments"), F.sum(cents("payment_value")).alias("total"))
    )
    month_total = per_type.groupBy("year", "month").agg(F.sum("total").alias("month_total"))
    joined = per_type.join(month_total, ["year", "month"], "inner")
    return joined.select(
        "year",
        "month",
        "payment_type",
        "n_payments",
        _money(F.col("total")).alias("total_value"),
        F.try_divide(F.col("total").cast("double"), F.col("month_total").cast("double")).alias("value_share"),
    )


@over_sources
def installment_profile(m: Commerce) -> DataFrame:
    """Payment count and value per payment type and number of installments."""
    pays = m.silver("order_payments")
    agg = pays.groupBy("payment_type", "payment_installments").agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.sum(cents("payment_value")).alias("total"),
        F.count(cents("payment_value")).alias("n_finite"),
    )
    # The mean as the exact cent total over the count: deterministic, unlike a floating-point
    # average whose last digits depend on how rows are partitioned.
    return agg.select(
        "payment_type",
        "payment_installments",
        "n_payments",
        _money(F.col("total")).alias("total_value"),
        F.try_divide(F.col("total").cast("double"), F.col("n_finite").cast("double")).alias("avg_value"),
    )


@over_sources
def payment_reconciliation(m: Commerce) -> DataFrame:
    """What each order was charged for items and freight against what was paid."""
    zero = F.lit(0).cast("decimal(38,2)")
    items = m.silver("order_items").groupBy("order_id").agg(
        (
            F.coalesce(F.sum(cents("price")), zero) + F.coalesce(F.sum(cents(F.coalesce("freight_value", F.lit(0.0)))), zero)
        ).alias("items_total")
    )
    paid = m.silver("order_payments").groupBy("order_id").agg(
        F.coalesce(F.sum(cents("payment_value")), zero).alias("paid_total")
    )
    joined = items.join(paid, "order_id", "full_outer").select(
        "order_id",
        F.coalesce("items_total", zero).alias("items_total"),
        F.coalesce("paid_total", zero).alias("paid_total"),
    )
    diff = F.col("paid_total") - F.col("items_total")
    return joined.select(
        "order_id",
        _money(F.col("items_total")).alias("items_total"),
        _money(F.col("paid_total")).alias("paid_total"),
        _money(diff).alias("difference"),
        (F.abs(diff) <= F.lit(0.01).cast("decimal(4,2)")).alias("matched"),
    )


# --- customers -----------------------------------------------------------------------------------


def _person_orders(m: Commerce) -> DataFrame:
    """Silver orders with a purchase time, tagged with their person; orders with no person drop."""
    persons = customer_persons(m.silver("customers"))
    return (
        m.silver("order_headers")
        .where(F.col("order_purchase_timestamp").isNotNull())
        .join(persons, "customer_id", "inner")
    )


@over_sources
def customer_rfm(m: Commerce) -> DataFrame:
    """Recency (days), frequency (orders) and monetary value (exact revenue) per person."""
    persons = customer_persons(m.silver("customers"))
    sales = m.gold("fact_sales").where(F.col("order_date").isNotNull()).join(persons, "customer_id", "inner")
    reference_day = F.date_add(sales.select(F.max("order_date")).scalar(), 1)
    per_person = sales.groupBy("customer_unique_id").agg(
        F.max("order_date").alias("last_day"),
        F.count_distinct("order_id").alias("frequency"),
        F.coalesce(F.sum(cents("price")), F.lit(0).cast("decimal(38,2)")).alias("monetary"),
    )
    return per_person.select(
        "customer_unique_id",
        F.datediff(reference_day, F.col("last_day")).cast("int").alias("recency_days"),
        "frequency",
        _money(F.col("monetary")).alias("monetary"),
    )


@over_sources
def customer_order_history(m: Commerce) -> DataFrame:
    """First and last purchase, order count and mean gap between consecutive orders per person.

    The mean of consecutive gaps telescopes to (last - first) / (n - 1), so no ordering window over a
    person's orders is needed."""
    per_order = _person_orders(m).groupBy("customer_unique_id", "order_id").agg(
        F.min("order_purchase_timestamp").alias("ts")
    )
    per_person = per_order.groupBy("customer_unique_id").agg(
        F.min("ts").alias("first_purchase"), F.max("ts").alias("last_purchase"), F.count(F.lit(1)).alias("n_orders")
    )
    return per_person.select(
        "customer_unique_id",
        "first_purchase",
        "last_purchase",
        "n_orders",
        F.when(
            F.col("n_orders") > 1, days_between("first_purchase", "last_purchase") / (F.col("n_orders") - 1)
        ).alias("avg_gap_days"),
    )


@over_sources
def cohort_retention(m: Commerce) -> DataFrame:
    """Share of each first-purchase monthly cohort buying again k calendar months later."""
    person_months = _person_orders(m).select(
        "customer_unique_id", month_start("order_purchase_timestamp").alias("month")
    ).distinct()
    cohorts = person_months.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        person_months.join(cohorts, "customer_unique_id")
        .select("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_after"))
        .groupBy("cohort_month", "months_after")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_after",
        "active",
        "cohort_size",
        (F.col("active") / F.col("cohort_size")).alias("retention"),
    )


@over_sources
def approx_distinct_customers_by_month(m: Commerce) -> DataFrame:
    """Estimated distinct buying persons per purchase month (HyperLogLog++, 1% relative error)."""
    persons = customer_persons(m.silver("customers"))
    sales = _dated_sales(m).join(persons, "customer_id", "inner")
    return sales.groupBy("year", "month").agg(
        F.approx_count_distinct("customer_unique_id", rsd=0.01).cast("double").alias("est_persons")
    )


# --- delivery ------------------------------------------------------------------------------------


def _with_state(orders: DataFrame, m: Commerce) -> DataFrame:
    return orders.join(customer_states(m.silver("customers")), "customer_id", "left")


def _delivered(m: Commerce) -> DataFrame:
    return m.silver("order_headers").where(
        (F.col("order_status") == "delivered")
        & F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull()
    )


@over_sources
def delivery_performance_by_state(m: Commerce) -> DataFrame:
    """Mean delivery time and late share of delivered orders per customer state."""
    orders = _with_state(_delivered(m).where(F.col("order_estimated_delivery_date").isNotNull()), m)
    late = date_of("order_delivered_customer_date") > date_of("order_estimated_delivery_date")
    return orders.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_orders"),
        _exact_mean_seconds(seconds_between("order_purchase_timestamp", "order_delivered_customer_date"), 86400.0).alias(
            "avg_delivery_days"
        ),
        F.avg(late.cast("double")).alias("late_share"),
    )


@over_sources
def delivery_time_percentiles(m: Commerce) -> DataFrame:
    """Exact median and 90th percentile of delivery days per customer state (linear interpolation)."""
    orders = _with_state(_delivered(m), m).select(
        "state", days_between("order_purchase_timestamp", "order_delivered_customer_date").alias("days")
    )
    return exact_percentiles(orders, ["state"], "days", {"p50_days": 0.5, "p90_days": 0.9}, count_as="n_orders")


@over_sources
def approx_delivery_percentiles(m: Commerce) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per state (rank error <= 1e-4 * n)."""
    orders = _with_state(_delivered(m), m).select(
        "state", days_between("order_purchase_timestamp", "order_delivered_customer_date").alias("days")
    )
    agg = orders.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.percentile_approx("days", [0.5, 0.9], 10000).alias("q"),
    )
    return agg.select("state", "n_orders", F.col("q")[0].alias("p50_days"), F.col("q")[1].alias("p90_days"))


@over_sources
def late_delivery_orders(m: Commerce) -> DataFrame:
    """Orders delivered on a later date than promised, with whole days late."""
    orders = m.silver("order_headers").select(
        "order_id",
        "customer_id",
        date_of("order_estimated_delivery_date").alias("estimated_date"),
        date_of("order_delivered_customer_date").alias("delivered_date"),
    )
    late = orders.where(F.col("delivered_date") > F.col("estimated_date"))
    return _with_state(late, m).select(
        "order_id",
        "customer_id",
        "state",
        "estimated_date",
        "delivered_date",
        F.datediff("delivered_date", "estimated_date").cast("int").alias("days_late"),
    )


@over_sources
def order_lifecycle(m: Commerce) -> DataFrame:
    """Durations between lifecycle steps per order; anomaly when a step goes back in time."""
    o = m.silver("order_headers")
    durations = o.select(
        "order_id",
        "customer_id",
        (seconds_between("order_purchase_timestamp", "order_approved_at") / 3600.0).alias("hours_to_approval"),
        days_between("order_approved_at", "order_delivered_carrier_date").alias("days_to_carrier"),
        days_between("order_delivered_carrier_date", "order_delivered_customer_date").alias("days_to_customer"),
        F.datediff(date_of("order_delivered_customer_date"), date_of("order_estimated_delivery_date"))
        .cast("int")
        .alias("days_vs_estimate"),
    )
    negative = [F.coalesce(F.col(c) < 0, F.lit(False)) for c in ("hours_to_approval", "days_to_carrier", "days_to_customer")]
    return durations.withColumn("anomaly", negative[0] | negative[1] | negative[2])


@over_sources
def weekday_hour_heatmap(m: Commerce) -> DataFrame:
    """Orders by weekday (1 = Sunday) and hour of purchase."""
    pairs = (
        m.silver("order_headers")
        .where(F.col("order_purchase_timestamp").isNotNull())
        .select("order_id", "order_purchase_timestamp")
        .distinct()
    )
    return pairs.groupBy(
        F.dayofweek("order_purchase_timestamp").alias("weekday"), F.hour("order_purchase_timestamp").alias("hour")
    ).agg(F.count(F.lit(1)).alias("n_orders"))


@over_sources
def order_status_funnel(m: Commerce) -> DataFrame:
    """Distinct orders per normalised status and purchase month."""
    o = m.silver("order_headers").where(F.col("order_purchase_timestamp").isNotNull())
    return o.groupBy(
        F.year("order_purchase_timestamp").alias("year"),
        F.month("order_purchase_timestamp").alias("month"),
        F.lower(F.trim("order_status")).alias("status"),
    ).agg(F.count_distinct("order_id").alias("n_orders"))


@over_sources
def orders_without_items(m: Commerce) -> DataFrame:
    """Silver orders that the sales fact drops because no item references them."""
    items = m.silver("order_items").select("order_id")
    return (
        m.silver("order_headers")
        .join(items, "order_id", "left_anti")
        .select("order_id", "customer_id", "order_status", "order_purchase_timestamp")
    )


@over_sources
def seller_customer_distance(m: Commerce) -> DataFrame:
    """Great-circle distance between seller and customer for each sold item, with its freight."""
    zips = m.zip_locations().select(
        "zip_code", parse_double("lat").alias("lat"), parse_double("lng").alias("lng")
    ).where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    sellers = (
        m.silver("sellers")
        .join(zips, m.silver("sellers")["seller_zip_code_prefix"] == zips["zip_code"], "inner")
        .select("seller_id", F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng"))
    )
    customer_zip = m.silver("customers").groupBy("customer_id").agg(F.min("customer_zip_code_prefix").alias("zip_code"))
    customers = customer_zip.join(zips, "zip_code", "inner").select(
        "customer_id", F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng")
    )
    sales = m.gold("fact_sales").select("order_id", "order_item_id", "customer_id", "seller_id", "freight_value", "price")
    joined = sales.join(sellers, "seller_id", "inner").join(customers, "customer_id", "inner")
    return joined.select(
        "order_id",
        "order_item_id",
        "customer_id",
        haversine_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng")).alias("distance_km"),
        "freight_value",
        "price",
    )


# --- reviews -------------------------------------------------------------------------------------


@over_sources
def review_response_time(m: Commerce) -> DataFrame:
    """Hours from review survey to answer per score."""
    r = m.silver("order_reviews").where(
        F.col("review_creation_date").isNotNull() & F.col("review_answer_timestamp").isNotNull()
    )
    seconds = seconds_between("review_creation_date", "review_answer_timestamp")
    return r.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        _exact_mean_seconds(seconds, 3600.0).alias("avg_hours"),
        F.max(seconds / 3600.0).alias("max_hours"),
    )


@over_sources
def review_text_stats(m: Commerce) -> DataFrame:
    """How often customers write a comment, and how long, per score (length in code points)."""
    r = m.silver("order_reviews")
    msg = F.col("review_comment_message")
    written = msg.isNotNull() & msg.rlike(r"\S")
    chars = F.when(written, F.length(msg))
    return r.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count(chars).alias("n_with_message"),
        F.avg(chars).alias("avg_chars"),
        F.max(chars).cast("int").alias("max_chars"),
    )


@over_sources
def review_word_counts(m: Commerce) -> DataFrame:
    """The 20 words found in most reviews per score, with their total occurrences."""
    r = m.silver("order_reviews").where(F.col("review_comment_message").isNotNull() & F.col("review_score").isNotNull())
    tokens = r.select("review_id", "review_score", F.explode(words("review_comment_message")).alias("word"))
    per_review = tokens.groupBy("review_score", "review_id", "word").agg(F.count(F.lit(1)).alias("n"))
    per_word = per_review.groupBy("review_score", "word").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.sum("n").cast("bigint").alias("n_occurrences")
    )
    w = Window.partitionBy("review_score").orderBy(F.col("n_reviews").desc(), F.col("word").asc())
    return per_word.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 20).select(
        "review_score", "word", "n_reviews", "n_occurrences", F.col("rank").cast("int")
    )


@over_sources
def duplicate_review_texts(m: Commerce) -> DataFrame:
    """Comment texts, lightly normalised, written under at least two review ids."""
    r = m.silver("order_reviews").where(F.col("review_comment_message").isNotNull())
    norm = r.select("review_id", "order_id", normalize_message("review_comment_message").alias("message_norm"))
    return (
        norm.where(F.col("message_norm") != "")
        .groupBy("message_norm")
        .agg(F.count_distinct("review_id").alias("n_reviews"), F.count_distinct("order_id").alias("n_orders"))
        .where(F.col("n_reviews") >= 2)
    )


# --- catalogue and data quality views -----------------------------------------------------------


@over_sources
def approx_median_price_by_category(m: Commerce) -> DataFrame:
    """Approximate median item price per category (rank error <= 1e-4 * n), exact item counts."""
    finite = m.gold("fact_sales").where(is_finite("price"))
    per_product = finite.select("product_id", "price")
    cats = m.gold("dim_products").select("product_id", "category")
    joined = per_product.join(cats, "product_id", "left")
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_items"), F.percentile_approx("price", 0.5, 10000).alias("median_price")
    )


@over_sources
def untranslated_categories(m: Commerce) -> DataFrame:
    """Raw category names with no English translation, and how many products carry them."""
    names = m.raw("category_name_translate").where(F.col("product_category_name_english").isNotNull())
    products = m.raw("products").where(F.col("product_category_name").isNotNull())
    missing = products.join(
        names.select("product_category_name"), "product_category_name", "left_anti"
    )
    return missing.groupBy("product_category_name").agg(F.count_distinct("product_id").alias("n_products"))


@over_sources
def city_spelling_variants(m: Commerce) -> DataFrame:
    """How raw city spellings collapse under the city normalisation."""
    cells = (
        m.raw("customers").select(F.col("customer_city").alias("city"))
        .unionAll(m.raw("sellers").select(F.col("seller_city").alias("city")))
        .unionAll(m.raw("geolocation").select(F.col("geolocation_city").alias("city")))
        .where(F.col("city").isNotNull())
    )
    return cells.groupBy(normalize_city("city").alias("city_norm")).agg(
        F.count_distinct("city").alias("n_spellings"), F.count(F.lit(1)).alias("n_rows")
    )


# --- identity ------------------------------------------------------------------------------------


@over_sources
def customer_identity_components(m: Commerce) -> DataFrame:
    """Person ids that are the same buyer: linked when they share a customer id, or when one order
    id appears under customer ids of both; groups are connected components of these links."""
    from starlayer.operators.graph import connected_components, star_edges

    customers = m.silver("customers").select("customer_id", F.col("customer_unique_id").alias("person"))
    order_persons = (
        m.silver("order_headers").select("order_id", "customer_id").join(customers, "customer_id").select("order_id", "person")
    )
    edges = star_edges(customers, "customer_id", "person").unionByName(star_edges(order_persons, "order_id", "person"))
    nodes = customers.select(F.col("person").alias("node"))
    components = connected_components(nodes, edges)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return components.join(sizes, "component").select(
        F.col("node").alias("customer_unique_id"), F.col("component").alias("component_id"), "component_size"
    )


# --- reporting cube and seller handover ----------------------------------------------------------


@over_sources
def sales_by_state_category_rollup(m: Commerce) -> DataFrame:
    """Items and revenue by purchase year, month, customer state and category, with subtotals for
    (year, month, state), (year, month), (year) and the grand total.

    ``grouping_level`` tells subtotal rows from groups whose key is NULL: it is SQL's
    ``grouping_id`` (bit set for each rolled-up column, year the highest bit). The facts are reduced
    to (year, month, state, product) before the category join, and the rollup itself aggregates
    partially before its shuffle."""
    states = customer_states(m.silver("customers"))
    per_product = (
        m.gold("fact_sales")
        .join(states, "customer_id", "left")
        .groupBy("year", "month", "state", "product_id")
        .agg(F.count(F.lit(1)).alias("n_items"), F.sum(cents("price")).alias("revenue"))
    )
    cats = m.gold("dim_products").select("product_id", "category")
    joined = per_product.join(cats, "product_id", "left")
    return joined.rollup("year", "month", "state", "category").agg(
        F.grouping_id().cast("int").alias("grouping_level"),
        F.sum("n_items").cast("bigint").alias("n_items"),
        F.sum("revenue").cast("double").alias("revenue"),
    )


@over_sources
def seller_delivery_sla(m: Commerce) -> DataFrame:
    """Per seller and purchase month: items whose order was handed to the carrier, and the share
    handed over after the item's shipping limit. The export records the handover per order, so
    every item of an order shares its order's handover time."""
    orders = m.silver("order_headers").select(
        "order_id", "order_purchase_timestamp", "order_delivered_carrier_date"
    )
    items = m.silver("order_items").select("order_id", "seller_id", "shipping_limit_date")
    joined = header_detail_join(items, orders, "order_id").where(
        F.col("seller_id").isNotNull()
        & F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_delivered_carrier_date").isNotNull()
        & F.col("shipping_limit_date").isNotNull()
    )
    late = (F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")).cast("int")
    per_month = joined.groupBy(
        "seller_id",
        F.year("order_purchase_timestamp").alias("year"),
        F.month("order_purchase_timestamp").alias("month"),
    ).agg(F.count(F.lit(1)).alias("n_items"), F.sum(late).cast("bigint").alias("n_late_handover"))
    return per_month.withColumn("late_handover_share", F.col("n_late_handover") / F.col("n_items"))
