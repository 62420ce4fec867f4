"""What held when: open orders per day, customers' addresses over time, the view before a purchase, and what was
known about a seller at each purchase.

These queries order events in time. One person or user can have any number of them, so no window runs
over all rows of a key: rows are ordered within a day or an hour, and a short table with one row for
each of those carries what came before from one to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlayer.functions import date_of
from starlayer.plans.commerce import Commerce, over_sources

STAGES = ("purchased", "approved", "in_transit")
NEVER = "9999-12-31"


def awaited_orders(orders: DataFrame) -> DataFrame:
    """Silver orders that are or were on their way: with a purchase time, not cancelled or unavailable,
    and not called delivered without a time of delivery."""
    status = F.coalesce(F.lower(F.trim("order_status")), F.lit(""))
    lost = status.isin("canceled", "unavailable") | ((status == "delivered") & F.col("order_delivered_customer_date").isNull())
    return orders.where(F.col("order_purchase_timestamp").isNotNull() & ~lost)


def _merged_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Overlapping or touching spans of equal keys as one (columns ``start`` and ``end``, end excluded)."""
    order = Window.partitionBy(*keys).orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = F.coalesce((F.col("start") > reached).cast("int"), F.lit(1))
    numbered = spans.distinct().withColumn("opened", opened).withColumn("span", F.sum("opened").over(order))
    return numbered.groupBy(*keys, "span").agg(F.min("start").alias("start"), F.max("end").alias("end"))


@over_sources
def daily_order_backlog(m: Commerce) -> DataFrame:
    """Distinct orders open at the end of each day by stage, and how many are past their promised date.

    Each order gives a span of days for each stage it was in. A span adds one on its first day and takes
    one away on the day after its last; the running sum of these is the number open, so the work grows
    with the orders and not with the days they stay open."""
    never = F.lit(NEVER).cast("date")
    orders = awaited_orders(m.silver("order_headers")).select(
        "order_id",
        date_of("order_purchase_timestamp").alias("bought"),
        F.coalesce(date_of("order_approved_at"), never).alias("approved"),
        F.coalesce(date_of("order_delivered_carrier_date"), never).alias("sent"),
        F.coalesce(date_of("order_delivered_customer_date"), never).alias("arrived"),
        F.coalesce(F.date_add(date_of("order_estimated_delivery_date"), 1), never).alias("overdue_from"),
    )
    stages = {
        "purchased": (F.col("bought"), F.least("approved", "sent", "arrived")),
        "approved": (F.greatest("bought", "approved"), F.least("sent", "arrived")),
        "in_transit": (F.greatest("bought", "sent"), F.col("arrived")),
    }

    def span(stage: str, start: Column, end: Column, overdue: bool) -> Column:
        return F.struct(F.lit(stage).alias("stage"), F.lit(overdue).alias("overdue"), start.alias("start"), end.alias("end"))

    spans = [span(stage, start, end, False) for stage, (start, end) in stages.items()]
    spans += [span(stage, F.greatest(start, "overdue_from"), end, True) for stage, (start, end) in stages.items()]
    open_spans = orders.select("order_id", F.inline(F.array(*spans))).where(F.col("start") < F.col("end"))
    steps = _merged_spans(open_spans, ["order_id", "stage", "overdue"]).select(
        "stage", "overdue", F.inline(F.array(F.struct(F.col("start").alias("date"), F.lit(1).alias("step")), F.struct(F.col("end").alias("date"), F.lit(-1).alias("step"))))
    )
    changes = steps.groupBy("date", "stage").agg(
        F.sum(F.when(~F.col("overdue"), F.col("step"))).alias("n_open"), F.sum(F.when(F.col("overdue"), F.col("step"))).alias("n_overdue")
    )
    days = orders.agg(F.min("bought").alias("first"), F.max("bought").alias("last")).where(F.col("first").isNotNull())
    calendar = days.select(F.explode(F.sequence("first", "last")).alias("date")).crossJoin(
        m.spark.createDataFrame([(s,) for s in STAGES], "stage string")
    )
    so_far = Window.partitionBy("stage").orderBy("date")
    return calendar.join(changes, ["date", "stage"], "left").select(
        "date",
        "stage",
        *[F.coalesce(F.sum(n).over(so_far), F.lit(0)).cast("bigint").alias(n) for n in ("n_open", "n_overdue")],
    )


def value_versions(observed: DataFrame, key: str, at: str, value: str) -> DataFrame:
    """Runs of equal ``value`` in time order: ``key, version, value, valid_from, valid_to``.

    ``observed`` has one row for each key and moment ``at``, without NULLs. A version ends where the next
    begins; the last has no end."""
    rows = observed.withColumn("__day", F.to_date(at))
    in_day = Window.partitionBy(key, "__day").orderBy(at)
    by_day = Window.partitionBy(key).orderBy("__day")
    days = rows.groupBy(key, "__day").agg(F.max_by(value, at).alias("__last"))
    days = days.select(key, "__day", F.lag("__last").over(by_day).alias("__day_before"))
    before = F.coalesce(F.lag(value).over(in_day), F.when(F.row_number().over(in_day) == 1, F.col("__day_before")))
    starts = rows.join(days, [key, "__day"]).withColumn("__before", before)
    starts = starts.where(F.col("__before").isNull() | (F.col("__before") != F.col(value))).select(key, "__day", at, value)
    moved = starts.groupBy(key, "__day").agg(F.count(F.lit(1)).alias("__n"), F.min(at).alias("__first"))
    earlier = F.coalesce(F.sum("__n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    moved = moved.select(key, "__day", earlier.alias("__earlier"), F.lead("__first").over(by_day).alias("__next_day"))
    numbered = starts.withColumn("__number", F.row_number().over(in_day)).withColumn("__next", F.lead(at).over(in_day))
    return numbered.join(moved, [key, "__day"]).select(
        key,
        (F.col("__earlier") + F.col("__number")).cast("int").alias("version"),
        value,
        F.col(at).alias("valid_from"),
        F.coalesce("__next", "__next_day").alias("valid_to"),
    )


def customer_addresses(m: Commerce) -> DataFrame:
    """Where each person lived, by zip prefix, from one purchase to the next that gives another one.

    Leading zeros that a prefix has lost are put back, so they don't look like a move."""
    zip_code = F.col("customer_zip_code_prefix")
    records = m.silver("customers").groupBy("customer_id").agg(
        F.min("customer_unique_id").alias("customer_unique_id"), F.min_by(zip_code, "customer_unique_id").alias("zip_code")
    )
    bought = m.silver("order_headers").select("customer_id", F.col("order_purchase_timestamp").alias("bought"))
    padded = F.when(F.length("zip_code") < 5, F.lpad("zip_code", 5, "0")).otherwise(F.col("zip_code"))
    seen = bought.where("bought IS NOT NULL").join(records, "customer_id").where("zip_code IS NOT NULL AND customer_unique_id IS NOT NULL")
    addresses = seen.groupBy("customer_unique_id", "bought").agg(F.min(padded).alias("zip_code"))
    versions = value_versions(addresses, "customer_unique_id", "bought", "zip_code")
    return versions.withColumn("is_current", F.col("valid_to").isNull())


def purchase_last_view(spark: SparkSession, source_root: str) -> DataFrame:
    """The last view of the same user before each purchase event."""
    return last_view_before_purchase(spark.read.parquet(f"{source_root}/events.parquet"))


def last_view_before_purchase(events: DataFrame) -> DataFrame:
    """For each distinct purchase (``event_id``, ``user_id``, ``ts``) its user's latest earlier view; of
    several at one moment, the largest ``event_id``.

    Views are carried forward within each hour, and from hour to hour through a table that has one row
    for each user and hour."""
    view = F.col("event_type") == "view"
    rows = (
        events.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull() & F.col("event_type").isin("view", "purchase"))
        .select("event_id", "user_id", F.col("ts").cast("timestamp_ntz").alias("ts"), view.alias("is_view"))
        .distinct()
        .withColumn("viewed", F.when(F.col("is_view"), F.struct("ts", F.coalesce("event_id", F.lit(-(1 << 63))).alias("order"), "event_id")))
        .withColumn("hour", F.date_trunc("hour", F.col("ts")))
    )
    # Purchases come before views of the same moment, which are not earlier.
    in_hour = Window.partitionBy("user_id", "hour").orderBy("ts", "is_view").rowsBetween(Window.unboundedPreceding, 0)
    by_hour = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("user_id", "hour").agg(F.max("viewed").alias("last"))
    hours = hours.select("user_id", "hour", F.max("last").over(by_hour).alias("carried"))
    purchases = rows.withColumn("recent", F.max("viewed").over(in_hour)).where(~F.col("is_view"))
    latest = purchases.join(hours, ["user_id", "hour"]).withColumn("latest", F.coalesce("recent", "carried"))
    return latest.select(
        "event_id", "user_id", F.col("ts").alias("purchase_time"), F.col("latest.event_id").alias("view_id"), F.col("latest.ts").alias("view_time")
    )


def totals_before(changes: DataFrame, key: str, at: str, amounts: list[str]) -> DataFrame:
    """``key, at`` and the sum of each of ``amounts`` over all earlier moments of the same key; one row for each
    moment that ``changes`` has. Columns ``key`` and ``at`` are without NULLs."""
    sums = [F.sum(a).alias(a) for a in amounts]
    moments = changes.groupBy(key, at).agg(*sums).withColumn("__day", F.to_date(at))
    in_day = Window.partitionBy(key, "__day").orderBy(at).rowsBetween(Window.unboundedPreceding, -1)
    by_day = Window.partitionBy(key).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy(key, "__day").agg(*sums).select(key, "__day", *[F.sum(a).over(by_day).alias(f"__{a}") for a in amounts])
    near = moments.select(key, at, "__day", *[F.sum(a).over(in_day).alias(a) for a in amounts])
    none = F.lit(0)
    return near.join(days, [key, "__day"]).select(key, at, *[(F.coalesce(a, none) + F.coalesce(f"__{a}", none)).alias(a) for a in amounts])


def order_times(m: Commerce) -> DataFrame:
    """Each purchased order once, with the times of its row with the smallest ``customer_id``."""
    times = ["order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"]
    first = m.silver("order_headers").groupBy("order_id").agg(F.min_by(F.struct(*times), "customer_id").alias("t"))
    return first.select("order_id", *[f"t.{c}" for c in times]).where(F.col(times[0]).isNotNull())


@over_sources
def seller_record_at_purchase(m: Commerce) -> DataFrame:
    """For each order of a seller, what was known about the seller when it was purchased: earlier orders, how many
    of them had arrived and how many of those late, and the mean score of the reviews answered by then.

    Models that learn from these columns see nothing of the future. An order, its delivery and its reviews each
    change the record at their own moment, but never before the purchase."""
    bought, arrived = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    late = F.coalesce(date_of(arrived) > date_of("order_estimated_delivery_date"), F.lit(False))
    sold = m.gold("fact_sales").where(F.col("seller_id").isNotNull()).select("seller_id", "order_id").distinct()
    orders = sold.join(order_times(m), "order_id")
    amounts = ["n_orders", "n_delivered", "n_late", "n_scores", "scores"]

    def change(at: Column, **values: Column | int) -> Column:
        return F.struct(at.alias("at"), *[F.lit(values.get(a, 0)).cast("long").alias(a) for a in amounts])

    delivery = change(F.when(arrived.isNotNull(), F.greatest(bought, arrived)), n_delivered=1, n_late=late.cast("int"))
    of_orders = orders.select("seller_id", F.inline(F.array(change(bought, n_orders=1), delivery)))
    answered = m.silver("order_reviews").where("review_score IS NOT NULL AND review_answer_timestamp IS NOT NULL")
    answered = answered.select("order_id", "review_score", "review_answer_timestamp")
    review = change(F.greatest(bought, F.col("review_answer_timestamp")), n_scores=1, scores=F.col("review_score"))
    of_reviews = orders.join(answered, "order_id").select("seller_id", F.inline(F.array(review)))
    record = totals_before(of_orders.unionByName(of_reviews).where("at IS NOT NULL"), "seller_id", "at", amounts)
    return orders.select("seller_id", "order_id", bought.alias("at")).join(record, ["seller_id", "at"]).select(
        "seller_id",
        "order_id",
        F.col("at").alias("purchase_time"),
        "n_orders",
        "n_delivered",
        "n_late",
        F.when(F.col("n_scores") > 0, F.col("scores") / F.col("n_scores")).alias("avg_score"),
    )
