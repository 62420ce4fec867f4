"""Streaming jobs on the order, item and review exports.

Each ``start_*`` function takes a streaming DataFrame of raw rows (see ``streaming.sources``),
sink and checkpoint paths, and an optional trigger; it returns the started ``StreamingQuery``.
With ``available_now=True`` the query processes what has arrived, in as many batches as the source
limits allow, and stops; started again on the same checkpoint it continues with new files only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starlayer.functions import cents, parse_double, parse_int, parse_timestamp
from starlayer.functions.calendar import wall_clock_seconds
from starlayer.operators.cleaning import HEX32_PATTERN, drop_null_keys, enforce_key
from starlayer.plans import schemas
from starlayer.plans import tables as T
from starlayer.plans.silver import prepare_orders


def start_writer(writer, checkpoint: str, available_now: bool, path: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(path) if path is not None else writer.start()


# --- bronze ingest -------------------------------------------------------------------------------


def start_bronze_ingest(raw: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append arriving rows unchanged to a Parquet table. The file sink records each committed
    batch in the table's own log, so a restart never writes a batch twice and readers only see
    committed files."""
    return start_writer(raw.writeStream.format("parquet").outputMode("append"), checkpoint, available_now, table)


# --- dedupe --------------------------------------------------------------------------------------


def deduplicated_orders(raw: DataFrame) -> DataFrame:
    """Parsed orders, one row per (order_id, customer_id) ever seen, emitted once, never updated.

    The keys seen are kept in the state store; exact deduplication over an unbounded stream needs
    them all, so clusters should use the RocksDB state store for this job."""
    key = list(T.ORDERS.key)
    return drop_null_keys(prepare_orders(raw), key).dropDuplicates(key)


def start_orders_dedupe(raw: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    df = deduplicated_orders(raw)
    return start_writer(df.writeStream.format("parquet").outputMode("append"), checkpoint, available_now, table)


# --- distinct orders per status ------------------------------------------------------------------


def status_counts(raw: DataFrame) -> DataFrame:
    """Running count of distinct orders per normalised status (trimmed, lower case; NULL a status).

    Deduplicating (status, order_id) first turns the distinct count into a plain count, which
    streaming aggregation supports; both steps are partitioned by their keys."""
    pairs = raw.where(F.col("order_id").isNotNull()).select(
        F.lower(F.trim("order_status")).alias("status"), "order_id"
    )
    return pairs.dropDuplicates(["status", "order_id"]).groupBy("status").agg(F.count(F.lit(1)).alias("n_orders"))


def start_status_counts(raw: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Publish the full, updated counts after every batch (one row per status) as a new version
    ``<table>/batch=<id>``; a version is complete once its write commits, and readers take the
    newest one (:func:`read_status_counts`), so they never see a half-written table. Replaying a
    batch rewrites the same version."""

    def publish(counts: DataFrame, batch_id: int) -> None:
        counts.coalesce(1).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    writer = status_counts(raw).writeStream.outputMode("complete").foreachBatch(publish)
    return start_writer(writer, checkpoint, available_now)


def read_status_counts(spark: SparkSession, table: str) -> DataFrame:
    """The counts published by the latest batch."""
    versions = spark.read.parquet(table)
    latest = versions.agg(F.max("batch")).first()[0]
    return versions.where(F.col("batch") == latest).select("status", "n_orders")


# --- upsert into silver orders -------------------------------------------------------------------

def start_order_upsert(raw: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Add each arriving batch of order rows, cleaned like silver, to ``table``.

    Which row of a key stays does not depend on the order of arrival, so a batch rewrites no stored row:
    :func:`read_upserted_orders` settles repeated keys. The file sink commits each batch in the table's own
    log, so it becomes visible whole, and only once if it is replayed."""
    rows = drop_null_keys(prepare_orders(raw), list(T.ORDERS.key))
    return start_writer(rows.writeStream.format("parquet").outputMode("append"), checkpoint, available_now, table)


def read_upserted_orders(spark: SparkSession, table: str) -> DataFrame:
    """The merged orders as of the latest committed batch, one row per key."""
    rows = spark.read.schema(schemas.SILVER[T.ORDERS.name]).parquet(table)
    return enforce_key(rows, list(T.ORDERS.key))


# --- low score alerts ----------------------------------------------------------------------------


def low_score_alerts(raw_reviews: DataFrame, silver_orders: DataFrame) -> DataFrame:
    """One alert per low-score review (score 1 or 2, well-formed id), with the order's customer.

    A stream-static left join to the silver orders (a fixed lookup); repeats of a review are
    dropped with state keyed by the alert itself."""
    reviews = raw_reviews.where(F.col("review_id").rlike(HEX32_PATTERN)).select(
        "review_id", "order_id", parse_int("review_score").alias("review_score")
    )
    low = reviews.where(F.col("review_score").isin(1, 2))
    customers = silver_orders.select("order_id", "customer_id")
    alerts = low.join(customers, "order_id", "left").select("review_id", "order_id", "customer_id", "review_score")
    return alerts.dropDuplicates(["review_id", "order_id", "customer_id", "review_score"])


def start_low_score_alerts(
    raw_reviews: DataFrame, silver_orders: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    df = low_score_alerts(raw_reviews, silver_orders)
    return start_writer(df.writeStream.format("parquet").outputMode("append"), checkpoint, available_now, table)


# --- hourly revenue with a lateness allowance ----------------------------------------------------

LATENESS = "2 days"
# An order and its items may arrive this far apart.
ARRIVE_WITHIN_DAYS = 7
SALES_FEED_SCHEMA = "order_id string, order_item_id string, product_id string, purchase timestamp_ntz, price double"


def event_time(ntz: str) -> Column:
    """A wall-clock ``timestamp_ntz`` as the instant with the same UTC reading, so watermarks and
    hourly windows follow wall-clock hours whatever the session zone."""
    return F.timestamp_seconds(wall_clock_seconds(ntz))


def sales_feed(raw_orders: DataFrame, raw_items: DataFrame, within_days: int = ARRIVE_WITHIN_DAYS) -> DataFrame:
    """Items with the purchase time of their order, from a stream of files of each.

    The join waits for the other side by time of arrival (that of the file), whatever dates the rows
    hold. Items whose order has not arrived after ``within_days`` come out with a NULL purchase time."""
    wait = f"{within_days} days"
    arrival = F.col("_metadata.file_modification_time")
    orders = raw_orders.select(
        F.col("order_id").alias("of_order"),
        parse_timestamp("order_purchase_timestamp").alias("purchase"),
        arrival.alias("order_arrival"),
    ).withWatermark("order_arrival", wait)
    items = raw_items.select(
        "order_id", "order_item_id", "product_id", parse_double("price").alias("price"), arrival.alias("item_arrival")
    ).withWatermark("item_arrival", wait)
    span = F.expr(f"INTERVAL {within_days} DAYS")
    together = (F.col("order_arrival") >= F.col("item_arrival") - span) & (F.col("order_arrival") <= F.col("item_arrival") + span)
    joined = items.join(orders, (F.col("order_id") == F.col("of_order")) & together, "left_outer")
    return joined.select("order_id", "order_item_id", "product_id", "purchase", "price")


def start_sales_feed(
    raw_orders: DataFrame, raw_items: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    writer = sales_feed(raw_orders, raw_items).writeStream.format("parquet").outputMode("append")
    return start_writer(writer, checkpoint, available_now, table)


def hourly_revenue(sales: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Items and revenue per purchase hour from a stream of the sales feed.

    An hour is emitted, final, once a purchase more than ``lateness`` after its end has been seen. Rows that
    come later are left out here (Spark reports their number with the query's progress) and stay in the
    feed. An item that is repeated counts once, at its
    lowest price. Revenue sums finite, non-negative prices exactly to the cent."""
    first = F.min("purchase")
    hourly = (
        sales.where(F.col("purchase").isNotNull() & (F.col("price") >= 0))
        .withColumn("purchase_time", event_time("purchase"))
        .withWatermark("purchase_time", lateness)
        .groupBy(F.window("purchase_time", "1 hour").alias("hour"), "order_id", "order_item_id", "product_id")
        .agg(F.min("purchase").alias("purchase"), F.min("price").alias("price"))
        .groupBy("hour")
        .agg(
            F.make_timestamp_ntz(F.year(first), F.month(first), F.dayofmonth(first), F.hour(first), F.lit(0), F.lit(0)).alias(
                "hour_start"
            ),
            F.count(F.lit(1)).alias("n_items"),
            F.sum(cents("price")).cast("double").alias("revenue"),
        )
    )
    return hourly.select("hour_start", "n_items", "revenue")


def start_hourly_revenue(
    spark: SparkSession, feed: str, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Hourly revenue from the table that :func:`start_sales_feed` writes."""
    sales = spark.readStream.schema(SALES_FEED_SCHEMA).parquet(feed)
    return start_writer(hourly_revenue(sales).writeStream.format("parquet").outputMode("append"), checkpoint, available_now, table)


# --- late arrivals -------------------------------------------------------------------------------

LATE_AFTER_HOURS = 24.0


def flag_late_orders(state_root: str, lag_hours: float = LATE_AFTER_HOURS) -> Callable:
    """A ``foreachBatch`` function flagging orders whose purchase time lags the latest purchase
    time seen before them by more than ``lag_hours``.

    "Before" follows arrival order: earlier batches, then earlier files of the batch (column ``arrival``:
    time, path and start of the piece of a file), then earlier rows of the same piece. Each piece has its own
    running maximum (a window within it, so no task sees more than its split), the pieces' maxima
    form a table with one row per piece, and the latest time of a batch and all before it is one
    number kept per batch id under ``state_root/state``. Flags go to ``state_root/flags``; a batch
    only reads the state of the batch before it, so replaying it rewrites the same output."""

    def flag(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        root = state_root.rstrip("/")
        arrived = batch.select(
            "order_id",
            "customer_id",
            parse_timestamp("order_purchase_timestamp").alias("purchase_time"),
            F.col("arrival").alias("__part"),
            F.monotonically_increasing_id().alias("__pos"),
        )
        before = f"{root}/state/batch_id={batch_id - 1}"
        seen = spark.read.schema("latest timestamp_ntz").parquet(before).first()[0] if batch_id > 0 else None
        within = Window.partitionBy("__part").orderBy("__pos").rowsBetween(Window.unboundedPreceding, -1)
        arrived = arrived.withColumn("__before_in_part", F.max("purchase_time").over(within))
        part_max = arrived.groupBy("__part").agg(F.max("purchase_time").alias("__part_max"))
        earlier_parts = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
        part_prefix = part_max.select("__part", F.max("__part_max").over(earlier_parts).alias("__before_parts"))
        latest_before = F.greatest(F.lit(seen).cast("timestamp_ntz"), "__before_parts", "__before_in_part")
        lag = (wall_clock_seconds(latest_before) - wall_clock_seconds("purchase_time")) / 3600.0
        flagged = (
            arrived.join(part_prefix, "__part", "left")
            .where(F.col("order_id").isNotNull())
            .select(
                "order_id",
                "customer_id",
                "purchase_time",
                latest_before.alias("latest_seen"),
                lag.alias("lag_hours"),
                F.coalesce(lag > lag_hours, F.lit(False)).alias("is_late"),
            )
        )
        flagged.write.mode("overwrite").parquet(f"{root}/flags/batch_id={batch_id}")
        batch_max = part_max.agg(F.max("__part_max")).first()[0]
        latest = max([x for x in (seen, batch_max) if x is not None], default=None)
        spark.createDataFrame([(latest,)], "latest timestamp_ntz").write.mode("overwrite").parquet(
            f"{root}/state/batch_id={batch_id}"
        )

    return flag


def start_late_order_detection(raw: DataFrame, state_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    piece = [F.col(f"_metadata.{name}") for name in ("file_modification_time", "file_path", "file_block_start")]
    arriving = raw.select("order_id", "customer_id", "order_purchase_timestamp", F.struct(*piece).alias("arrival"))
    return start_writer(arriving.writeStream.foreachBatch(flag_late_orders(state_root)), checkpoint, available_now)
