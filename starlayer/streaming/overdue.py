"""Alerts for orders whose promised date passes without a delivery.

The stream tells when an order was placed and when it was delivered. Every batch compares all open orders with
the latest time that it has heard of, so the alert comes when the stream's time passes the moment an order
is due, though nothing more is heard of the order. Open orders are kept in a table, one version for each batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starlayer.functions import date_of
from starlayer.plans.timelines import awaited_orders
from starlayer.streaming.jobs import start_writer

MESSAGE_SCHEMA = "order_id string, customer_id string, event string, at timestamp_ntz, promised_date date"
ALERT_SCHEMA = "order_id string, customer_id string, promised_date date"
_FOLLOWED_SCHEMA = f"{ALERT_SCHEMA}, delivered timestamp_ntz, alerted boolean, raised boolean"


def order_messages(silver_orders: DataFrame) -> DataFrame:
    """What a shop sends about its orders: ``placed`` with the promised date, and ``delivered``, each with its time.

    Cancelled orders, and those called delivered without a time, send nothing."""
    orders = awaited_orders(silver_orders).where(F.col("order_estimated_delivery_date").isNotNull())
    placed = F.struct(
        F.lit("placed").alias("event"),
        F.col("order_purchase_timestamp").alias("at"),
        date_of("order_estimated_delivery_date").alias("promised_date"),
    )
    delivered = F.struct(
        F.lit("delivered").alias("event"), F.col("order_delivered_customer_date").alias("at"), F.lit(None).cast("date").alias("promised_date")
    )
    return orders.select("order_id", "customer_id", F.inline(F.array(placed, delivered))).where(F.col("at").isNotNull())


def follow_orders(table: str, followed: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes the alerts of a batch to ``table`` and the orders still open after it
    to ``followed``, each under the batch's id.

    A batch reads only the version of the batch before it, so replaying it writes the same again. An order is
    followed until it was placed and delivered, and either came in time or has had its alert."""

    def follow(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        placed = F.col("event") == "placed"
        heard = batch.select(
            "order_id",
            "customer_id",
            F.when(placed, F.col("promised_date")).alias("promised_date"),
            F.when(~placed, F.col("at")).alias("delivered"),
            F.lit(False).alias("alerted"),
        )
        if batch_id > 0:
            before = spark.read.schema(_FOLLOWED_SCHEMA).parquet(f"{followed}/batch_id={batch_id - 1}")
            still_open = before.where(~F.col("alerted") | F.col("delivered").isNull())
            heard = heard.unionByName(still_open.select(heard.columns))
        orders = heard.groupBy("order_id", "customer_id").agg(
            F.max("promised_date").alias("promised_date"), F.min("delivered").alias("delivered"), F.max("alerted").alias("alerted")
        )
        due = F.date_add("promised_date", 1).cast("timestamp_ntz")
        in_time = F.coalesce(F.col("delivered") < due, F.lit(False))
        overdue = F.coalesce(due < F.col("latest"), F.lit(False)) & ~in_time
        now = (
            orders.crossJoin(F.broadcast(batch.agg(F.max("at").alias("latest"))))
            .where(~in_time)
            .withColumn("raised", overdue & ~F.col("alerted"))
            .withColumn("alerted", F.col("alerted") | F.col("raised"))
        )
        version = f"{followed}/batch_id={batch_id}"
        now.select("order_id", "customer_id", "promised_date", "delivered", "alerted", "raised").write.mode("overwrite").parquet(version)
        alerts = spark.read.schema(_FOLLOWED_SCHEMA).parquet(version).where("raised").select("order_id", "customer_id", "promised_date")
        alerts.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    return follow


def start_overdue_alerts(messages: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append to ``table`` every order with no delivery before the midnight that ends its promised date, once the
    stream has a later message. Each is written once (see :func:`read_overdue_alerts`).

    ``messages`` is a stream of :func:`order_messages` in order of time, each sent once. A later delivery
    withdraws nothing. The open orders are kept beside the stream's progress, in ``checkpoint``."""
    follow = follow_orders(table, f"{checkpoint}/open_orders")
    return start_writer(messages.writeStream.foreachBatch(follow), checkpoint, available_now)


def read_overdue_alerts(spark: SparkSession, table: str) -> DataFrame:
    """``order_id, customer_id, promised_date`` of all alerts in a table of :func:`start_overdue_alerts`."""
    return spark.read.schema(ALERT_SCHEMA).parquet(table).select("order_id", "customer_id", "promised_date")
