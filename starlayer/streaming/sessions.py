"""Visits of users, kept up to date while their events arrive, however late.

Time is cut into slots as long as the gap that ends a visit. Two events of one slot are always of one visit, so
only the first and last moment of each user's slots decide where visits begin and end. A late event changes the
moments of its slot, and with them the visits that it extends or joins. However many events a user has, a year
gives them no more than about 2,200 slots of four hours, and only these are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starlayer.functions.calendar import wall_clock_seconds
from starlayer.streaming.jobs import start_writer

EVENT_SCHEMA = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"
GAP_SECONDS = 4 * 3600
_STORED_SCHEMA = "user_id bigint, ts timestamp_ntz, event_id bigint, bought boolean"


def start_event_sessions(events: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Add arriving events to ``table``, from which :func:`read_event_sessions` reads the visits as of the latest
    committed batch. Events without a time or user are left out. The file sink's log makes a batch visible whole,
    and only once if it is replayed."""
    bought = F.coalesce(F.col("event_type") == "purchase", F.lit(False)).alias("bought")
    rows = events.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull()).select("user_id", "ts", "event_id", bought)
    return start_writer(rows.writeStream.format("parquet").outputMode("append"), checkpoint, available_now, table)


def read_event_sessions(spark: SparkSession, table: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """The visits in a table of :func:`start_event_sessions`."""
    return event_sessions(spark.read.schema(_STORED_SCHEMA).parquet(table), gap_seconds)


def event_sessions(events: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """``user_id, session_start, session_end, n_events, n_purchases`` for each visit: a longest run of events in
    which each comes less than ``gap_seconds`` after the one before.

    ``events`` has ``user_id``, ``ts``, ``event_id`` and ``bought``. Repeated rows change nothing. An event counts
    once in each visit that it falls in; events without an id extend visits but are not counted."""
    slot = F.floor(wall_clock_seconds("ts") / gap_seconds).alias("slot")
    merged = (
        events.groupBy("user_id", slot, "event_id")
        .agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.max("bought").alias("bought"))
    )
    by_slot = Window.partitionBy("user_id").orderBy("slot")
    pause = F.col("first") - F.lag("last").over(by_slot)
    starts = F.coalesce(pause >= F.make_dt_interval(secs=F.lit(gap_seconds)), F.lit(True))
    visit = Window.partitionBy("user_id", "visit")
    slots = (
        merged.groupBy("user_id", "slot")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("starts", starts.cast("int"))
        .withColumn("visit", F.sum("starts").over(by_slot))
        .select("user_id", "slot", F.min("first").over(visit).alias("session_start"), F.max("last").over(visit).alias("session_end"))
    )
    key = ["user_id", "session_start", "session_end"]
    counted = merged.join(slots, ["user_id", "slot"]).groupBy(*key, "event_id").agg(F.max("bought").alias("bought"))
    purchases = F.count(F.when(F.col("bought"), F.col("event_id")))
    return counted.groupBy(*key).agg(F.count("event_id").alias("n_events"), purchases.alias("n_purchases"))
