"""Streaming operators on small made-up arrivals: restart from a checkpoint and late arrivals."""

from __future__ import annotations

import datetime

from starlayer.plans import tables as T
from starlayer.streaming import jobs, overdue, sessions
from starlayer.streaming.sources import export_stream

ORDER_COLS = T.ORDERS.schema_ddl


def _order(i: str, ts: str | None, status: str = "delivered"):
    return (i, f"c{i}", status, ts, None, None, None, "2023-01-20 00:00:00")


def test_late_orders_follow_arrival_order(spark, tmp_path):
    # Made-up arrivals: one file per batch, rows in the order they arrived.
    landing = str(tmp_path / "landing")
    batches = [
        [_order("1", "2023-01-01 10:00:00"), _order("2", "2023-01-05 10:00:00"), _order("3", "2023-01-02 09:00:00")],
        [_order("4", "2023-01-04 12:00:00"), _order("5", "2023-01-06 00:00:00"), _order("6", None)],
    ]
    for rows in batches:
        spark.createDataFrame(rows, ORDER_COLS).coalesce(1).write.mode("append").parquet(landing)
        stream = export_stream(spark, landing, T.ORDERS, max_files_per_trigger=1)
        jobs.start_late_order_detection(stream, str(tmp_path / "late"), str(tmp_path / "ck")).awaitTermination()
    flags = {r.order_id: r.is_late for r in spark.read.parquet(str(tmp_path / "late/flags")).collect()}
    assert flags == {"1": False, "2": False, "3": True, "4": False, "5": False, "6": False}


def test_bronze_ingest_restarts_without_duplicates(spark, tmp_path):
    landing, table, ck = (str(tmp_path / p) for p in ("landing", "bronze", "ck"))
    rows = [_order(str(i), "2023-01-01 10:00:00") for i in range(5)]
    for part in (rows[:2], rows[2:]):
        spark.createDataFrame(part, ORDER_COLS).write.mode("append").parquet(landing)
        stream = export_stream(spark, landing, T.ORDERS, max_files_per_trigger=1)
        jobs.start_bronze_ingest(stream, table, ck).awaitTermination()
        jobs.start_bronze_ingest(export_stream(spark, landing, T.ORDERS), table, ck).awaitTermination()
    assert sorted(r.order_id for r in spark.read.parquet(table).collect()) == ["0", "1", "2", "3", "4"]


def test_hourly_revenue_matches_brute_force_for_closed_hours(spark, tmp_path):
    # Made-up orders and items arriving in time order, in two batches per stream.
    items_cols = T.ORDER_ITEMS.schema_ddl
    orders = [
        [_order("1", "2023-01-01 10:15:00"), _order("2", "2023-01-01 10:45:00"), _order("3", "2023-01-02 08:00:00")],
        [_order("4", "2023-01-05 09:00:00"), _order("5", "2023-01-09 12:00:00")],
        [_order("6", "2023-01-20 10:00:00")],
    ]
    items = [
        [
            ("1", "1", "p", "s", "2023-01-03 10:15:00", "10.10", "1"),
            ("1", "1", "p", "s", "2023-01-03 10:15:00", "10.10", "1"),
            ("1", "2", "p", "s", "2023-01-03 10:15:00", "n/a", "1"),
            ("2", "1", "p", "s", None, "5.05", "1"),
            ("3", "1", "p", "s", "2023-01-04 08:00:00", "-1.00", "1"),
        ],
        [("4", "1", "p", "s", "2023-01-07 09:00:00", "7.00", "1"), ("5", "1", "p", "s", "2023-01-11 12:00:00", "3.00", "1")],
        [("6", "1", "p", "s", "2023-01-22 10:00:00", "1.00", "1")],
    ]
    o_land, i_land = str(tmp_path / "orders"), str(tmp_path / "items")
    feed, table = str(tmp_path / "sales"), str(tmp_path / "hourly")
    for o_rows, i_rows in zip(orders, items):
        spark.createDataFrame(o_rows, ORDER_COLS).coalesce(1).write.mode("append").parquet(o_land)
        spark.createDataFrame(i_rows, items_cols).coalesce(1).write.mode("append").parquet(i_land)
        streams = export_stream(spark, o_land, T.ORDERS), export_stream(spark, i_land, T.ORDER_ITEMS)
        jobs.start_sales_feed(*streams, feed, str(tmp_path / "ck1")).awaitTermination()
        jobs.start_hourly_revenue(spark, feed, table, str(tmp_path / "ck2")).awaitTermination()
    got = {(str(r.hour_start), r.n_items, r.revenue) for r in spark.read.parquet(table).collect()}
    # Emitted: every hour that ended two days before the latest purchase. The repeated item counts once; the item
    # priced -1.00 and the one without a price are left out.
    assert got == {("2023-01-01 10:00:00", 2, 15.15), ("2023-01-05 09:00:00", 1, 7.0), ("2023-01-09 12:00:00", 1, 3.0)}


def test_late_orders_follow_the_time_of_files_not_their_size(spark, tmp_path):
    # Made-up arrivals: a small file, then a larger one, read in one batch.
    landing = str(tmp_path / "landing")
    files = [[_order("1", "2023-01-01 10:00:00")], [_order(str(i), "2023-01-09 10:00:00") for i in range(2, 2000)]]
    for rows in files:
        spark.createDataFrame(rows, ORDER_COLS).coalesce(1).write.mode("append").parquet(landing)
    stream = export_stream(spark, landing, T.ORDERS)
    jobs.start_late_order_detection(stream, str(tmp_path / "late"), str(tmp_path / "ck")).awaitTermination()
    flags = spark.read.parquet(str(tmp_path / "late/flags"))
    assert flags.count() == 1999 and flags.where("is_late").count() == 0


def test_late_event_joins_two_visits(spark, tmp_path):
    # Made-up events: the third file fills the gap between the first two visits of user 1.
    landing, table, ck = (str(tmp_path / p) for p in ("landing", "events", "ck"))
    files = [
        [(1, "2024-01-01 00:00:00", 1, "view"), (2, "2024-01-01 07:59:59", 1, "purchase"), (None, "2024-01-01 01:00:00", 2, None)],
        [(3, "2024-01-01 11:59:59", 1, "view"), (1, "2024-01-01 00:00:00", 1, "view"), (4, None, 1, "view"), (5, "2024-01-01", None, "view")],
        [(2, "2024-01-01 03:59:59.999999", 1, "purchase"), (6, "2024-01-01 05:00:00", 2, "Purchase")],
    ]
    seen = []
    for rows in files:
        events = spark.createDataFrame(rows, "event_id long, ts string, user_id long, event_type string")
        full = events.selectExpr("event_id", "CAST(ts AS timestamp_ntz) AS ts", "user_id", "event_type", "0D AS value", "'' AS props")
        full.coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(sessions.EVENT_SCHEMA).parquet(landing)
        sessions.start_event_sessions(stream, table, ck).awaitTermination()
        visits = sessions.read_event_sessions(spark, table).orderBy("user_id", "session_start").collect()
        seen.append([(r.user_id, f"{r.session_start:%H:%M}", f"{r.session_end:%H:%M}", r.n_events, r.n_purchases) for r in visits])
    assert seen[0] == [(1, "00:00", "00:00", 1, 0), (1, "07:59", "07:59", 1, 1), (2, "01:00", "01:00", 0, 0)]
    # Exactly four hours end a visit.
    assert seen[1] == [seen[0][0], seen[0][1], (1, "11:59", "11:59", 1, 0), seen[0][2]]
    assert seen[2] == [(1, "00:00", "07:59", 2, 1), (1, "11:59", "11:59", 1, 0), (2, "01:00", "01:00", 0, 0), (2, "05:00", "05:00", 1, 0)]


def test_alert_when_the_promised_date_passes(spark, tmp_path):
    # Made-up messages. Orders a to d are promised for 3 January and so due at the midnight that ends it.
    day = datetime.date(2023, 1, 3)
    batches = [
        [(o, "placed", "2023-01-01 10:00:00", day) for o in "abcd"] + [("e", "placed", "2023-01-01 10:00:00", datetime.date(2022, 12, 1))],
        [("a", "delivered", "2023-01-03 23:59:59", None), ("b", "delivered", "2023-01-04 00:00:00", None)],
        [("f", "placed", "2023-01-04 00:00:00", datetime.date(2023, 1, 9))],
        [("g", "placed", "2023-01-04 00:00:01", datetime.date(2023, 1, 4))],
        [("c", "delivered", "2023-01-07 00:00:00", None)],
    ]
    landing, table, ck = (str(tmp_path / p) for p in ("landing", "alerts", "ck"))
    seen = []
    for rows in batches:
        sent = spark.createDataFrame([(o, "x", e, at, d) for o, e, at, d in rows], "order_id string, customer_id string, event string, at string, promised_date date")
        sent.selectExpr("order_id", "customer_id", "event", "CAST(at AS timestamp_ntz) AS at", "promised_date").coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(overdue.MESSAGE_SCHEMA).parquet(landing)
        overdue.start_overdue_alerts(stream, table, ck).awaitTermination()
        seen.append("".join(sorted(r.order_id for r in spark.read.parquet(table).collect())))
    assert seen == ["e", "e", "e", "bcde", "bcdeg"]
    assert spark.read.parquet(table).where("order_id = 'c'").first().promised_date == day


def test_a_repeated_batch_writes_the_same_alerts(spark, tmp_path):
    # Made-up messages: 3000 orders are due before the second batch, and every third has come in time.
    table, followed = str(tmp_path / "alerts"), str(tmp_path / "followed")
    placed = spark.range(3000).selectExpr("CAST(id AS string) AS order_id", "'x' AS customer_id", "'placed' AS event", "TIMESTAMP_NTZ'2023-01-01' AS at", "DATE'2023-01-03' AS promised_date")
    delivered = placed.where("order_id % 3 = 0").selectExpr("order_id", "customer_id", "'delivered' AS event", "TIMESTAMP_NTZ'2023-01-03 12:00:00' AS at", "NULL AS promised_date")
    later = spark.sql("SELECT 'z' AS order_id, 'x' AS customer_id, 'placed' AS event, TIMESTAMP_NTZ'2023-02-01' AS at, DATE'2023-03-01' AS promised_date")
    follow = overdue.follow_orders(table, followed)
    for batch_id, batch in [(0, placed), (1, delivered.union(later)), (1, delivered.union(later)), (2, later.where("false"))]:
        follow(batch, batch_id)
    alerts = [int(r.order_id) for r in overdue.read_overdue_alerts(spark, table).collect()]
    assert sorted(alerts) == [i for i in range(3000) if i % 3]
