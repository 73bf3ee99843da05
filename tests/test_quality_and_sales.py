import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import event, messages
from orderflow.operators.bronze import to_bronze
from orderflow.operators.quality import SILVER_RULES, quality_report, replace_action
from orderflow.operators.sales import sales_by_store
from orderflow.operators.silver import standardise, to_silver
from orderflow.plans.audits import poison_message_report, poison_messages

# Edge rows: (order_id, customer_id, store_id, quantity, total_amount, status, time)
EDGE = [
    ("o1", "C1001", "S1", 2, 100.0, "CONFIRMED", "2024-01-01T10:00:00"),
    ("o2", "C1001", "S1", 100, 50.0, "confirmed", "2024-01-01T10:59:59.999999"),
    (None, "C1001", "S1", 1, 30.0, "CONFIRMED", "2024-01-01T10:15:00"),
    ("o4", None, "S1", 0, -20.0, "CONFIRMED", "2024-01-01T10:20:00"),
    ("o5", "C1001", "S1", 101, None, "CONFIRMED", "2024-01-01T11:00:00"),
    ("o1", "C1001", "S1", 2, 100.0, "CONFIRMED", "2024-01-01T10:00:00"),
    ("o7", "C1001", "S1", 1, 10.0, "PLACED", "2024-01-01T10:30:00"),
    ("o8", "C1001", "S1", 1, 10.0, " CONFIRMED", "2024-01-01T10:30:00"),
    ("o9", "C1001", "S1", 1, 10.0, None, "2024-01-01T10:30:00"),
    ("o10", "C1001", None, 1, 10.0, "CONFIRMED", None),
]


def edge_bronze(spark, poison=False):
    payloads = []
    for i, (oid, cid, sid, q, tot, st, ts) in enumerate(EDGE):
        e = event(order_id=oid, customer_id=cid, store_id=sid, quantity=q, total_amount=tot,
                  order_status=st, event_timestamp=ts)
        if poison and i == 8:
            e["product_id"] = None
        payloads.append(e)
    return to_bronze(messages(spark, payloads))


def test_silver_keeps_eight_rows_and_upper_cases(spark):
    s = to_silver(edge_bronze(spark))
    assert s.count() == 8
    assert {r.order_status for r in s.collect()} == {"CONFIRMED", "PLACED"}


def test_rule_counts_before_any_drop(spark):
    rep = {r.rule: (r.action, r.passed, r.failed) for r in quality_report(standardise(edge_bronze(spark)), SILVER_RULES).collect()}
    assert [rep[r.name][2] for r in SILVER_RULES] == [1, 1, 2, 2, 2, 0]
    assert all(p + f == 10 for _, p, f in rep.values())


def test_fail_rule_aborts_even_for_a_row_drop_would_remove(spark):
    with pytest.raises(Exception, match="valid_product_id"):
        to_silver(edge_bronze(spark, poison=True)).count()


def test_fail_turned_to_drop_recovers(spark):
    rules = replace_action(SILVER_RULES, "valid_product_id", "drop")
    assert to_silver(edge_bronze(spark, poison=True), rules).count() == 8


def test_gold_by_store_edge_values(spark):
    got = {(r.event_hour, r.store_id): r for r in sales_by_store(to_silver(edge_bronze(spark))).collect()}
    ten = got[(dt.datetime(2024, 1, 1, 10), "S1")]
    assert (ten.total_revenue, ten.total_orders, ten.avg_order_value, ten.total_units_sold) == (260.0, 4, 52.0, 105)
    eleven = got[(dt.datetime(2024, 1, 1, 11), "S1")]
    assert (eleven.total_revenue, eleven.total_orders, eleven.avg_order_value, eleven.total_units_sold) == (None, 1, None, 101)
    none = got[(None, None)]
    assert (none.total_revenue, none.total_orders, none.avg_order_value, none.total_units_sold) == (10.0, 1, 10.0, 1)
    assert len(got) == 3


def test_event_time_formats(spark):
    from orderflow.functions.eventtime import parse_event_time
    texts = ["2026-03-01T10:07:08", "2026-03-01 10:07:08.5", "2026-03-01T10:07:08Z",
             "2026-03-01T15:37:08+05:30", "01/03/2026 10:07", "", None, "2026-03-01", "2026-02-30T10:00:00",
             "2026-03-01T10:07", "2026-03-01T24:00:00", " 2026-03-01T10:07:08"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_event_time(F.col("t"))).collect()]
    assert got[:4] == [dt.datetime(2026, 3, 1, 10, 7, 8), dt.datetime(2026, 3, 1, 10, 7, 8, 500000),
                       dt.datetime(2026, 3, 1, 10, 7, 8), dt.datetime(2026, 3, 1, 10, 7, 8)]
    assert got[4:] == [None] * 8


def test_utc_buckets_ignore_session_zone(spark):
    from orderflow.functions.eventtime import parse_event_time, utc_day, utc_hour
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        df = spark.createDataFrame([("2026-03-01T23:40:00",)], "t string").select(parse_event_time(F.col("t")).alias("ts"))
        row = df.select(F.date_format(utc_hour(F.col("ts")), "yyyy-MM-dd HH:mm").alias("h"),
                        utc_day(F.col("ts")).alias("d"), F.unix_seconds(utc_hour(F.col("ts"))).alias("u")).first()
        assert row.d == dt.date(2026, 3, 1)
        assert row.u == int(dt.datetime(2026, 3, 1, 23, tzinfo=dt.timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_poison_messages_have_a_reason_and_their_text(spark):
    # Made-up broken messages, one of them with bytes that are no UTF-8.
    payloads = [event(), event(product_id=None), "{}", '{"product_id": "P1"} tail', b'{"product_id": "\xff', event(product_id={"a": 1}), None]
    got = {r["offset"]: (r["reason"], r["value_text"]) for r in poison_messages(messages(spark, payloads)).collect()}
    assert {k: v[0] for k, v in got.items()} == {1: "missing_product_id", 2: "missing_product_id", 3: "not_an_object", 4: "not_an_object",
                                                 5: "missing_product_id", 6: "not_an_object"}
    assert got[4][1] == '{"product_id": "\ufffd' and got[6][1] is None


def test_poison_report_reads_the_backlog(spark, small_dir):
    topics = poison_message_report(spark, small_dir).groupBy("topic").count().collect()
    assert [r["topic"] for r in topics] == ["till-backlog"]
