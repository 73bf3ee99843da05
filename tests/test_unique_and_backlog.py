"""Streams into tables that hold every message or order once: other splits, late copies, restarts and crashes."""

import datetime as dt
import os
import random

import pytest

from helpers import T0, event, messages
from orderflow.operators.facts import order_facts
from orderflow.sources.messages import Transport
from orderflow.streaming import  unique
from orderflow.streaming.workspace import new_layout, new_run_root


def made_up_deliveries():
    """Invented messages as (offset, minute, payload): retries, orders without an id, and ids that differ in case."""
    rng = random.Random(3)
    rows = [(i, i, event(order_id=f"o{i % 15}", total_amount=float(i))) for i in range(30)]
    rows += [(30, 50, event(order_id=None)), (31, 51, event(order_id=None)), (32, 52, event(order_id="O1")), (33, 7, event(order_id="o7", quantity=9))]
    rng.shuffle(rows)
    return rows + rows[:10]


def deliver(spark, folder, rows):
    for offset, minute, payload in rows:
        messages(spark, [payload], start_offset=offset, times=[T0 + dt.timedelta(minutes=minute)]).write.mode("append").parquet(folder)


def unique_orders(spark, layout):
    return sorted((str(r.order_id), r.kafka_timestamp, r.total_amount, r.quantity) for r in unique.read_unique_orders(spark, layout).collect())


def test_the_earliest_message_of_an_order_stays(spark):
    rows = made_up_deliveries()
    first = {}
    for offset, minute, payload in rows:
        key = payload["order_id"] or offset
        first[key] = min(first.get(key, (999, 0, 0, 0)), (minute, offset, payload["total_amount"], payload["quantity"]))
    expected = sorted((str(k) if isinstance(k, str) else "None", T0 + dt.timedelta(minutes=m), total, n) for k, (m, _, total, n) in first.items())
    # All at once, then one by one over several runs.
    once, folder = new_layout(spark, "once"), new_run_root(spark, "topic")
    deliver(spark, folder, rows)
    unique.run_unique_orders(spark, Transport("t", folder), once)
    assert unique_orders(spark, once) == expected
    split, folder = new_layout(spark, "split"), new_run_root(spark, "topic")
    for part in (rows[:9], rows[9:25], rows[25:]):
        deliver(spark, folder, part)
        unique.run_unique_orders(spark, Transport("t", folder), split, max_per_trigger=5)
    assert unique_orders(spark, split) == expected
    unique.run_unique_orders(spark, Transport("t", folder), split)
    assert unique_orders(spark, split) == expected


def test_a_message_without_a_product_stops_unique_orders(spark):
    layout, folder = new_layout(spark, "poison"), new_run_root(spark, "topic")
    deliver(spark, folder, [(0, 0, event())])
    unique.run_unique_orders(spark, Transport("t", folder), layout)
    deliver(spark, folder, [(1, 1, event(order_id="o2", product_id=None))])
    with pytest.raises(RuntimeError, match="valid_product_id"):
        unique.run_unique_orders(spark, Transport("t", folder), layout)
    assert len(unique_orders(spark, layout)) == 1


def test_facts_choose_one_store_and_product(spark):
    # Made-up ids that differ in case and outer spaces only.
    stores = spark.createDataFrame([("Pune_A", "Pune", "W"), ("PUNE_a", "PUNE", "W"), ("x ", "X", "N")], "store_id string, city string, region string")
    products = spark.createDataFrame([("P1", "One", "c", 1.0)], "product_id string, product_name string, category string, list_price double")
    orders = spark.createDataFrame([(i, s, "p1 ", m, None) for i, (s, m) in enumerate([("Pune_A", " upi"), (" pune_a", "debit card"), ("X", "Wallet"), ("?", None), (None, "CASH")])],
                                   "order_id int, store_id string, product_id string, payment_method string, event_timestamp timestamp")
    for c in ("customer_id", "order_status", "quantity", "unit_price", "discount", "total_amount", "product_name", "category"):
        orders = orders.selectExpr("*", f"'sent' AS {c}")
    got = {r.order_id: (r.sent_store_id, r.store_id, r.city, r.product_id, r.product_name, r.payment_method) for r in order_facts(orders, stores, products).collect()}
    assert got == {0: ("Pune_A", "Pune_A", "Pune", "P1", "One", "UPI"), 1: (" pune_a", "PUNE_a", "PUNE", "P1", "One", "Debit Card"),
                   2: ("X", "x ", "X", "P1", "One", "Wallet"), 3: ("?", None, None, "P1", "One", None), 4: (None, None, None, "P1", "One", "Cash")}


def test_orders_are_not_sorted_before_they_reach_their_state(spark):
    silver = spark.createDataFrame([], unique.SCHEMA).drop("corrects")
    plan = unique.earliest_messages(silver)._jdf.queryExecution().executedPlan().toString()
    assert "Sort [" in plan and "Sort [" not in plan[plan.index("Exchange hashpartitioning"):]
