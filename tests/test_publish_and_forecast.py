import datetime as dt

from pyspark.sql import functions as F

from orderflow.functions.codec import encode_order
from orderflow.operators.forecast import forecast_next_day
from orderflow.plans import publish
from orderflow.plans.gold import gold_sales_by_store
from orderflow.plans.layers import silver
from orderflow.schemas import ORDER_COLUMNS
from orderflow.sources.messages import Transport, read_message_batch, write_messages
from orderflow.sources.synthetic import synthetic_orders
from orderflow.sources.tables import read_table
from orderflow.streaming.workspace import new_run_root

START = dt.datetime(2026, 3, 1)


def test_synthetic_orders_repeatable_and_in_domain(spark, small_dir):
    products = read_table(spark, small_dir, "product_catalog")
    stores = read_table(spark, small_dir, "store_directory")
    a = synthetic_orders(spark, 500, 7, START, products, stores)
    b = synthetic_orders(spark, 500, 7, START, products.repartition(3), stores.repartition(5))
    rows_a = sorted(map(tuple, a.collect()))
    assert rows_a == sorted(map(tuple, b.collect()))
    assert a.select("order_id").distinct().count() == 500
    checks = a.select(
        F.count_if(~F.col("order_id").rlike(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")),
        F.count_if(~F.col("quantity").between(1, 5)),
        F.count_if(~F.col("discount").between(0, 0.2)),
        F.count_if(F.col("customer_email").contains("@") == False),
        F.count_if(F.to_timestamp("event_timestamp") >= F.lit(START + dt.timedelta(seconds=500))),
    ).first()
    assert tuple(checks) == (0, 0, 0, 0, 0)
    cat = {r.product_id: r.list_price for r in products.collect()}
    assert all(cat[r.product_id] == r.unit_price for r in a.collect())


def test_folder_transport_round_trip(spark, small_dir):
    rows = silver(spark, small_dir).withColumn("event_timestamp", F.col("event_timestamp").cast("string"))
    target = Transport(topic="x", folder=new_run_root(spark, "rt"))
    write_messages(rows.select(encode_order(*ORDER_COLUMNS).alias("value")), target)
    write_messages(rows.select(encode_order(*ORDER_COLUMNS).alias("value")), target)
    back = read_message_batch(spark, target)
    assert back.count() == 2 * rows.count()
    per_part = back.groupBy("partition").agg(F.count("*").alias("n"), F.count_distinct("offset").alias("d")).collect()
    assert all(r.n == r.d for r in per_part)
    assert back.where(F.col("key").isNotNull()).count() == 0


def test_republish_restores_silver(spark, small_dir):
    out = publish.republish_orders(spark, small_dir)
    assert out.count() == silver(spark, small_dir).count()


def test_forecast_matches_brute_force(spark, small_dir):
    g = gold_sales_by_store(spark, small_dir).toPandas()
    g = g.dropna(subset=["event_hour", "store_id", "total_revenue"])
    g["day"] = g.event_hour.dt.date
    last = g.day.max()
    win = g[(g.day > last - dt.timedelta(days=7)) & (g.day <= last)]
    want = (win.assign(h=win.event_hour.dt.hour).groupby(["store_id", "h"]).total_revenue.sum() / 7).to_dict()
    got = forecast_next_day(gold_sales_by_store(spark, small_dir)).collect()
    assert len(got) == len(want)
    for r in got:
        assert r.forecast_hour.date() == last + dt.timedelta(days=1)
        assert abs(want[(r.store_id, r.forecast_hour.hour)] - r.predicted_revenue) < 1e-6
