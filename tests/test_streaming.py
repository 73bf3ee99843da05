import pytest
from pyspark.sql import functions as F

from helpers import event, messages
from orderflow.operators.bronze import to_bronze
from orderflow.operators.quality import SILVER_RULES, Rule
from orderflow.operators.sales import sales_by_category, sales_by_payment, sales_by_store, stack_gold
from orderflow.operators.silver import to_silver
from orderflow.plans.landing import land_silver, topic_folder
from orderflow.sources.messages import Transport, read_message_batch, write_messages
from orderflow.sources.tables import read_messages
from orderflow.streaming import medallion, windowed
from orderflow.streaming.workspace import Layout, new_layout, new_run_root


def publish_events(spark, transport, rows):
    """Publish made-up (time, amount[, product_id]) confirmed orders of store S1."""
    payloads = []
    for i, r in enumerate(rows):
        t, amount = r[0], r[1]
        e = event(order_id=f"o-{t}-{amount}-{i}", total_amount=amount, event_timestamp=f"2024-01-01T{t}:00")
        if len(r) > 2:
            e["product_id"] = r[2]
        payloads.append(e)
    m = messages(spark, payloads)
    write_messages(m.select("value").coalesce(1), transport)


def revenue_by_hour(spark, layout):
    return {r.event_hour.hour: r.total_revenue for r in medallion.read_gold(spark, layout, "gold_sales_by_store").collect()}


def silver_rows(spark, layout):
    return spark.read.parquet(layout.table("silver_orders")).count()


def test_restartable_refresh_with_late_data_and_a_failing_batch(spark):
    root = new_run_root(spark, "scenario")
    layout = Layout(root, "dev")
    transport = Transport(topic="orders", folder=f"{root}/topic")
    publish_events(spark, transport, [("10:05", 100.0), ("10:40", 50.0)])
    medallion.refresh(spark, transport, layout)
    assert revenue_by_hour(spark, layout) == {10: 150.0} and silver_rows(spark, layout) == 2
    publish_events(spark, transport, [("15:00", 20.0)])
    medallion.refresh(spark, transport, layout)
    assert revenue_by_hour(spark, layout) == {10: 150.0, 15: 20.0} and silver_rows(spark, layout) == 3
    publish_events(spark, transport, [("10:30", 7.0)])
    report = medallion.refresh(spark, transport, layout)
    assert revenue_by_hour(spark, layout) == {10: 157.0, 15: 20.0} and silver_rows(spark, layout) == 4
    assert {r[1] for r in report.rule_counts} == {"valid_order_id", "valid_customer_id", "valid_total_amount",
                                                 "valid_quantity", "valid_order_status", "valid_product_id"}
    before = spark.read.parquet(layout.table("gold_sales_by_store")).count()
    medallion.refresh(spark, transport, layout)
    assert revenue_by_hour(spark, layout) == {10: 157.0, 15: 20.0} and silver_rows(spark, layout) == 4
    assert spark.read.parquet(layout.table("gold_sales_by_store")).count() == before
    publish_events(spark, transport, [("11:00", 1.0), ("11:10", 2.0), ("11:20", 3.0, None)])
    with pytest.raises(RuntimeError, match="valid_product_id"):
        medallion.refresh(spark, transport, layout)
    assert revenue_by_hour(spark, layout) == {10: 157.0, 15: 20.0} and silver_rows(spark, layout) == 4
    with pytest.raises(RuntimeError, match="valid_product_id"):
        medallion.refresh(spark, transport, layout)
    assert silver_rows(spark, layout) == 4


def test_stream_equals_batch_for_split_input_then_compaction(spark, small_dir):
    root = new_run_root(spark, "split")
    layout = Layout(root, "prod", database="split_retail")
    transport = Transport(topic="orders", folder=f"{root}/topic")
    source = read_messages(spark, small_dir)
    for part in range(8):
        write_messages(source.where(F.col("partition") == part).select("value"), transport)
        if part % 3 == 2:
            medallion.refresh(spark, transport, layout, max_per_trigger=1)
    medallion.refresh(spark, transport, layout, max_per_trigger=2)
    silver = to_silver(to_bronze(read_message_batch(spark, transport)))
    want = stack_gold(sales_by_store(silver), sales_by_category(silver), sales_by_payment(silver))
    got = medallion.read_gold_stacked(spark, layout)
    assert _close(got, want, ["dimension", "event_hour", "dimension_value"])
    assert got.count() == want.count()
    versions = spark.read.parquet(layout.table("gold_sales_by_store")).select("batch_id").distinct().count()
    assert versions > 2
    current = medallion.read_gold(spark, layout, "gold_sales_by_store")
    medallion.compact_gold(spark, layout, "gold_sales_by_store")
    after = medallion.read_gold(spark, layout, "gold_sales_by_store")
    assert _close(after, current)
    assert spark.sql(f"SELECT count(*) FROM {layout.qualified('gold_sales_by_store')}").first()[0] == after.count()
    write_messages(source.limit(50).select("value"), transport)
    medallion.refresh(spark, transport, layout)
    silver = to_silver(to_bronze(read_message_batch(spark, transport)))
    assert _close(medallion.read_gold(spark, layout, "gold_sales_by_store"), sales_by_store(silver))


def _close(a, b, keys=None):
    keys = keys or ["event_hour", a.columns[1]]
    ra = {tuple(r[k] for k in keys): r for r in a.collect()}
    rb = {tuple(r[k] for k in keys): r for r in b.collect()}
    if ra.keys() != rb.keys():
        return False
    for k, r in ra.items():
        for c in [c for c in a.columns if c not in keys]:
            x, y = r[c], rb[k][c]
            if (x is None) != (y is None) or (x is not None and abs(x - y) > 1e-6 * max(1.0, abs(y))):
                return False
    return True


def test_tables_carry_comment_and_layer_and_envs_stay_apart(spark):
    root = new_run_root(spark, "meta")
    for env in ("dev", "prod"):
        medallion.ensure_tables(spark, Layout(root, env, database=f"{env}_meta"))
    props = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES dev_meta.silver_orders").collect()}
    assert props["quality"] == "silver"
    desc = {r.col_name: r.data_type for r in spark.sql("DESCRIBE TABLE EXTENDED prod_meta.bronze_orders").collect()}
    assert "Order messages" in desc["Comment"] and "prod" in desc["Location"]
    gold_props = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES dev_meta.gold_sales_by_store").collect()}
    assert gold_props["quality"] == "gold"


def test_backfill_fails_without_changing_gold(spark, small_dir):
    root = new_run_root(spark, "backfill")
    layout = Layout(root, "dev")
    transport = Transport(topic="orders", folder=f"{root}/topic")
    write_messages(read_messages(spark, small_dir).select("value"), transport)
    version = medallion.backfill(spark, transport, layout)
    first = medallion.read_gold_stacked(spark, layout).collect()
    assert medallion.backfill(spark, transport, layout) == version
    assert sorted(map(str, medallion.read_gold_stacked(spark, layout).collect())) == sorted(map(str, first))
    publish_events(spark, transport, [("11:20", 3.0, None)])
    with pytest.raises(Exception, match="valid_product_id"):
        medallion.backfill(spark, transport, layout)
    assert sorted(map(str, medallion.read_gold_stacked(spark, layout).collect())) == sorted(map(str, first))


def test_watermark_closes_hours_and_drops_late_events(spark):
    root = new_run_root(spark, "window")
    layout = Layout(root, "dev")
    transport = Transport(topic="orders", folder=f"{root}/topic")
    medallion.ensure_tables(spark, layout)

    def run(rows):
        publish_events(spark, transport, rows)
        medallion.run_bronze(spark, transport, layout)
        medallion.run_silver(spark, layout)
        windowed.run_closed_sales(spark, layout)
        return {r.event_hour.hour: r.total_revenue for r in spark.read.parquet(layout.table(windowed.TABLE)).collect()}

    assert run([("10:05", 100.0), ("13:30", 10.0)]) == {10: 100.0}
    assert run([("10:30", 7.0), ("16:00", 5.0)]) == {10: 100.0, 13: 10.0}


def test_reprocess_with_drop_recovers_from_a_poison_message(spark):
    from orderflow.operators.quality import SILVER_RULES, replace_action
    from orderflow.streaming.workspace import current_layout
    root = new_run_root(spark, "reprocess")
    layout = Layout(root, "dev", database="reprocess_retail")
    transport = Transport(topic="orders", folder=f"{root}/topic")
    publish_events(spark, transport, [("10:05", 100.0), ("10:40", 50.0)])
    medallion.refresh(spark, transport, layout)
    publish_events(spark, transport, [("11:00", 1.0), ("11:20", 3.0, None)])
    with pytest.raises(RuntimeError, match="valid_product_id"):
        medallion.refresh(spark, transport, layout)
    relaxed = replace_action(SILVER_RULES, "valid_product_id", "drop")
    new, report = medallion.reprocess_silver(spark, layout, relaxed)
    assert current_layout(spark, root, "dev").generation == new.generation == 1
    assert revenue_by_hour(spark, new) == {10: 150.0, 11: 1.0} and silver_rows(spark, new) == 3
    assert sum(r[4] for r in report.rule_counts if r[1] == "valid_product_id") == 1
    assert spark.table("reprocess_retail.silver_orders").count() == 3
    publish_events(spark, transport, [("12:00", 5.0)])
    medallion.refresh(spark, transport, new, rules=relaxed)
    assert revenue_by_hour(spark, new) == {10: 150.0, 11: 1.0, 12: 5.0}
    assert revenue_by_hour(spark, layout) == {10: 150.0}


def test_quarantine_table_holds_dropped_rows(spark):
    root = new_run_root(spark, "quarantine")
    layout = Layout(root, "dev")
    transport = Transport(topic="orders", folder=f"{root}/topic")
    payloads = [event(order_status=s, order_id=f"q{i}") for i, s in enumerate(["CONFIRMED", " CONFIRMED", None, "returned", "placed"])]
    write_messages(messages(spark, payloads).select("value").coalesce(1), transport)
    medallion.refresh(spark, transport, layout)
    rows = spark.read.parquet(layout.table("dropped_orders")).collect()
    assert sorted((r.raw_status, r.upper_status) for r in rows if r.raw_status) == [(" CONFIRMED", " CONFIRMED"), ("returned", "RETURNED")]
    assert len(rows) == 3 and silver_rows(spark, layout) == 2


def test_per_batch_rule_counts_add_up_to_the_batch_report(spark, small_dir):
    from orderflow.operators.quality import SILVER_RULES, quality_report
    from orderflow.operators.silver import standardise
    root = new_run_root(spark, "metrics")
    layout = Layout(root, "dev")
    transport = Transport(topic="orders", folder=f"{root}/topic")
    source = read_messages(spark, small_dir)
    for group in ([0, 1], [2, 3], [4, 5], [6, 7]):
        write_messages(source.where(F.col("partition").isin(group)).select("value"), transport)
    report = medallion.refresh(spark, transport, layout, max_per_trigger=1)
    assert len({r[0] for r in report.rule_counts}) == 4
    totals = {}
    for _, rule, _, passed, failed in report.rule_counts:
        p, f = totals.get(rule, (0, 0))
        totals[rule] = (p + passed, f + failed)
    batch = quality_report(standardise(to_bronze(read_message_batch(spark, transport))), SILVER_RULES).collect()
    assert {r.rule: (r.passed, r.failed) for r in batch} == totals
    stored = spark.read.parquet(layout.table("silver_rule_metrics")).count()
    assert stored == len(report.rule_counts)


def test_change_feed_matches_gold_before_and_after_each_batch(spark):
    root = new_run_root(spark, "feed")
    layout = Layout(root, "dev")
    transport = Transport(topic="orders", folder=f"{root}/topic")
    snapshots = {}
    for rows in ([("10:05", 100.0), ("11:00", 5.0)], [("10:30", 7.0)], [("12:00", 1.0), ("11:10", 2.0)]):
        publish_events(spark, transport, rows)
        medallion.refresh(spark, transport, layout, changes=True)
        batch = spark.read.parquet(layout.table("gold_sales_by_store")).agg(F.max("batch_id")).first()[0]
        snapshots[batch] = revenue_by_hour(spark, layout)
    changes = medallion.read_changes(spark, layout, "gold_sales_by_store").collect()
    batches = sorted(snapshots)
    for r in changes:
        after = snapshots[r.batch_id]
        i = batches.index(r.batch_id)
        before = snapshots[batches[i - 1]] if i else {}
        hour = r.event_hour.hour
        assert r.new_total_revenue == after[hour]
        assert r.old_total_revenue == before.get(hour)
        assert r.change == ("update" if hour in before else "insert")
    assert {(r.batch_id, r.event_hour.hour) for r in changes} == {(0, 10), (0, 11), (1, 10), (2, 11), (2, 12)}


def test_rule_counts_outlive_a_failing_batch_and_short_progress(spark):
    root = new_run_root(spark, "counts")
    layout = Layout(root, "dev")
    transport = Transport(topic="orders", folder=f"{root}/topic")
    previous = spark.conf.get("spark.sql.streaming.numRecentProgressUpdates")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    try:
        for i in range(5):
            publish_events(spark, transport, [(f"1{i}:00", 1.0)])
        medallion.refresh(spark, transport, layout, max_per_trigger=1)
        publish_events(spark, transport, [("16:00", 1.0), ("16:10", 3.0, None)])
        with pytest.raises(RuntimeError, match="valid_product_id"):
            medallion.refresh(spark, transport, layout, max_per_trigger=1)
    finally:
        spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", previous)
    stored = medallion.read_rule_counts(spark, layout).where("rule = 'valid_product_id'")
    counts = stored.groupBy("batch_id").agg(F.sum("passed"), F.sum("failed")).orderBy("batch_id").collect()
    assert sum(r[1] for r in counts) == 6 and sum(r[2] for r in counts) == 1 and len(counts) >= 6


def test_two_roots_keep_their_rows_and_the_first_keeps_the_names(spark):
    layouts = [Layout(new_run_root(spark, f"root-{i}"), "dev", database="shared_retail") for i in range(2)]
    for turn in range(2):
        for i, layout in enumerate(layouts):
            transport = Transport(topic="orders", folder=f"{layout.root}/topic")
            publish_events(spark, transport, [(f"1{turn}:00", 10.0 ** i)])
            medallion.refresh(spark, transport, layout)
    assert revenue_by_hour(spark, layouts[0]) == {10: 1.0, 11: 1.0}
    assert revenue_by_hour(spark, layouts[1]) == {10: 10.0, 11: 10.0}
    assert {r.total_revenue for r in spark.table("shared_retail.gold_sales_by_store").collect()} == {1.0}
    assert not medallion.ensure_tables(spark, layouts[1])
    with pytest.raises(ValueError, match="another root"):
        medallion.bind_policies(spark, layouts[1], "unused")


def test_silver_shows_a_store_manager_their_own_rows_masked(spark):
    root = new_run_root(spark, "bind")
    layout = Layout(root, "dev", database="bind_retail")
    transport = Transport(topic="orders", folder=f"{root}/topic")
    me = spark.sql("SELECT current_user()").first()[0]
    # Made-up orders of the session user's own store, of another one and of none.
    payloads = [event(store_id=s, order_id=f"p{i}") for i, s in enumerate([me, me, "S2", None])]
    write_messages(messages(spark, payloads).select("value").coalesce(1), transport)
    medallion.refresh(spark, transport, layout)
    assert spark.table("bind_retail.silver_orders").count() == 4
    spark.createDataFrame([(me, ["store_managers"])], "user_name string, groups array<string>").write.parquet(f"{root}/principals")
    assert medallion.bind_policies(spark, layout, f"{root}/principals") == "bind_retail.silver_orders"
    medallion.refresh(spark, transport, layout)
    seen = spark.table("bind_retail.silver_orders").collect()
    assert [(r.store_id, r.customer_email) for r in seen] == [(me, "***@example.com")] * 2
    assert medallion.read_gold(spark, layout, "gold_sales_by_store").count() == 3


def _backfill_case(spark, label):
    root = new_run_root(spark, label)
    return Transport(topic="orders", folder=f"{root}/topic"), new_layout(spark, label)


def test_orders_after_a_backfill_count(spark):
    transport, layout = _backfill_case(spark, "after-backfill")
    for i, total in enumerate([100.0, 150.0, 200.0, 250.0]):
        publish_events(spark, transport, [(f"10:0{i}", 50.0 if i else 100.0)])
        medallion.backfill(spark, transport, layout)
        assert revenue_by_hour(spark, layout) == {10: total}
    publish_events(spark, transport, [("10:30", 1.0)])
    medallion.refresh(spark, transport, layout, max_per_trigger=1)
    assert revenue_by_hour(spark, layout) == {10: 251.0}
    assert spark.table(layout.qualified("gold_sales_by_store")).first().total_revenue == 251.0


def test_an_order_without_an_id_still_updates_revenue(spark):
    transport, layout = _backfill_case(spark, "no-id")
    publish_events(spark, transport, [("10:05", 100.0)])
    medallion.refresh(spark, transport, layout)
    medallion.backfill(spark, transport, layout)
    # A made-up order whose id is missing.
    write_messages(messages(spark, [event(order_id=None, total_amount=5.0)]).select("value").coalesce(1), transport)
    medallion.refresh(spark, transport, layout)
    assert revenue_by_hour(spark, layout) == {10: 105.0}


def test_a_backfill_that_breaks_off_changes_no_table(spark, monkeypatch):
    transport, layout = _backfill_case(spark, "broken-backfill")
    publish_events(spark, transport, [("10:05", 100.0)])
    medallion.refresh(spark, transport, layout)
    before = sorted(map(str, medallion.read_gold_stacked(spark, layout).collect()))
    publish_events(spark, transport, [("10:06", 1.0)])
    with monkeypatch.context() as m:
        m.setattr(medallion.versioned, "publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            medallion.backfill(spark, transport, layout)
    assert sorted(map(str, medallion.read_gold_stacked(spark, layout).collect())) == before
    assert spark.table(layout.qualified("gold_sales_by_store")).first().total_revenue == 100.0
    medallion.backfill(spark, transport, layout)
    assert {r.total_revenue for r in medallion.read_gold_stacked(spark, layout).collect()} == {101.0}


def test_layer_tables_have_their_properties_and_a_rerun_adds_nothing(spark, small_dir):
    layout = land_silver(spark, small_dir)
    rows = medallion.read_bronze(spark, layout).count(), silver_rows(spark, layout)
    medallion.refresh(spark, topic_folder(small_dir), layout)
    assert (medallion.read_bronze(spark, layout).count(), silver_rows(spark, layout)) == rows
    for name, (comment, quality) in medallion.TABLES.items():
        properties = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {layout.qualified(name)}").collect()}
        assert properties["quality"] == quality
        assert spark.catalog.getTable(layout.qualified(name)).description == comment
    assert medallion.read_dropped(spark, layout).count() == rows[0] - rows[1]


# A made-up stricter rule than the streams': small orders don't count.
LARGE_ORDERS = (*SILVER_RULES, Rule("large_order", "total_amount >= 10", "drop"))


def _stored_revenue(spark, layout):
    """Revenue per hour as the function and as plain SQL on the table's name give it."""
    by_name = {r.event_hour.hour: r.total_revenue for r in spark.table(layout.qualified("gold_sales_by_store")).collect()}
    assert by_name == revenue_by_hour(spark, layout)
    return by_name


def test_a_backfill_under_a_stricter_rule_lowers_totals(spark):
    transport, layout = _backfill_case(spark, "stricter")
    publish_events(spark, transport, [("10:05", 100.0), ("10:06", 7.0), ("11:00", 3.0)])
    medallion.refresh(spark, transport, layout)
    assert _stored_revenue(spark, layout) == {10: 107.0, 11: 3.0}
    medallion.backfill(spark, transport, layout, LARGE_ORDERS)
    assert _stored_revenue(spark, layout) == {10: 100.0}
    publish_events(spark, transport, [("10:30", 20.0), ("11:30", 30.0)])
    medallion.refresh(spark, transport, layout, changes=True)
    assert _stored_revenue(spark, layout) == {10: 120.0, 11: 30.0}
    fed = {r.event_hour.hour: (r.change, r.old_total_revenue, r.new_total_revenue, r.new_avg_order_value)
           for r in medallion.read_changes(spark, layout, "gold_sales_by_store").collect()}
    assert fed == {10: ("update", 100.0, 120.0, 60.0), 11: ("insert", None, 30.0, 30.0)}
    for name in medallion.GOLD:
        medallion.compact_gold(spark, layout, name)
    assert _stored_revenue(spark, layout) == {10: 120.0, 11: 30.0}
    medallion.backfill(spark, transport, layout)
    assert _stored_revenue(spark, layout) == {10: 127.0, 11: 33.0}


def test_a_stream_behind_a_stricter_backfill_adds_only_newer_orders(spark):
    transport, layout = _backfill_case(spark, "behind")
    publish_events(spark, transport, [("10:05", 100.0)])
    medallion.refresh(spark, transport, layout)
    publish_events(spark, transport, [("10:06", 7.0)])
    publish_events(spark, transport, [("10:07", 50.0)])
    medallion.backfill(spark, transport, layout, LARGE_ORDERS)
    assert _stored_revenue(spark, layout) == {10: 150.0}
    medallion.refresh(spark, transport, layout, max_per_trigger=1)
    assert _stored_revenue(spark, layout) == {10: 150.0}
    publish_events(spark, transport, [("10:08", 1.0)])
    medallion.refresh(spark, transport, layout)
    assert _stored_revenue(spark, layout) == {10: 151.0}
