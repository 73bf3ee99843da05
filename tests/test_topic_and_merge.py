import datetime as dt

from helpers import event, messages
from orderflow.operators.merge import merge_messages
from orderflow.plans import topic
from orderflow.streaming.workspace import new_run_root


def _envelopes(spark, parts):
    rows = [("t", p, o, dt.datetime(2024, 1, 1) + dt.timedelta(seconds=i), 0, None, b"{}")
            for p, offsets in parts.items() for i, o in enumerate(offsets)]
    return spark.createDataFrame(
        rows, "topic string, partition int, offset bigint, timestamp timestamp, timestamp_type int, key binary, value binary")


def _brute_force_gaps(parts):
    out = []
    for p, offsets in parts.items():
        present = sorted(set(offsets))
        out += [("t", p, a + 1, b - 1, b - a - 1) for a, b in zip(present, present[1:]) if b > a + 1]
    return sorted(out)


def test_gap_report_inside_and_across_bitmap_buckets(spark, tmp_path):
    # Offsets around the 32,768-offset bucket edges, a repeated position, and offset 0.
    parts = {
        0: [1, 2, 5, 32767, 32768, 32771, 65540, 65541, 100000, 100000],
        1: [100, 104, 105],
        2: [0, 1, 3],
        3: [7],
    }
    folder = tmp_path / "msgs"
    _envelopes(spark, parts).write.parquet(str(folder / "order_messages.parquet"))
    got = sorted(tuple(r) for r in topic.offset_gap_report(spark, str(folder)).collect())
    assert got == _brute_force_gaps(parts)
    summary = {r.partition: r for r in topic.partition_offset_summary(spark, str(folder)).collect()}
    assert (summary[0].rows, summary[0].positions, summary[0].min_offset, summary[0].max_offset) == (10, 9, 1, 100000)
    assert (summary[2].rows, summary[2].positions) == (3, 3)


def test_redelivery_and_retries(spark, tmp_path):
    # A retry (same payload, new offset) and a re-delivered position.
    m = messages(spark, [event(order_id="a"), event(order_id="a"), event(order_id="b")])
    again = messages(spark, [event(order_id="b")], start_offset=2)
    folder = tmp_path / "msgs"
    m.unionByName(again).write.parquet(str(folder / "order_messages.parquet"))
    red = topic.redelivered_messages(spark, str(folder)).collect()
    assert [(r.offset, r.copies, r.identical) for r in red] == [(2, 2, False)]
    dup = topic.duplicate_order_ids(spark, str(folder)).collect()
    assert [(r.order_id, r.positions, r.distinct_payloads) for r in dup] == [("a", 2, 1)]


def test_merge_is_idempotent_under_redelivery_and_splits(spark):
    msgs = messages(spark, [event(order_id=f"o{i}") for i in range(10)])
    path = new_run_root(spark, "merge-test")
    assert merge_messages(spark, msgs.where("offset < 6"), path) == 6
    assert merge_messages(spark, msgs.where("offset >= 3"), path) == 4
    assert merge_messages(spark, msgs.unionByName(msgs), path) == 0
    table = spark.read.parquet(path)
    assert table.count() == 10 and table.select("offset").distinct().count() == 10


def test_merge_starts_again_after_a_first_write_that_broke_off(spark):
    msgs = messages(spark, [event(order_id="a"), event(order_id="b")]).unionByName(
        messages(spark, [event(order_id="c")], start_offset=5_000_000))
    path = new_run_root(spark, "merge-restart")
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(f"{path}/_temporary/0")
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    assert merge_messages(spark, msgs, path) == 3
    assert merge_messages(spark, msgs, path) == 0
    assert {r.offset_range for r in spark.read.parquet(path).collect()} == {0, 5}
