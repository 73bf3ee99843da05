"""Physical plans keep to built-in expressions and the expected exchanges."""

import pytest

from orderflow.operators.sales import sales_by_store
from orderflow.plans import gold, layers, reports, topic


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [layers.silver, gold.gold_stacked, gold.forecast_store_hourly_revenue, reports.customer_spend_summary,
                                 topic.duplicate_order_ids, reports.store_revenue_rank_by_day])
def test_no_python_evaluation(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    assert "PythonUDF" not in text and "EvalPython" not in text and "ArrowEvalPython" not in text


def test_gold_has_partial_aggregation_and_one_key_exchange(spark, small_dir):
    text = sales_by_store(layers.silver(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    assert text.count("partial_sum") >= 1
    assert text.count("hashpartitioning") == 1


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(topic.partition_offset_summary(spark, small_dir))
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,timestamp:timestamp>" in text


def test_typed_decode_runs_once_per_message(spark, small_dir):
    # Other from_json calls are the per-field re-checks inside CASE branches.
    text = plan_text(sales_by_store(layers.silver(spark, small_dir)))
    assert text.count("StructField(total_amount,DoubleType") == 1
