"""Approximate reports stay within their stated error bounds (checked against exact values)."""

import math
import os

import pandas as pd

from orderflow.functions.eventtime import utc_day, utc_hour
from orderflow.operators.silver import with_status
from orderflow.plans import reports
from orderflow.plans.layers import silver
from pyspark.sql import functions as F


def _rank_ok(values: list[float], q: float, got: float) -> bool:
    values = sorted(values)
    n = len(values)
    target = q * n
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= max(0.01 * n, 1)


def test_distinct_customers_estimate(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    got = {(r.event_hour, r.store_id): r for r in reports.approx_distinct_customers_by_store_hour(spark, d).collect()}
    exact = with_status(silver(spark, d)).groupBy(utc_hour(F.col("event_timestamp")).alias("h"), "store_id").agg(
        F.count_distinct("customer_id").alias("n"), F.count(F.lit(1)).alias("rows")).collect()
    assert len(exact) == len(got)
    close = 0
    for r in exact:
        g = got[(r.h, r.store_id)]
        assert g.rows == r.rows and g.approx_customers <= g.rows
        close += abs(g.approx_customers - r.n) <= 0.05 * r.n
    assert close >= 0.95 * len(exact)


def test_quantiles_have_close_ranks(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    rows = with_status(silver(spark, d)).where(F.col("total_amount").isNotNull()).select(
        utc_day(F.col("event_timestamp")).alias("event_day"), "store_id", "total_amount").toPandas()
    groups = {k: list(g.total_amount) for k, g in rows.groupby(["event_day", "store_id"], dropna=False)}
    out = reports.order_value_quantiles_by_store_day(spark, d).toPandas()
    assert len(out) == len(groups)
    for r in out.itertuples():
        key = (r.event_day if not pd.isna(r.event_day) else float("nan"), r.store_id if isinstance(r.store_id, str) else float("nan"))
        vals = next(v for k, v in groups.items() if all((a == b) or (pd.isna(a) and pd.isna(b)) for a, b in zip(k, key)))
        assert r.values == len(vals) and r.min_value == min(vals) and r.max_value == max(vals)
        for q, got in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.9, r.q90)):
            assert _rank_ok(vals, q, got)


def test_lag_percentiles_have_close_ranks(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    s = silver(spark, d).where(F.col("event_timestamp").isNotNull())
    lags = s.select(utc_day(F.col("event_timestamp")).alias("event_day"), "store_id",
                    ((F.unix_micros("kafka_timestamp") - F.unix_micros("event_timestamp")) / 1e6).alias("lag")).collect()
    groups = {}
    for r in lags:
        groups.setdefault((r.event_day, r.store_id), []).append(r.lag)
    out = reports.ingest_lag_percentiles(spark, d).collect()
    assert len(out) == len(groups)
    for r in out:
        vals = groups[(r.event_day, r.store_id)]
        assert r.rows == len(vals)
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rank_ok(vals, q, got)
    assert not any(math.isnan(r.p50) for r in out)
