"""Builders of small message tables for tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from orderflow.schemas import MESSAGE_SCHEMA

BASE_EVENT = {
    # A made-up order event used as the template of test messages.
    "order_id": "o1", "customer_id": "C1001", "customer_name": "Customer 1",
    "customer_email": "user1@example.com", "customer_phone": "+910000000012", "store_id": "S1",
    "product_id": "P001", "product_name": "Product 1", "category": "CAT1", "quantity": 2,
    "unit_price": 62.5, "discount": 0.2, "total_amount": 100.0, "payment_method": "Cash",
    "order_status": "CONFIRMED", "event_timestamp": "2024-01-01T10:00:00",
}
T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def event(**changes) -> dict:
    e = dict(BASE_EVENT)
    for k, v in changes.items():
        if v is _DROP:
            e.pop(k, None)
        else:
            e[k] = v
    return e


class _Drop:
    pass


_DROP = _Drop()
DROP = _DROP


def messages(spark: SparkSession, payloads: list, topic: str = "t", partition: int = 0,
             start_offset: int = 0, times: list[dt.datetime] | None = None) -> DataFrame:
    """Envelope rows for the payloads (dicts become JSON; str/bytes/None are taken as they are)."""
    rows = []
    for i, p in enumerate(payloads):
        if isinstance(p, dict):
            value = json.dumps(p).encode()
        elif isinstance(p, str):
            value = p.encode()
        else:
            value = p
        ts = times[i] if times else T0 + dt.timedelta(seconds=i)
        rows.append((topic, partition, start_offset + i, ts, 0, None, value))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)
