"""Bronze: one row per delivered message, the payload decoded, nothing dropped."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.codec import order_fields, typed_order


def _ingest_time(ingested_at: dt.datetime | Column | None) -> Column:
    if ingested_at is None:
        return F.current_timestamp()
    if isinstance(ingested_at, Column):
        return ingested_at
    return F.lit(ingested_at).cast("timestamp")


def to_bronze(
    messages: DataFrame,
    ingested_at: dt.datetime | Column | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Decode a message envelope DataFrame into bronze rows.

    ``messages`` needs ``offset``, ``timestamp`` and ``value`` (plus any
    envelope columns named in ``keep``, which are put in front). The typed
    parse runs inside a one-row generator so that filters added later are not
    pushed below it, and the JSON of each message is parsed exactly once; the
    per-field type fixes run in the projection above it.
    """
    row = F.struct(
        *[F.col(c) for c in keep],
        F.col("offset"),
        F.col("timestamp").alias("kafka_timestamp"),
        typed_order("value").alias("typed"),
        F.col("value"),
        _ingest_time(ingested_at).alias("ingested_at"),
    )
    decoded = messages.select(F.inline(F.array(row)))
    return decoded.select(
        *keep, "offset", "kafka_timestamp",
        *order_fields("typed", "value"),
        "ingested_at",
    )
