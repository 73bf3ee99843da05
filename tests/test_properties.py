"""Properties over generated rows: encoding then decoding gives the rows back."""

import datetime as dt
import math
import random
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderflow.functions.codec import encode_order
from orderflow.functions.money import order_total
from orderflow.operators.bronze import to_bronze
from orderflow.schemas import ORDER_COLUMNS, ORDER_SCHEMA
from orderflow.sources.messages import SCRAM_LOGIN, Transport, kafka_options

text = st.one_of(st.none(), st.text(max_size=12))
number = st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=64))
quantity = st.one_of(st.none(), st.integers(min_value=-2**31, max_value=2**31 - 1))
order = st.fixed_dictionaries({
    name: (quantity if name == "quantity" else number if name in ("unit_price", "discount", "total_amount") else text)
    for name in ORDER_COLUMNS
})


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(order, min_size=1, max_size=40))
def test_encode_decode_round_trip(spark, rows):
    df = spark.createDataFrame([tuple(r[c] for c in ORDER_COLUMNS) for r in rows], ORDER_SCHEMA)
    envelope = df.select(F.monotonically_increasing_id().alias("offset"),
                         F.lit(dt.datetime(2024, 1, 1)).alias("timestamp"),
                         encode_order(*ORDER_COLUMNS).alias("value"))
    back = to_bronze(envelope).orderBy("offset").select(*ORDER_COLUMNS).collect()
    want = df.withColumn("offset", F.monotonically_increasing_id()).orderBy("offset").select(*ORDER_COLUMNS).collect()
    for got_row, want_row in zip(back, want):
        for c in ORDER_COLUMNS:
            g, w = got_row[c], want_row[c]
            if isinstance(w, str) and (w.startswith("{") or w.startswith("[") or w in ("true", "false")):
                assert g == w
            elif isinstance(w, float):
                assert g is not None and math.isclose(g, w, rel_tol=0, abs_tol=0)
            else:
                assert g == w
    assert len(back) == len(want)


def test_kafka_options_carry_scram_login_from_the_caller():
    # Made-up broker address and credentials.
    opts = kafka_options("broker.invalid:9092", "order-events", "reader", "not-a-real-secret")
    assert opts["subscribe"] == "order-events" and opts["startingOffsets"] == "earliest"
    assert opts["kafka.security.protocol"] == "SASL_SSL" and opts["kafka.sasl.mechanism"] == "SCRAM-SHA-256"
    assert opts["kafka.sasl.jaas.config"].startswith(SCRAM_LOGIN) and 'username="reader"' in opts["kafka.sasl.jaas.config"]
    assert Transport(topic="order-events", options=opts).is_kafka
    assert "kafka.sasl.jaas.config" not in kafka_options("localhost:9092", "t")


def test_prices_of_any_size_are_exact(spark):
    rng = random.Random(8)
    rows = [(round(rng.uniform(0, 10 ** rng.randrange(1, 13)), 2), rng.randrange(1, 101), rng.randrange(0, 100) / 100) for _ in range(20_000)] + [(646348322.65, 6, 0.05)]
    got = spark.createDataFrame(rows, "p double, q int, d double").select("p", "q", "d", order_total(F.col("p"), F.col("q"), F.col("d")).alias("total")).collect()
    for p, q, d, total in got:
        assert total == (Decimal(str(p)) * q * (1 - Decimal(str(d)))).quantize(Decimal("0.01"), ROUND_HALF_UP)
