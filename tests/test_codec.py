import pytest
from pyspark.sql import functions as F

from helpers import DROP, event, messages
from orderflow.functions.codec import encode_order, is_json_object
from orderflow.operators.bronze import to_bronze
from orderflow.schemas import BRONZE_COLUMNS, ORDER_COLUMNS


def decode_one(spark, payload):
    return to_bronze(messages(spark, [payload])).collect()[0]


def test_valid_message_decodes_every_field(spark):
    row = decode_one(spark, event())
    assert row.order_id == "o1" and row.quantity == 2 and row.unit_price == 62.5
    assert row.event_timestamp == "2024-01-01T10:00:00"
    assert list(to_bronze(messages(spark, [event()])).columns) == list(BRONZE_COLUMNS)


@pytest.mark.parametrize("change, field, expected", [
    ({"channel": "web"}, "order_id", "o1"),
    ({"unit_price": 1}, "unit_price", 1.0),
    ({"order_id": 7}, "order_id", "7"),
    ({"quantity": "2"}, "quantity", None),
    ({"quantity": 2.5}, "quantity", None),
    ({"quantity": 2.0}, "quantity", None),
    ({"quantity": 3000000000}, "quantity", None),
    ({"total_amount": "1.5"}, "total_amount", None),
    ({"total_amount": "NaN"}, "total_amount", None),
    ({"customer_name": {"a": 1}}, "customer_name", None),
    ({"customer_name": [1, 2]}, "customer_name", None),
    ({"customer_name": True}, "customer_name", None),
    ({"customer_name": "{not an object"}, "customer_name", "{not an object"),
    ({"customer_name": "true"}, "customer_name", "true"),
    ({"order_id": None}, "order_id", None),
    ({"order_id": DROP, "ORDER_ID": "x"}, "order_id", None),
    ({"customer_name": "  Ásha  देव "}, "customer_name", "  Ásha  देव "),
])
def test_field_rules(spark, change, field, expected):
    assert decode_one(spark, event(**change))[field] == expected


@pytest.mark.parametrize("number", ["1.10", "1e3", "0.12345678901234567890123", "-0.0", "12345678901234567890123", '"1.10"', '"1e3"'])
def test_numbers_in_string_fields_keep_their_digits(spark, number):
    assert decode_one(spark, f'{{"product_id": 5.50, "order_id" : {number}, "store_id": "1.5"}}').order_id == number.strip('"')


@pytest.mark.parametrize("payload", ['{"order_id": "o1"', "not json", "", None, '[{"order_id": "o1"}]', "7", "null", '"{}"', '{"order_id": "o1"} tail',
                                     '{"order_id": "o1"}] tail', '{"order_id": "o1"}],[{"order_id": "o2"}', '{"order_id": "o1"},{"order_id": "o2"}', "{'order_id': 'o1'}"])
def test_non_objects_give_all_null(spark, payload):
    row = decode_one(spark, payload)
    assert all(row[c] is None for c in ORDER_COLUMNS)


def test_is_json_object(spark):
    df = messages(spark, [event(), "[1]", "oops", "{}", ' {"a": [1]} \n', "{}] x", "5", "null", None, "{},{}"])
    assert [r[0] for r in df.select(is_json_object("value")).collect()] == [True, False, False, True, True] + 5 * [False]


def test_encode_then_decode_round_trip(spark):
    # Made-up rows, one with NULLs, that must survive encoding.
    src = to_bronze(messages(spark, [event(), event(order_id=None, quantity=None, customer_email=None)]))
    encoded = src.select(F.col("offset"), F.col("kafka_timestamp").alias("timestamp"),
                         encode_order(*ORDER_COLUMNS).alias("value"))
    again = to_bronze(encoded)
    assert sorted(map(tuple, again.select(*ORDER_COLUMNS).collect()), key=str) == \
        sorted(map(tuple, src.select(*ORDER_COLUMNS).collect()), key=str)
    text = encoded.select(F.col("value").cast("string")).collect()[1][0]
    assert '"order_id":null' in text
