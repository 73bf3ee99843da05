"""Column-level functions: each takes and returns a Column, so they run
inside whole-stage code generation and work in batch and streaming plans."""

from orderflow.functions.codec import decode_order, encode_order, is_json_object
from orderflow.functions.contact import email_is_malformed, phone_is_malformed
from orderflow.functions.eventtime import format_utc, parse_event_time, utc_day, utc_hour
from orderflow.functions.masks import mask_email, mask_phone
from orderflow.functions.money import order_total

__all__ = [
    "decode_order", "encode_order", "is_json_object",
    "email_is_malformed", "phone_is_malformed",
    "format_utc", "parse_event_time", "utc_day", "utc_hour",
    "mask_email", "mask_phone", "order_total",
]
