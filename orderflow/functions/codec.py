"""JSON encoding and decoding of order events.

Decoding rules (keys are matched exactly, case included; other keys are
ignored; a missing key or JSON null gives NULL):

* string fields take JSON strings as they are and JSON numbers as their
  text; objects, arrays and booleans give NULL;
* ``quantity`` takes a JSON integer within 32-bit range, anything else NULL;
* ``unit_price``, ``discount``, ``total_amount`` take any JSON number; text
  (``"1.5"``, ``"NaN"``) gives NULL;
* a value that is not a JSON object gives NULL in all 16 fields.

The typed ``from_json`` does almost all of this natively. Some gaps are closed
here. Non-numeric tokens are refused (``allowNonNumericNumbers=false``) so a
quoted ``"NaN"`` is not read as a double. The parser stops after the first
value, so each message is read as an array together with an end mark, which
must come right after it. A string field whose text looks like a JSON object,
array or boolean is re-checked with a VARIANT decode of that one field, and one
that looks like a decimal number takes its digits as they were sent. These
checks sit in branches of a CASE, so they are only evaluated for rare rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderflow.schemas import ORDER_COLUMNS, ORDER_SCHEMA, STRING_FIELDS

_JSON_OPTIONS = "map('allowNonNumericNumbers', 'false', 'allowSingleQuotes', 'false')"
_END = "end of message"
# How the parser writes a number that is not an integer.
_DECIMAL = "^-?[0-9]+[.][0-9]+(E-?[0-9]+)?$"
_ORDER_DDL = ", ".join(f"`{n}`: {t.simpleString()}" for n, t in ((f.name, f.dataType) for f in ORDER_SCHEMA.fields))


def _only_object(value: str, fields: str = "") -> str:
    """SQL of a value's fields as a struct; NULL unless the value is one JSON object and nothing else."""
    kind = f"ARRAY<STRUCT<{fields}`{_END}`: BOOLEAN>>"
    parsed = f"""from_json(concat('[', CAST({value} AS STRING), ',{{"{_END}":true}}]'), '{kind}', {_JSON_OPTIONS})"""
    return f"get(transform(filter(array({parsed}), a -> size(a) = 2 AND a[1].`{_END}`), a -> a[0]), 0)"


def typed_order(value: str) -> Column:
    """The typed struct of the order fields from the value column (by name); one parse per row."""
    return F.expr(typed_order_sql(f"`{value}`"))


def typed_order_sql(value: str) -> str:
    """SQL of the typed struct for a raw value expression."""
    return _only_object(value, f"{_ORDER_DDL}, ")


def order_field_sql(typed: str, value: str, name: str) -> str:
    """SQL for one decoded field, given SQL expressions of the typed struct and of the raw value."""
    field = f"{typed}.`{name}`"
    if name not in STRING_FIELDS:
        return f"{field} AS `{name}`"
    raw = f"from_json(CAST({value} AS STRING), '`{name}` VARIANT').`{name}`"
    sent = f"""regexp_extract(CAST({value} AS STRING), '"{name}"[^-0-9"]*(-?[0-9][-+.0-9eE]*)', 1)"""
    return (
        f"CASE WHEN startswith({field}, '{{') OR startswith({field}, '[') OR {field} IN ('true', 'false') "
        f"THEN CASE WHEN schema_of_variant({raw}) = 'STRING' THEN CAST({raw} AS STRING) END "
        f"WHEN contains({field}, '.') AND {field} RLIKE '{_DECIMAL}' "
        f"THEN CASE WHEN try_cast({sent} AS DOUBLE) = try_cast({field} AS DOUBLE) THEN {sent} ELSE {field} END "
        f"ELSE {field} END AS `{name}`"
    )


def order_fields(typed: str = "typed", value: str = "value") -> list[Column]:
    """The 16 decoded fields from the typed struct column and the raw value column (by name).

    Each field is one SQL expression, so building the plan takes one call
    per field rather than one per operator.
    """
    return [F.expr(order_field_sql(f"`{typed}`", f"`{value}`", n)) for n in ORDER_COLUMNS]


def order_field(typed: str, value: str, name: str) -> Column:
    """One decoded field from the typed struct column and the raw value column (by name)."""
    return F.expr(order_field_sql(f"`{typed}`", f"`{value}`", name))


def decode_order(value: str = "value") -> Column:
    """Decode a binary or string column (by name) of JSON into the 16-field order struct."""
    typed = typed_order_sql(f"`{value}`")
    return F.expr("struct(" + ", ".join(order_field_sql(typed, f"`{value}`", n) for n in ORDER_COLUMNS) + ")")


def is_json_object(value: str) -> Column:
    """True when the bytes or text of the column (by name) are one JSON object and nothing else."""
    return F.expr(f"{_only_object(f'`{value}`')} IS NOT NULL")


def encode_order(*columns: str | Column) -> Column:
    """UTF-8 JSON bytes of the given columns; NULL fields are written as JSON null."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).cast("binary")
