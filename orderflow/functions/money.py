"""Order pricing in exact decimal arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fifteen digits, all that a double keeps of a written number, times a 32-bit quantity and a discount fit the
# 38 digits Spark computes exactly. Larger prices have fewer decimals.
PRICES = ("decimal(15,7)", "decimal(15,4)", "decimal(15,2)", "decimal(15,0)")
DISCOUNT = "decimal(10,7)"
QUANTITY = "decimal(10,0)"


def order_total(unit_price: Column, quantity: Column, discount: Column) -> Column:
    """unit_price x quantity x (1 - discount), rounded half up to cents once (decimal).

    Doubles are read as the decimals they were written as. Only a price of more than fifteen digits, or a discount
    of more than seven decimals, is computed in double precision, so no order goes without a total; NaN and
    infinities give NULL.
    """
    off = discount.try_cast(DISCOUNT)
    share = (F.lit(1).cast("decimal(1,0)") - off) * quantity.cast(QUANTITY)
    rough = (unit_price * quantity * (F.lit(1.0) - discount)).try_cast("decimal(38,9)")
    exact = [F.when((price.cast("double") == unit_price) & (off.cast("double") == discount), F.round(price * share, 2).cast("decimal(38,2)"))
             for price in (unit_price.try_cast(kind) for kind in PRICES)]
    return F.coalesce(*exact, F.round(rough, 2).cast("decimal(38,2)"))
