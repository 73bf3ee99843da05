"""Synthetic order events, built as one distributed job of any size.

Every random choice is drawn from the MD5 of ``(seed, field, row id)``, so
equal ``(n, seed, start)`` give equal rows whatever the cluster or the
partition count. Products and stores are drawn from the catalog and store
directory, joined on a dense index (both sides are checked for size and
broadcast), so no shuffle of the generated rows is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.functions.eventtime import format_utc
from orderflow.functions.money import order_total
from orderflow.schemas import ORDER_COLUMNS, ORDER_STATUSES, PAYMENT_METHODS

# Syllables that invented customer names are built from.
NAME_SYLLABLES = ("an", "ra", "vi", "sha", "ni", "ka", "de", "mo", "li", "su", "ta", "ro", "me", "ya", "ku", "po")
EMAIL_DOMAINS = ("example.com", "example.org", "example.net")


def draw(seed: int, name: str, idx: Column) -> Column:
    """A uniform non-negative 32-bit integer for (seed, field name, row id)."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(name), idx.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def pick(values: tuple[str, ...], d: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.pmod(d, F.lit(len(values))) + 1).cast("int"))


def _uuid4(seed: int, idx: Column) -> Column:
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit("order_id"), idx.cast("string")))
    variant = F.substring(F.lit("89ab"), (F.pmod(F.conv(F.substring(h, 17, 1), 16, 10).cast("int"), F.lit(4)) + 1), 1)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.concat(F.lit("4"), F.substring(h, 14, 3)),
                       F.concat(variant, F.substring(h, 18, 3)), F.substring(h, 21, 12))


ROWS_PER_BLOCK = 100_000


def _indexed(df: DataFrame, key: str, index: str) -> tuple[DataFrame, int]:
    """Dimension rows with a dense 0-based index, and their count.

    Rows are numbered within hashed blocks that follow each other, so no task sorts the whole dimension.
    """
    n = df.count()
    blocks = n // ROWS_PER_BLOCK + 1
    dealt = df.withColumn("_block", F.pmod(F.xxhash64(key), F.lit(blocks)))
    sizes = dealt.groupBy("_block").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("_block").orderBy(key)) - 1
    ranked = dealt.withColumn("_within", within).join(starts, "_block").withColumn(index, F.col("_start") + F.col("_within"))
    return ranked.drop("_block", "_within", "_start"), n


def synthetic_orders(spark: SparkSession, n: int, seed: int, start: dt.datetime,
                     products: DataFrame, stores: DataFrame) -> DataFrame:
    """``n`` order events with event times in ``[start, start + n seconds)``, as the 16 order fields."""
    cat, n_products = _indexed(products.select("product_id", "product_name", "category", "list_price"),
                               "product_id", "p_idx")
    shops, n_stores = _indexed(stores.select("store_id"), "store_id", "s_idx")
    if n_products == 0 or n_stores == 0:
        raise ValueError("the product catalog and the store directory must not be empty")
    idx = F.col("id")
    first = F.concat(F.initcap(pick(NAME_SYLLABLES, draw(seed, "f1", idx))), pick(NAME_SYLLABLES, draw(seed, "f2", idx)))
    last = F.concat(F.initcap(pick(NAME_SYLLABLES, draw(seed, "l1", idx))), pick(NAME_SYLLABLES, draw(seed, "l2", idx)),
                    pick(NAME_SYLLABLES, draw(seed, "l3", idx)))
    micros = F.lit(int(start.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000) + idx * 1_000_000 \
        + F.pmod(draw(seed, "micros", idx), F.lit(1_000_000))
    base = spark.range(n).select(
        idx,
        _uuid4(seed, idx).alias("order_id"),
        F.concat(F.lit("C"), (F.lit(1000) + F.pmod(draw(seed, "customer", idx), F.lit(9000))).cast("string")).alias("customer_id"),
        F.concat_ws(" ", first, last).alias("customer_name"),
        F.concat(F.lower(first), F.lit("."), F.lower(last), F.pmod(draw(seed, "mailno", idx), F.lit(100)).cast("string"),
                 F.lit("@"), pick(EMAIL_DOMAINS, draw(seed, "domain", idx))).alias("customer_email"),
        F.concat(F.lit("+91"), F.lpad(F.pmod(draw(seed, "phone", idx), F.lit(10_000_000_000)).cast("string"), 10, "0"))
        .alias("customer_phone"),
        F.pmod(draw(seed, "store", idx), F.lit(n_stores)).alias("s_idx"),
        F.pmod(draw(seed, "product", idx), F.lit(n_products)).alias("p_idx"),
        (F.pmod(draw(seed, "quantity", idx), F.lit(5)) + 1).cast("int").alias("quantity"),
        (F.pmod(draw(seed, "discount", idx), F.lit(21)) / F.lit(100)).cast("double").alias("discount"),
        pick(PAYMENT_METHODS, draw(seed, "payment", idx)).alias("payment_method"),
        pick(ORDER_STATUSES, draw(seed, "status", idx)).alias("order_status"),
        format_utc(F.timestamp_micros(micros)).alias("event_timestamp"),
    )
    rows = base.join(cat, "p_idx").join(shops, "s_idx")
    return rows.select(
        "order_id", "customer_id", "customer_name", "customer_email", "customer_phone", "store_id",
        "product_id", "product_name", "category", "quantity",
        F.col("list_price").alias("unit_price"), "discount",
        order_total(F.col("list_price"), F.col("quantity"), F.col("discount")).cast("double").alias("total_amount"),
        "payment_method", "order_status", "event_timestamp",
    ).select(*ORDER_COLUMNS)
