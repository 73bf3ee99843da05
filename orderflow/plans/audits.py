"""Data-quality audits of the order feed, and their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.functions.codec import is_json_object, order_fields, typed_order
from orderflow.functions.eventtime import utc_hour
from orderflow.functions.money import order_total
from orderflow.operators.bronze import to_bronze
from orderflow.operators.quality import SILVER_RULES, keep_condition, quality_report, replace_action
from orderflow.operators.sales import stacked_gold_one_pass
from orderflow.operators.silver import quarantined, standardise, to_silver, with_status
from orderflow.plans.gold import GOLD_PAYMENT_METHOD_SUMMARY_SQL, GOLD_SALES_BY_CATEGORY_SQL, GOLD_SALES_BY_STORE_SQL
from orderflow.plans.landing import land_bronze, state_partitions
from orderflow.plans.layers import BRONZE_SQL, SILVER_SQL, STANDARDISED_SQL, bronze, silver
from orderflow.schemas import ORDER_COLUMNS, PAYMENT_METHODS
from orderflow.sources.tables import read_messages, read_table
from orderflow.streaming import medallion

_VALID_STATUSES = "('PLACED', 'CONFIRMED', 'CANCELLED')"


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass and fail counts of the six expectations over all standardised bronze rows."""
    return quality_report(standardise(bronze(spark, data_dir)), SILVER_RULES)


QUALITY_RULE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS rule, '{action}' AS action, count(*) FILTER (WHERE ({pred}) IS TRUE) AS passed, "
    f"count(*) FILTER (WHERE ({pred}) IS NOT TRUE) AS failed FROM ({STANDARDISED_SQL})"
    for name, pred, action in [(r.name, r.predicate, r.action) for r in SILVER_RULES]
)


def dropped_rows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bronze rows that the order-status rule removes from silver to a table, with the status that caused it."""
    layout = land_bronze(spark, data_dir)
    medallion.run_quarantine(spark, layout)
    return medallion.read_dropped(spark, layout)


DROPPED_ROWS_QUARANTINE_SQL = (
    "SELECT \"offset\", kafka_timestamp, order_id, store_id, product_id, order_status AS raw_status, "
    f"upper(order_status) AS upper_status, event_timestamp FROM ({BRONZE_SQL}) "
    f"WHERE coalesce(upper(order_status) IN {_VALID_STATUSES}, false) = false"
)


def poison_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that would make the silver update fail: of the order topic, and of the till backlog that waits to be landed."""
    return poison_messages(read_messages(spark, data_dir).unionByName(read_table(spark, data_dir, "backlog_messages")))


def poison_messages(messages: DataFrame) -> DataFrame:
    """Messages whose decoded product_id is NULL, with the reason and their text."""
    b = to_bronze(messages.select("topic", "partition", "offset", "timestamp", "value", F.col("value").alias("raw")),
                  keep=("topic", "partition", "raw"))
    poison = b.where(F.col("product_id").isNull())
    return poison.select(
        "topic", "partition", "offset",
        F.when(is_json_object("raw"), F.lit("missing_product_id")).otherwise(F.lit("not_an_object")).alias("reason"),
        F.make_valid_utf8(F.col("raw").cast("string")).alias("value_text"),
    )


def field_type_fault_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order field: messages carrying the key with a non-null value, those decoded to NULL, and misses."""
    m = read_messages(spark, data_dir)
    text = F.col("value").cast("string")
    variant_schema = T.StructType([T.StructField(n, T.VariantType(), True) for n in ORDER_COLUMNS])
    rows = m.select(
        F.inline(F.array(F.struct(
            F.col("value"),
            F.from_json(text, variant_schema).alias("raw"),
            typed_order("value").alias("typed"),
        )))
    ).where(is_json_object("value"))
    decoded = rows.select("raw", F.struct(*order_fields("typed", "value")).alias("dec"))
    aggs = [F.count(F.lit(1)).alias("objects")]
    for name in ORDER_COLUMNS:
        raw = F.col("raw")[name]
        present = raw.isNotNull() & ~F.is_variant_null(raw)
        aggs.append(F.count_if(present).alias(f"{name}__present"))
        aggs.append(F.count_if(present & F.col("dec")[name].isNull()).alias(f"{name}__faults"))
    wide = decoded.agg(*aggs)
    stacked = [
        F.struct(F.lit(n).alias("field"), F.col(f"{n}__present").alias("present"),
                 F.col(f"{n}__faults").alias("type_faults"),
                 (F.col("objects") - F.col(f"{n}__present")).alias("missing"))
        for n in ORDER_COLUMNS
    ]
    return wide.select(F.inline(F.array(*stacked)))


FIELD_TYPE_FAULT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS field, count(*) FILTER (WHERE p) AS present, count(*) FILTER (WHERE p AND v IS NULL) "
    f"AS type_faults, count(*) FILTER (WHERE NOT p) AS missing FROM (SELECT {n} AS v, "
    f"coalesce(json_type(obj, '$.{n}') <> 'NULL', false) AS p FROM ({BRONZE_SQL}) WHERE obj IS NOT NULL)"
    for n in ORDER_COLUMNS
)


def silver_reprocess_with_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from all bronze rows with valid_product_id turned from fail to drop, and gold after it."""
    rules = replace_action(SILVER_RULES, "valid_product_id", "drop")
    rebuilt, _ = medallion.reprocess_silver(spark, land_bronze(spark, data_dir), rules, state_partitions(spark))
    return medallion.read_silver(spark, rebuilt)


SILVER_REPROCESS_WITH_DROP_SQL = (
    "SELECT order_id, customer_id, customer_name, customer_email, customer_phone, store_id, product_id, "
    "product_name, category, quantity, unit_price, discount, total_amount, payment_method, order_status, "
    f"event_timestamp, kafka_timestamp FROM ({STANDARDISED_SQL}) "
    f"WHERE coalesce(order_status IN {_VALID_STATUSES}, false) AND product_id IS NOT NULL"
)


def bronze_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event hour: bronze rows = silver rows + rows dropped by the status rule."""
    std = standardise(bronze(spark, data_dir))
    kept = keep_condition(SILVER_RULES)
    out = std.groupBy(utc_hour(F.col("event_timestamp")).alias("event_hour")).agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if(kept).alias("silver_rows"),
        F.count_if(~kept).alias("dropped_rows"),
    )
    return out.withColumn("balanced", F.col("bronze_rows") == F.col("silver_rows") + F.col("dropped_rows"))


BRONZE_SILVER_RECONCILIATION_SQL = (
    "SELECT *, bronze_rows = silver_rows + dropped_rows AS balanced FROM ("
    "SELECT date_trunc('hour', event_timestamp) AS event_hour, count(*) AS bronze_rows, "
    "count(*) FILTER (WHERE ok) AS silver_rows, count(*) FILTER (WHERE NOT ok) AS dropped_rows FROM ("
    "SELECT *, CASE WHEN product_id IS NULL THEN error('valid_product_id') "
    f"ELSE coalesce(order_status IN {_VALID_STATUSES}, false) END AS ok FROM ({STANDARDISED_SQL})) GROUP BY ALL)"
)


def gold_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event hour: do the three gold tables agree on revenue and orders?"""
    tagged = stacked_gold_one_pass(silver(spark, data_dir))
    aggs = []
    for tag, dimension in (("store", "store"), ("category", "category"), ("payment", "payment_method")):
        mine = F.col("dimension") == dimension
        aggs.append(F.sum(F.when(mine, F.col("total_revenue"))).alias(f"{tag}_revenue"))
        aggs.append(F.sum(F.when(mine, F.col("total_orders"))).alias(f"{tag}_orders"))
    per_hour = tagged.groupBy("event_hour").agg(*aggs)

    def agree(a: str, b: str) -> F.Column:
        x, y = F.col(a), F.col(b)
        near = F.abs(x - y) <= F.lit(1e-9) * F.greatest(F.abs(x), F.abs(y))
        return (x.isNull() & y.isNull()) | F.coalesce(near, F.lit(False))

    consistent = (
        F.col("store_orders").eqNullSafe(F.col("category_orders"))
        & F.col("store_orders").eqNullSafe(F.col("payment_orders"))
        & agree("store_revenue", "category_revenue") & agree("store_revenue", "payment_revenue")
        & agree("category_revenue", "payment_revenue")
    )
    return per_hour.select(
        "event_hour", "store_revenue", F.col("category_revenue"), F.col("payment_revenue"),
        "store_orders", "category_orders", "payment_orders", consistent.alias("consistent"),
    )


GOLD_CONSISTENCY_CHECK_SQL = (
    "SELECT event_hour, store_revenue, category_revenue, payment_revenue, store_orders, category_orders, "
    "payment_orders, (store_orders IS NOT DISTINCT FROM category_orders) "
    "AND (store_orders IS NOT DISTINCT FROM payment_orders) "
    "AND coalesce((store_revenue IS NULL AND category_revenue IS NULL) OR abs(store_revenue - category_revenue) "
    "<= 1e-9 * greatest(abs(store_revenue), abs(category_revenue)), false) "
    "AND coalesce((store_revenue IS NULL AND payment_revenue IS NULL) OR abs(store_revenue - payment_revenue) "
    "<= 1e-9 * greatest(abs(store_revenue), abs(payment_revenue)), false) "
    "AND coalesce((category_revenue IS NULL AND payment_revenue IS NULL) OR abs(category_revenue - payment_revenue) "
    "<= 1e-9 * greatest(abs(category_revenue), abs(payment_revenue)), false) AS consistent FROM ("
    "SELECT event_hour, sum(total_revenue) FILTER (WHERE t = 'store') AS store_revenue, "
    "sum(total_revenue) FILTER (WHERE t = 'category') AS category_revenue, "
    "sum(total_revenue) FILTER (WHERE t = 'payment') AS payment_revenue, "
    "CAST(sum(total_orders) FILTER (WHERE t = 'store') AS BIGINT) AS store_orders, "
    "CAST(sum(total_orders) FILTER (WHERE t = 'category') AS BIGINT) AS category_orders, "
    "CAST(sum(total_orders) FILTER (WHERE t = 'payment') AS BIGINT) AS payment_orders FROM ("
    f"SELECT 'store' AS t, event_hour, total_revenue, total_orders FROM ({GOLD_SALES_BY_STORE_SQL}) UNION ALL "
    f"SELECT 'category', event_hour, total_revenue, total_orders FROM ({GOLD_SALES_BY_CATEGORY_SQL}) UNION ALL "
    f"SELECT 'payment', event_hour, total_revenue, total_orders FROM ({GOLD_PAYMENT_METHOD_SUMMARY_SQL})"
    ") GROUP BY event_hour)"
)


def order_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose sent total differs from price x quantity x (1 - discount) by more than half a cent."""
    s = silver(spark, data_dir)
    complete = s.where(F.col("unit_price").isNotNull() & F.col("quantity").isNotNull()
                       & F.col("discount").isNotNull() & F.col("total_amount").isNotNull())
    expected = order_total(F.col("unit_price"), F.col("quantity"), F.col("discount"))
    diff = F.col("total_amount").try_cast("decimal(30,9)") - F.col("expected")
    checked = complete.withColumn("expected", expected).withColumn("diff", diff)
    return checked.where(F.abs(F.col("diff")) > F.lit(0.005).cast("decimal(4,3)")).select(
        "order_id", "store_id", "product_id", "quantity", "unit_price", "discount", "total_amount",
        F.col("expected").cast("double").alias("expected_total"), F.col("diff").cast("double").alias("difference"),
    )


ORDER_TOTAL_CHECK_SQL = (
    "SELECT order_id, store_id, product_id, quantity, unit_price, discount, total_amount, "
    "CAST(expected AS DOUBLE) AS expected_total, CAST(CAST(total_amount AS DECIMAL(30,9)) - expected AS DOUBLE) "
    "AS difference FROM (SELECT *, round(CAST(unit_price AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(10,0)) "
    "* (1 - CAST(discount AS DECIMAL(18,6))), 2) AS expected "
    f"FROM ({SILVER_SQL}) WHERE unit_price IS NOT NULL AND quantity IS NOT NULL AND discount IS NOT NULL "
    "AND total_amount IS NOT NULL) WHERE abs(CAST(total_amount AS DECIMAL(30,9)) - expected) > 0.005"
)


def domain_violation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows outside the value domains the producer promises, one row per check."""
    s = silver(spark, data_dir)
    stores = (read_table(spark, data_dir, "store_directory")
                               .select(F.col("store_id").alias("known_store"))
                               .dropDuplicates(["known_store"]))
    products = (read_table(spark, data_dir, "product_catalog")
                                 .select(F.col("product_id").alias("known_product"))
                                 .dropDuplicates(["known_product"]))
    rows = (s.join(stores, s.store_id == stores.known_store, "left")
             .join(products, s.product_id == products.known_product, "left"))
    checks = {
        "quantity_range": F.col("quantity").between(1, 5),
        "discount_range": F.col("discount").between(0.0, 0.20),
        "discount_cents": F.col("discount") == F.round("discount", 2),
        "total_cents": F.col("total_amount") == F.round("total_amount", 2),
        "payment_method_known": F.col("payment_method").isin(*PAYMENT_METHODS),
        "customer_id_form": F.col("customer_id").rlike(r"^C[0-9]+\z"),
        "store_id_known": F.col("known_store").isNotNull(),
        "product_id_known": F.col("known_product").isNotNull(),
    }
    wide = rows.agg(F.count(F.lit(1)).alias("rows"),
                    *[F.count_if(~F.coalesce(ok, F.lit(False))).alias(n) for n, ok in checks.items()])
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("check"), F.col("rows"), F.col(n).alias("violations")) for n in checks
    ])))


_DOMAIN_CHECKS = {
    "quantity_range": "quantity BETWEEN 1 AND 5",
    "discount_range": "discount BETWEEN 0 AND 0.20",
    "discount_cents": "CAST(discount AS DECIMAL(30,9)) % 0.01 = 0",
    "total_cents": "CAST(total_amount AS DECIMAL(30,9)) % 0.01 = 0",
    "payment_method_known": "payment_method IN ('UPI', 'Cash', 'Credit Card', 'Debit Card')",
    "customer_id_form": "regexp_full_match(customer_id, 'C[0-9]+')",
    "store_id_known": "store_id IN (SELECT store_id FROM store_directory)",
    "product_id_known": "product_id IN (SELECT product_id FROM product_catalog)",
}
DOMAIN_VIOLATION_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS \"check\", count(*) AS rows, count(*) FILTER (WHERE ({cond}) IS NOT TRUE) AS violations "
    f"FROM ({SILVER_SQL})"
    for name, cond in _DOMAIN_CHECKS.items()
)


def product_catalog_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver orders whose product fields disagree with the product catalog."""
    s = silver(spark, data_dir)
    cat = (read_table(spark, data_dir, "product_catalog").select(
        F.col("product_id").alias("cat_id"), F.col("product_name").alias("cat_name"),
        F.col("category").alias("cat_category"), F.col("list_price").alias("cat_price"),
        F.col("active").alias("cat_active")))
    rows = s.join(cat, s.product_id == cat.cat_id, "left")
    known = F.col("cat_id").isNotNull()

    def differs(a: str, b: str) -> F.Column:
        return known & ~F.coalesce(F.col(a) == F.col(b), F.lit(False))

    flags = rows.select(
        "order_id", "product_id",
        (~known).alias("unknown_product"),
        differs("product_name", "cat_name").alias("name_mismatch"),
        differs("category", "cat_category").alias("category_mismatch"),
        differs("unit_price", "cat_price").alias("price_mismatch"),
        (known & ~F.coalesce(F.col("cat_active"), F.lit(True))).alias("inactive"),
    )
    return flags.where(F.col("unknown_product") | F.col("name_mismatch") | F.col("category_mismatch")
                       | F.col("price_mismatch") | F.col("inactive"))


PRODUCT_CATALOG_CONFORMANCE_SQL = (
    "SELECT * FROM (SELECT s.order_id, s.product_id, c.product_id IS NULL AS unknown_product, "
    "c.product_id IS NOT NULL AND (s.product_name IS DISTINCT FROM c.product_name) AS name_mismatch, "
    "c.product_id IS NOT NULL AND (s.category IS DISTINCT FROM c.category) AS category_mismatch, "
    "c.product_id IS NOT NULL AND (s.unit_price IS DISTINCT FROM c.list_price) AS price_mismatch, "
    "c.product_id IS NOT NULL AND NOT c.active AS inactive "
    f"FROM ({SILVER_SQL}) s LEFT JOIN product_catalog c ON s.product_id = c.product_id) "
    "WHERE unknown_product OR name_mismatch OR category_mismatch OR price_mismatch OR inactive"
)


def unknown_store_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed revenue and orders carried by store ids the store directory does not know."""
    directory = read_table(spark, data_dir, "store_directory")
    known = directory.select(F.col("store_id").alias("known")).dropDuplicates(["known"])
    loose = (directory.select(F.lower(F.trim("store_id")).alias("loose"))
                              .dropDuplicates(["loose"]))
    confirmed = with_status(silver(spark, data_dir))
    unknown = confirmed.join(known, confirmed.store_id == known.known, "left_anti")
    per_store = unknown.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("total_amount").alias("total_revenue"))
    matched = per_store.join(loose, F.lower(F.trim(per_store.store_id)) == loose.loose, "left")
    return matched.select("store_id", "rows", "total_revenue",
                          F.col("loose").isNotNull().alias("trimmed_match"))


UNKNOWN_STORE_REPORT_SQL = (
    "SELECT store_id, count(*) AS rows, sum(total_amount) AS total_revenue, "
    "coalesce(lower(trim(store_id)) IN (SELECT lower(trim(store_id)) FROM store_directory), false) AS trimmed_match "
    f"FROM ({SILVER_SQL}) WHERE order_status = 'CONFIRMED' "
    "AND (store_id IS NULL OR store_id NOT IN (SELECT store_id FROM store_directory)) GROUP BY store_id"
)
