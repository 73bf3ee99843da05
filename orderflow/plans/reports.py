"""Batch reports over silver orders, and their reference SQL.

Every report is one or two hash aggregations with map-side partial
aggregation; rankings are taken over already aggregated rows, where Spark
keeps only the top rows of each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderflow.functions.eventtime import utc_day, utc_hour
from orderflow.functions.contact import email_is_malformed, phone_is_malformed
from orderflow.operators.quality import SILVER_RULES
from orderflow.operators.forecast import hour_of_day
from orderflow.operators.sales import daily_sales, sales_by_store
from orderflow.operators.silver import with_status
from orderflow.plans.layers import SILVER_SQL, silver
from orderflow.sources.tables import read_table

def _event() -> F.Column:
    return F.col("event_timestamp")

_CONFIRMED = f"(SELECT * FROM ({SILVER_SQL}) WHERE order_status = 'CONFIRMED')"


def daily_sales_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed revenue, orders, average order value and units per store and UTC day."""
    return daily_sales(silver(spark, data_dir), "store_id")


def daily_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed revenue, orders, average order value and units per category and UTC day."""
    return daily_sales(silver(spark, data_dir), "category")


def _daily_sql(dimension: str) -> str:
    return (
        f"SELECT CAST(event_timestamp AS DATE) AS event_day, {dimension}, sum(total_amount) AS total_revenue, "
        "count(order_id) AS total_orders, avg(total_amount) AS avg_order_value, "
        f"CAST(sum(quantity) AS BIGINT) AS total_units_sold FROM {_CONFIRMED} GROUP BY ALL"
    )


DAILY_SALES_BY_STORE_SQL = _daily_sql("store_id")
DAILY_SALES_BY_CATEGORY_SQL = _daily_sql("category")


def store_revenue_rank_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten stores with the highest confirmed revenue on each UTC day."""
    daily = daily_sales(silver(spark, data_dir), "store_id").where(
        F.col("event_day").isNotNull() & F.col("store_id").isNotNull() & F.col("total_revenue").isNotNull()
    )
    w = Window.partitionBy("event_day").orderBy(F.col("total_revenue").desc(), F.col("store_id").asc())
    ranked = daily.select("event_day", "store_id", "total_revenue", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= 10).select(
        "event_day", F.col("rank").cast("int").alias("rank"), "store_id", "total_revenue"
    )


STORE_REVENUE_RANK_BY_DAY_SQL = (
    "SELECT event_day, CAST(rank AS INTEGER) AS rank, store_id, total_revenue FROM ("
    "SELECT *, row_number() OVER (PARTITION BY event_day ORDER BY total_revenue DESC, store_id ASC) AS rank "
    f"FROM ({DAILY_SALES_BY_STORE_SQL}) WHERE event_day IS NOT NULL AND store_id IS NOT NULL "
    "AND total_revenue IS NOT NULL) WHERE rank <= 10"
)


def top_products_by_units_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five products with the most confirmed units on each UTC day."""
    rows = with_status(silver(spark, data_dir)).where(
        _event().isNotNull() & F.col("product_id").isNotNull() & F.col("quantity").isNotNull()
    )
    units = rows.groupBy(utc_day(_event()).alias("event_day"), "product_id").agg(
        F.sum("quantity").alias("units"), F.count("order_id").alias("orders")
    )
    w = Window.partitionBy("event_day").orderBy(F.col("units").desc(), F.col("product_id").asc())
    ranked = units.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 5)
    return ranked.select("event_day", F.col("rank").cast("int").alias("rank"), "product_id", "units", "orders")


TOP_PRODUCTS_BY_UNITS_DAILY_SQL = (
    "SELECT event_day, CAST(rank AS INTEGER) AS rank, product_id, units, orders FROM ("
    "SELECT *, row_number() OVER (PARTITION BY event_day ORDER BY units DESC, product_id ASC) AS rank FROM ("
    "SELECT CAST(event_timestamp AS DATE) AS event_day, product_id, CAST(sum(quantity) AS BIGINT) AS units, "
    f"count(order_id) AS orders FROM {_CONFIRMED} WHERE event_timestamp IS NOT NULL AND product_id IS NOT NULL "
    "AND quantity IS NOT NULL GROUP BY ALL)) WHERE rank <= 5"
)


def sales_by_city_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly confirmed revenue, orders and active stores per region and city."""
    stores = read_table(spark, data_dir, "store_directory").select("store_id", "city", "region")
    rows = with_status(silver(spark, data_dir)).join(stores, "store_id", "inner")
    return rows.groupBy(utc_hour(_event()).alias("event_hour"), "region", "city").agg(
        F.sum("total_amount").alias("total_revenue"),
        F.count("order_id").alias("total_orders"),
        F.count_distinct("store_id").alias("stores"),
    )


SALES_BY_CITY_HOUR_SQL = (
    "SELECT date_trunc('hour', s.event_timestamp) AS event_hour, d.region, d.city, "
    "sum(s.total_amount) AS total_revenue, count(s.order_id) AS total_orders, "
    f"count(DISTINCT s.store_id) AS stores FROM {_CONFIRMED} s JOIN store_directory d ON s.store_id = d.store_id "
    "GROUP BY ALL"
)


def payment_mix_by_store_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment method's share of a store's confirmed revenue per UTC day."""
    rows = with_status(silver(spark, data_dir)).where(F.col("total_amount").isNotNull())
    mix = rows.groupBy(utc_day(_event()).alias("event_day"), "store_id", "payment_method").agg(
        F.sum("total_amount").alias("revenue")
    )
    store_day = Window.partitionBy("event_day", "store_id")
    store_revenue = F.sum("revenue").over(store_day)
    return mix.select(
        "event_day", "store_id", "payment_method", "revenue",
        store_revenue.alias("store_revenue"),
    ).withColumn("share", F.when(F.col("store_revenue") != 0, F.col("revenue") / F.col("store_revenue")))


PAYMENT_MIX_BY_STORE_DAY_SQL = (
    "SELECT *, CASE WHEN store_revenue <> 0 THEN revenue / store_revenue END AS share FROM ("
    "SELECT *, sum(revenue) OVER (PARTITION BY event_day, store_id) AS store_revenue FROM ("
    "SELECT CAST(event_timestamp AS DATE) AS event_day, store_id, payment_method, sum(total_amount) AS revenue "
    f"FROM {_CONFIRMED} WHERE total_amount IS NOT NULL GROUP BY ALL))"
)


def discount_impact_by_category_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross value, discount given, net value and sent totals of confirmed orders per category and day."""
    rows = with_status(silver(spark, data_dir)).where(
        F.col("unit_price").isNotNull() & F.col("quantity").isNotNull() & F.col("discount").isNotNull()
    )
    gross_row = F.col("unit_price") * F.col("quantity")
    out = rows.groupBy(utc_day(_event()).alias("event_day"), "category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(gross_row).alias("gross"),
        F.sum(gross_row * F.col("discount")).alias("discount_given"),
        F.sum("total_amount").alias("sent_total"),
    )
    return out.select("event_day", "category", "orders", "gross", "discount_given",
                      (F.col("gross") - F.col("discount_given")).alias("net"), "sent_total")


DISCOUNT_IMPACT_BY_CATEGORY_DAY_SQL = (
    "SELECT event_day, category, orders, gross, discount_given, gross - discount_given AS net, sent_total FROM ("
    "SELECT CAST(event_timestamp AS DATE) AS event_day, category, count(*) AS orders, "
    "sum(unit_price * quantity) AS gross, sum(unit_price * quantity * discount) AS discount_given, "
    f"sum(total_amount) AS sent_total FROM {_CONFIRMED} WHERE unit_price IS NOT NULL AND quantity IS NOT NULL "
    "AND discount IS NOT NULL GROUP BY ALL)"
)


def customer_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed orders, spend, stores and first and last order time per customer id."""
    rows = with_status(silver(spark, data_dir)).where(F.col("customer_id").isNotNull())
    return rows.groupBy("customer_id").agg(
        F.count("order_id").alias("orders"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.sum("total_amount").alias("total_spend"),
        F.count_distinct("store_id").alias("stores"),
        F.min(_event()).alias("first_order"),
        F.max(_event()).alias("last_order"),
    )


CUSTOMER_SPEND_SUMMARY_SQL = (
    "SELECT customer_id, count(order_id) AS orders, count(DISTINCT order_id) AS distinct_orders, "
    "sum(total_amount) AS total_spend, count(DISTINCT store_id) AS stores, min(event_timestamp) AS first_order, "
    f"max(event_timestamp) AS last_order FROM {_CONFIRMED} WHERE customer_id IS NOT NULL GROUP BY customer_id"
)


def status_mix_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placed, confirmed and cancelled silver orders per event hour and store."""
    status = F.col("order_status")
    out = silver(spark, data_dir).groupBy(utc_hour(_event()).alias("event_hour"), "store_id").agg(
        F.count_if(status == "PLACED").alias("placed"),
        F.count_if(status == "CONFIRMED").alias("confirmed"),
        F.count_if(status == "CANCELLED").alias("cancelled"),
        F.count(F.lit(1)).alias("n"),
    )
    return out.select("event_hour", "store_id", "placed", "confirmed", "cancelled",
                      (F.col("cancelled") / F.col("n")).alias("cancel_rate"))


STATUS_MIX_BY_HOUR_SQL = (
    "SELECT date_trunc('hour', event_timestamp) AS event_hour, store_id, "
    "count(*) FILTER (WHERE order_status = 'PLACED') AS placed, "
    "count(*) FILTER (WHERE order_status = 'CONFIRMED') AS confirmed, "
    "count(*) FILTER (WHERE order_status = 'CANCELLED') AS cancelled, "
    "count(*) FILTER (WHERE order_status = 'CANCELLED') / count(*) AS cancel_rate "
    f"FROM ({SILVER_SQL}) GROUP BY ALL"
)


def distinct_customers_by_store_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct customers with confirmed orders per store and UTC day."""
    rows = with_status(silver(spark, data_dir))
    return rows.groupBy(utc_day(_event()).alias("event_day"), "store_id").agg(
        F.count_distinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("rows")
    )


DISTINCT_CUSTOMERS_BY_STORE_DAY_SQL = (
    "SELECT CAST(event_timestamp AS DATE) AS event_day, store_id, count(DISTINCT customer_id) AS customers, "
    f"count(*) AS rows FROM {_CONFIRMED} GROUP BY ALL"
)


def approx_distinct_customers_by_store_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers with confirmed orders per store and hour.

    A 1% relative standard deviation keeps nearly every group within 5% of
    the exact count; the estimate is capped by the non-NULL customer count,
    which is a hard upper bound.
    """
    rows = with_status(silver(spark, data_dir))
    out = rows.groupBy(utc_hour(_event()).alias("event_hour"), "store_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("customer_id", 0.01).alias("estimate"),
        F.count("customer_id").alias("with_customer"),
    )
    return out.select("event_hour", "store_id", "rows",
                      F.least("estimate", "with_customer").alias("approx_customers"))


def order_value_quantiles_by_store_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of confirmed order value per store and UTC day."""
    rows = with_status(silver(spark, data_dir)).where(F.col("total_amount").isNotNull())
    out = rows.groupBy(utc_day(_event()).alias("event_day"), "store_id").agg(
        F.count(F.lit(1)).alias("values"),
        F.min("total_amount").alias("min_value"),
        F.percentile_approx("total_amount", [0.25, 0.5, 0.75, 0.9], 10000).alias("q"),
        F.max("total_amount").alias("max_value"),
    )
    return out.select("event_day", "store_id", "values", "min_value",
                      *[F.col("q")[i].alias(n) for i, n in enumerate(("q25", "q50", "q75", "q90"))],
                      "max_value")


def _lag_micros() -> F.Column:
    return F.unix_micros("kafka_timestamp") - F.unix_micros("event_timestamp")


def ingest_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of delivery lag (seconds) per store and day."""
    rows = silver(spark, data_dir).where(_event().isNotNull()).withColumn("lag_seconds", _lag_micros() / 1e6)
    out = rows.groupBy(utc_day(_event()).alias("event_day"), "store_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("lag_seconds", [0.5, 0.95, 0.99], 10000).alias("p"),
    )
    return out.select("event_day", "store_id", "rows",
                      F.col("p")[0].alias("p50"), F.col("p")[1].alias("p95"), F.col("p")[2].alias("p99"))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event hour: orders that reached the broker over an hour late, or ahead of their event time."""
    lag = _lag_micros()
    rows = silver(spark, data_dir).where(_event().isNotNull()).withColumn("lag", lag)
    out = rows.groupBy(utc_hour(_event()).alias("event_hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lag") > 3_600_000_000).alias("late_rows"),
        F.count_if(F.col("lag") < 0).alias("ahead_rows"),
        F.max("lag").alias("max_lag"),
    )
    max_lag = F.col("max_lag")
    whole_seconds = (max_lag - F.pmod(max_lag, F.lit(1_000_000))) / F.lit(1_000_000)
    return out.select("event_hour", "rows", "late_rows", "ahead_rows",
                      whole_seconds.cast("bigint").alias("max_lateness_seconds"))


LATE_EVENT_REPORT_SQL = (
    "SELECT date_trunc('hour', event_timestamp) AS event_hour, count(*) AS rows, "
    "count(*) FILTER (WHERE lag > 3600000000) AS late_rows, count(*) FILTER (WHERE lag < 0) AS ahead_rows, "
    "CAST(floor(max(lag) / 1000000) AS BIGINT) AS max_lateness_seconds FROM ("
    "SELECT *, epoch_us(kafka_timestamp) - epoch_us(event_timestamp) AS lag "
    f"FROM ({SILVER_SQL}) WHERE event_timestamp IS NOT NULL) GROUP BY ALL"
)


def contact_format_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed customer e-mails and phones per store in silver."""
    return silver(spark, data_dir).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(email_is_malformed(F.col("customer_email"))).alias("bad_email"),
        F.count_if(phone_is_malformed(F.col("customer_phone"))).alias("bad_phone"),
    )


_WS = r" \t\n\r\f\x0B"
CONTACT_FORMAT_CHECK_SQL = (
    "SELECT store_id, count(*) AS rows, "
    f"count(*) FILTER (WHERE NOT coalesce(regexp_full_match(customer_email, '[^@{_WS}]+@[^@{_WS}]*\\.[^@{_WS}]*'), false)) AS bad_email, "
    "count(*) FILTER (WHERE NOT coalesce(regexp_full_match(regexp_replace(customer_phone, '[ +()\\-]', '', 'g'), '[0-9]{8,}'), false)) AS bad_phone "
    f"FROM ({SILVER_SQL}) GROUP BY store_id"
)


def rule_failures_by_store_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures of each warn rule in silver per store and event hour."""
    warn = {r.name: r for r in SILVER_RULES if r.action == "warn"}
    names = {"valid_order_id": "order_id_failures", "valid_customer_id": "customer_id_failures",
             "valid_total_amount": "total_amount_failures", "valid_quantity": "quantity_failures"}
    return silver(spark, data_dir).groupBy(utc_hour(_event()).alias("event_hour"), "store_id").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(~warn[rule].holds()).alias(col) for rule, col in names.items()],
    )


RULE_FAILURES_BY_STORE_HOUR_SQL = (
    "SELECT date_trunc('hour', event_timestamp) AS event_hour, store_id, count(*) AS rows, "
    "count(*) FILTER (WHERE order_id IS NULL) AS order_id_failures, "
    "count(*) FILTER (WHERE customer_id IS NULL) AS customer_id_failures, "
    "count(*) FILTER (WHERE (total_amount > 0) IS NOT TRUE) AS total_amount_failures, "
    "count(*) FILTER (WHERE (quantity > 0 AND quantity <= 100) IS NOT TRUE) AS quantity_failures "
    f"FROM ({SILVER_SQL}) GROUP BY ALL"
)


def sales_rollup_by_region_category_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed revenue and orders per UTC day, region and category, with region and day subtotals.

    Grouping sets (day, region, category), (day, region) and (day): ``level``
    is the grouping bitmask of (region, category), so 0 for a region and
    category row, 1 for a region subtotal and 3 for the day's total. Orders
    of store ids the directory does not know are left out.
    """
    stores = read_table(spark, data_dir, "store_directory").select("store_id", "region")
    rows = with_status(silver(spark, data_dir)).join(stores, "store_id", "inner").withColumn(
        "event_day", utc_day(_event()))
    sets = [["event_day", "region", "category"], ["event_day", "region"], ["event_day"]]
    out = rows.groupingSets(sets, "event_day", "region", "category").agg(
        F.sum("total_amount").alias("total_revenue"),
        F.count("order_id").alias("total_orders"),
        (F.grouping("region") * 2 + F.grouping("category")).alias("level"),
    )
    return out.select("event_day", "region", "category", F.col("level").cast("int").alias("level"),
                      "total_revenue", "total_orders")


SALES_ROLLUP_BY_REGION_CATEGORY_DAY_SQL = (
    "SELECT event_day, region, category, CAST(grouping(region, category) AS INTEGER) AS level, "
    "sum(total_amount) AS total_revenue, count(order_id) AS total_orders FROM ("
    "SELECT CAST(s.event_timestamp AS DATE) AS event_day, d.region, s.category, s.total_amount, s.order_id "
    f"FROM {_CONFIRMED} s JOIN store_directory d ON s.store_id = d.store_id) "
    "GROUP BY event_day, ROLLUP (region, category)"
)


def store_hour_revenue_anomalies(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Store hours whose confirmed revenue departs from that store's usual revenue at the same hour of day.

    For every store and hour of day, the mean and standard deviation of
    hourly revenue are taken over the days with sales at that hour; an hour
    is reported when its z-score exceeds ``threshold`` in absolute value.
    """
    hourly = store_hours(silver(spark, data_dir))
    stats = hourly.groupBy("store_id", "hour_of_day").agg(
        F.avg("total_revenue").alias("mean_revenue"), F.stddev_samp("total_revenue").alias("std_revenue"),
        F.count(F.lit(1)).alias("days"))
    scored = hourly.join(stats, ["store_id", "hour_of_day"]).withColumn(
        "z_score", (F.col("total_revenue") - F.col("mean_revenue")) / F.col("std_revenue"))
    return scored.where((F.col("std_revenue") > 0) & (F.abs(F.col("z_score")) > threshold)).select(
        "event_hour", "store_id", "total_revenue", "mean_revenue", "std_revenue", "days", "z_score")


def store_hours(silver_df: DataFrame) -> DataFrame:
    """Confirmed revenue per store and UTC hour, with the hour of day, leaving out NULL keys and revenue."""
    g = sales_by_store(silver_df).where(
        F.col("event_hour").isNotNull() & F.col("store_id").isNotNull() & F.col("total_revenue").isNotNull())
    return g.select("event_hour", "store_id", "total_revenue", hour_of_day(F.col("event_hour")).alias("hour_of_day"))


STORE_HOUR_REVENUE_ANOMALIES_SQL = (
    "SELECT event_hour, store_id, total_revenue, mean_revenue, std_revenue, days, z_score FROM ("
    "SELECT h.*, s.mean_revenue, s.std_revenue, s.days, (h.total_revenue - s.mean_revenue) / s.std_revenue AS z_score "
    "FROM (SELECT date_trunc('hour', event_timestamp) AS event_hour, store_id, sum(total_amount) AS total_revenue, "
    f"hour(date_trunc('hour', event_timestamp)) AS hour_of_day FROM {_CONFIRMED} GROUP BY ALL) h JOIN ("
    "SELECT store_id, hour_of_day, avg(total_revenue) AS mean_revenue, stddev_samp(total_revenue) AS std_revenue, "
    "count(*) AS days FROM (SELECT date_trunc('hour', event_timestamp) AS event_hour, store_id, "
    f"sum(total_amount) AS total_revenue, hour(date_trunc('hour', event_timestamp)) AS hour_of_day FROM {_CONFIRMED} "
    "GROUP BY ALL) WHERE event_hour IS NOT NULL AND store_id IS NOT NULL AND total_revenue IS NOT NULL "
    "GROUP BY ALL) s ON h.store_id = s.store_id AND h.hour_of_day = s.hour_of_day "
    "WHERE h.event_hour IS NOT NULL AND h.total_revenue IS NOT NULL) WHERE std_revenue > 0 AND abs(z_score) > 3.0"
)
