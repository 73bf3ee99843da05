"""Governed reads of silver for every principal, and their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.masks import mask_email, mask_phone
from orderflow.operators.policies import admin_logins, is_admin_column, mask_contacts
from orderflow.plans.landing import land_silver
from orderflow.plans.layers import BRONZE_SQL, SILVER_SQL, bronze, silver
from orderflow.schemas import SILVER_COLUMNS
from orderflow.sources.tables import read_table, table_path
from orderflow.streaming import medallion


def _principals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "principals").select("user_name", is_admin_column(F.col("groups")).alias("is_admin"))


def mask_contact_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows with e-mail and phone masked as a non-admin reader sees them."""
    return bronze(spark, data_dir).select(
        "offset", "store_id",
        mask_email(F.col("customer_email")).alias("customer_email"),
        mask_phone(F.col("customer_phone")).alias("customer_phone"),
    )


MASK_CONTACT_COLUMNS_SQL = (
    "SELECT \"offset\", store_id, regexp_replace(customer_email, '^[^@]+', '***') AS customer_email, "
    "repeat('*', greatest(length(customer_phone) - 2, 0)) || right(customer_phone, 2) AS customer_phone "
    f"FROM ({BRONZE_SQL})"
)


def governed_orders_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver as each principal sees it: one row per (reader, visible row), masked for non-admins.

    The same policies are bound to the landed silver table, for plain SQL by whoever is logged in.
    One pass over silver: each row is left-joined to the manager login equal
    to its store id (logins are unique, so no row is multiplied), then emitted
    once per reader: every admin, plus that manager.
    """
    layout = land_silver(spark, data_dir)
    medallion.bind_policies(spark, layout, table_path(data_dir, "principals"))
    s = medallion.read_silver(spark, layout)
    principals = read_table(spark, data_dir, "principals")
    flagged = principals.select("user_name", is_admin_column(F.col("groups")).alias("is_admin"))
    managers = flagged.where(~F.col("is_admin")).select(F.col("user_name").alias("manager"))
    admin_readers = F.transform("_admins", lambda a: F.struct(a.alias("user_name"), F.lit(True).alias("admin")))
    reader = "struct<user_name:string,admin:boolean>"
    manager_reader = F.when(
        F.col("manager").isNotNull(),
        F.array(F.struct(F.col("manager").alias("user_name"), F.lit(False).alias("admin"))),
    ).otherwise(F.array().cast(f"array<{reader}>"))
    joined = s.join(managers, s.store_id == managers.manager, "left").withColumn("_admins", admin_logins(principals))
    rows = joined.select(F.explode(F.concat(admin_readers, manager_reader)).alias("reader"), *SILVER_COLUMNS)
    masked = mask_contacts(rows, ~F.col("reader.admin"))
    return masked.select(F.col("reader.user_name").alias("user_name"), *SILVER_COLUMNS)


_ADMIN = "coalesce(list_contains(p.groups, 'admins'), false)"
GOVERNED_ORDERS_VIEW_SQL = (
    "SELECT p.user_name, s.order_id, s.customer_id, s.customer_name, "
    f"CASE WHEN {_ADMIN} THEN s.customer_email "
    "ELSE regexp_replace(s.customer_email, '^[^@]+', '***') END AS customer_email, "
    f"CASE WHEN {_ADMIN} THEN s.customer_phone "
    "ELSE repeat('*', greatest(length(s.customer_phone) - 2, 0)) || right(s.customer_phone, 2) END AS customer_phone, "
    "s.store_id, s.product_id, s.product_name, s.category, s.quantity, s.unit_price, s.discount, "
    "s.total_amount, s.payment_method, s.order_status, s.event_timestamp, s.kafka_timestamp "
    f"FROM principals p JOIN ({SILVER_SQL}) s ON {_ADMIN} OR s.store_id = p.user_name"
)


def principal_visible_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per principal: admin flag, masking, and how many silver rows and stores the row filter lets through."""
    per_store = silver(spark, data_dir).groupBy("store_id").agg(F.count(F.lit(1)).alias("rows"))
    # One aggregated row: what an admin sees.
    totals = per_store.agg(F.struct(F.sum("rows").alias("all_rows"), F.count("store_id").alias("all_stores"))).scalar()
    principals = _principals(spark, data_dir)
    own = principals.join(per_store, principals.user_name == per_store.store_id, "left").withColumn("totals", totals)
    own_rows = F.coalesce(F.col("rows"), F.lit(0))
    visible_rows = F.when(F.col("is_admin"), F.coalesce(F.col("totals.all_rows"), F.lit(0))).otherwise(own_rows)
    visible_stores = F.when(F.col("is_admin"), F.col("totals.all_stores")).otherwise(
        F.when(own_rows > 0, F.lit(1)).otherwise(F.lit(0)))
    return own.select(
        "user_name", "is_admin", (~F.col("is_admin")).alias("masked"),
        visible_rows.cast("bigint").alias("visible_rows"),
        visible_stores.cast("bigint").alias("visible_stores"),
    )


PRINCIPAL_VISIBLE_COUNTS_SQL = (
    "SELECT p.user_name, coalesce(list_contains(p.groups, 'admins'), false) AS is_admin, "
    "NOT coalesce(list_contains(p.groups, 'admins'), false) AS masked, "
    "count(s.store_id_any) AS visible_rows, count(DISTINCT s.store_id) AS visible_stores "
    "FROM principals p LEFT JOIN (SELECT *, 1 AS store_id_any FROM (" + SILVER_SQL + ")) s "
    "ON coalesce(list_contains(p.groups, 'admins'), false) OR s.store_id = p.user_name GROUP BY ALL"
)
