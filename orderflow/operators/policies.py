"""Reader policies: the store row filter and the contact-data masks.

A principal is a login and its groups. A principal is an admin only when its
groups hold exactly ``admins``. Admins see every row unmasked; anyone else
sees the rows whose ``store_id`` equals their login exactly, with e-mail and
phone masked. ``customer_name`` is not masked. This is a transformation, not
access control: whoever can read the underlying files can bypass it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.masks import mask_email, mask_phone

ADMIN_GROUP = "admins"


@dataclass(frozen=True)
class Principal:
    user: str
    groups: tuple[str, ...] = field(default_factory=tuple)

    @property
    def is_admin(self) -> bool:
        return ADMIN_GROUP in self.groups


def is_admin_column(groups: Column) -> Column:
    """True when an array of group names holds exactly 'admins' (NULL or empty arrays: False)."""
    return F.coalesce(F.array_contains(groups, F.lit(ADMIN_GROUP)), F.lit(False))


def filter_rows(df: DataFrame, principal: Principal, column: str = "store_id") -> DataFrame:
    """The store row filter for one principal."""
    if principal.is_admin:
        return df
    return df.where(F.col(column) == F.lit(principal.user))


def mask_contacts(df: DataFrame, masked: Column | bool,
                  email: str = "customer_email", phone: str = "customer_phone") -> DataFrame:
    """Mask the e-mail and phone columns where ``masked`` holds."""
    flag = F.lit(masked) if isinstance(masked, bool) else masked
    return df.withColumns({
        email: F.when(flag, mask_email(F.col(email))).otherwise(F.col(email)),
        phone: F.when(flag, mask_phone(F.col(phone))).otherwise(F.col(phone)),
    })


def governed(df: DataFrame, principal: Principal) -> DataFrame:
    """Filter, then mask, for one principal."""
    return mask_contacts(filter_rows(df, principal), not principal.is_admin)


def governed_view(spark: SparkSession, df: DataFrame, principal: Principal, name: str) -> str:
    """Bind filter and masks to ``df`` as a temporary view, so plain SQL on it gets them."""
    governed(df, principal).createOrReplaceTempView(name)
    return name


def register_policy_functions(spark: SparkSession) -> None:
    """SQL functions for the masks, usable in views written in SQL."""
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION mask_email(email STRING) RETURNS STRING "
              "RETURN regexp_replace(email, '^[^@]+', '***')")
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION mask_phone(phone STRING) RETURNS STRING "
              "RETURN concat(repeat('*', greatest(char_length(phone) - 2, 0)), right(phone, 2))")


def admin_logins(principals: DataFrame) -> Column:
    """The admin logins of a principals table (``user_name``, ``groups``) as one array, aggregated once per query."""
    admins = principals.where(is_admin_column(F.col("groups")) & F.col("user_name").isNotNull())
    return F.coalesce(admins.agg(F.sort_array(F.collect_list("user_name"))).scalar(), F.array().cast("array<string>"))


def for_each_admin(df: DataFrame, admins: Column, column: str = "user_name") -> DataFrame:
    """Every row of ``df`` once per admin login (admins see everything)."""
    return df.withColumn("_admins", admins).select(F.explode("_admins").alias(column), *df.columns)


def _session_is_admin(principals_table: str) -> str:
    return (f"(SELECT coalesce(max(array_contains(groups, '{ADMIN_GROUP}')), false) "
            f"FROM {principals_table} WHERE user_name = current_user())")


def secure_view_sql(silver_table: str, principals_table: str) -> str:
    """SELECT over silver that filters and masks for the session user (``current_user()``).

    The user's admin flag comes from a scalar subquery on the principals
    table, evaluated once per query.
    """
    admin = _session_is_admin(principals_table)
    return (
        "SELECT order_id, customer_id, customer_name, "
        f"CASE WHEN {admin} THEN customer_email ELSE regexp_replace(customer_email, '^[^@]+', '***') END "
        "AS customer_email, "
        f"CASE WHEN {admin} THEN customer_phone ELSE concat(repeat('*', greatest(char_length(customer_phone) - 2, 0)), "
        "right(customer_phone, 2)) END AS customer_phone, "
        "store_id, product_id, product_name, category, quantity, unit_price, discount, total_amount, "
        "payment_method, order_status, event_timestamp, kafka_timestamp, ingested_at "
        f"FROM {silver_table} WHERE {admin} OR store_id = current_user()"
    )


def create_secure_view(spark: SparkSession, view: str, silver_table: str, principals_table: str) -> str:
    """A catalog view over silver that applies the row filter and masks for whoever queries it."""
    spark.sql(f"CREATE OR REPLACE VIEW {view} COMMENT 'Silver orders under the store row filter and contact masks' "
              f"TBLPROPERTIES ('quality' = 'silver') AS {secure_view_sql(silver_table, principals_table)}")
    return view
