import pytest
from pyspark.sql import functions as F

from orderflow.functions.contact import email_is_malformed, phone_is_malformed
from orderflow.functions.masks import mask_email, mask_phone
from orderflow.operators.policies import Principal, governed, governed_view, register_policy_functions


@pytest.mark.parametrize("value, expected", [
    ("a.b@example.com", "***@example.com"), ("no-at-sign", "***"), ("@x.org", "@x.org"),
    ("a@b@c", "***@b@c"), ("", ""), (None, None), (" A@B.COM", "***@B.COM"),
])
def test_mask_email(spark, value, expected):
    assert spark.createDataFrame([(value,)], "v string").select(mask_email(F.col("v"))).first()[0] == expected


@pytest.mark.parametrize("value, expected", [
    ("+910000000012", "***********12"), ("12", "12"), ("7", "7"), ("", ""), (None, None), ("देवनागरी", "******री"),
])
def test_mask_phone(spark, value, expected):
    assert spark.createDataFrame([(value,)], "v string").select(mask_phone(F.col("v"))).first()[0] == expected


def test_sql_functions_match(spark):
    register_policy_functions(spark)
    assert spark.sql("SELECT mask_email('a@b.c'), mask_phone('12345')").first() == ("***@b.c", "***45")


@pytest.mark.parametrize("value, bad", [
    ("a@b.co", False), ("a@@b.co", True), ("ab.co", True), ("a @b.co", True), ("@b.co", True),
    ("a@bco", True), ("", True), (None, True),
])
def test_email_format(spark, value, bad):
    assert spark.createDataFrame([(value,)], "v string").select(email_is_malformed(F.col("v"))).first()[0] == bad


@pytest.mark.parametrize("value, bad", [
    ("+91 98765-43210", False), ("(022) 2345 6789", False), ("7", True), ("", True), (None, True),
    ("98765x43210", True),
])
def test_phone_format(spark, value, bad):
    assert spark.createDataFrame([(value,)], "v string").select(phone_is_malformed(F.col("v"))).first()[0] == bad


def test_governed_principals(spark):
    # Made-up silver rows and readers.
    rows = spark.createDataFrame(
        [("S1", "a.b@example.com", "+910000000012"), ("S2", "c@d.org", "12345678"), (None, "e@f.net", "99")],
        "store_id string, customer_email string, customer_phone string")
    admin = governed(rows, Principal("ops", ("admins",))).collect()
    assert len(admin) == 3 and admin[0].customer_email == "a.b@example.com"
    s1 = governed(rows, Principal("S1", ("analysts",))).collect()
    assert [(r.store_id, r.customer_email, r.customer_phone) for r in s1] == [("S1", "***@example.com", "***********12")]
    assert governed(rows, Principal("someone@example.com", ("data_engineers",))).count() == 0
    assert governed(rows, Principal("x", ("Admins", " admins"))).count() == 0
    governed_view(spark, rows, Principal("S2", ()), "silver_for_s2")
    assert spark.sql("SELECT customer_phone FROM silver_for_s2").first()[0] == "******78"


def test_secure_view_follows_the_session_user(spark, tmp_path):
    from orderflow.operators.policies import create_secure_view
    from orderflow.schemas import SILVER_SCHEMA
    me = spark.sql("SELECT current_user()").first()[0]
    # Made-up silver rows and principals; the session user manages store S1 first, then is an admin.
    silver_rows = [(f"o{i}", "C1", "n", f"u{i}@example.com", "+910000000012", store, "P1", "p", "c", 1, 1.0, 0.0, 1.0,
                    "UPI", "CONFIRMED", None, None, None) for i, store in enumerate([me, me, "S2", None])]
    spark.createDataFrame(silver_rows, SILVER_SCHEMA).write.parquet(str(tmp_path / "silver"))
    spark.sql("CREATE DATABASE IF NOT EXISTS policy_test")
    spark.sql(f"CREATE TABLE policy_test.silver USING parquet LOCATION '{tmp_path / 'silver'}'")
    for version, groups in (("manager", ["store_managers"]), ("admin", ["admins"])):
        path = tmp_path / f"principals_{version}"
        spark.createDataFrame([(me, groups), ("other", ["admins"])], "user_name string, groups array<string>") \
            .write.parquet(str(path))
        spark.sql(f"CREATE TABLE policy_test.principals_{version} USING parquet LOCATION '{path}'")
        create_secure_view(spark, f"policy_test.silver_{version}", "policy_test.silver", f"policy_test.principals_{version}")
    manager = spark.sql("SELECT customer_email, customer_phone FROM policy_test.silver_manager").collect()
    assert [r.customer_email for r in manager] == ["***@example.com", "***@example.com"]
    assert manager[0].customer_phone == "***********12"
    admin = spark.sql("SELECT customer_email FROM policy_test.silver_admin").collect()
    assert len(admin) == 4 and admin[0].customer_email.startswith("u")
