import pytest

from orderflow.__main__ import main
from orderflow.jobs import all_jobs


def test_jobs_are_listed_by_name():
    jobs = all_jobs()
    assert "gold_sales_by_store" in jobs and "stream_medallion" in jobs


def test_run_writes_a_job_result(spark, small_dir, tmp_path):
    out = tmp_path / "summary"
    assert main(["run", "partition_offset_summary", small_dir, "--out", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() == 8


def test_refresh_command_streams_a_message_folder(spark, small_dir, tmp_path, capsys):
    from orderflow.sources.messages import Transport, write_messages
    from orderflow.sources.tables import read_messages
    from orderflow.streaming.medallion import read_gold
    from orderflow.streaming.workspace import Layout, new_run_root
    root = new_run_root(spark, "cli")
    folder = str(tmp_path / "topic")
    write_messages(read_messages(spark, small_dir).select("value"), Transport(topic="order-events", folder=folder))
    assert main(["refresh", "--folder", folder, "--root", root, "--env", "prod"]) == 0
    assert "valid_product_id (fail) passed 950 failed 0" in capsys.readouterr().out
    assert read_gold(spark, Layout(root, "prod"), "gold_sales_by_store").count() > 0


def test_broker_login_reads_the_password_from_the_environment(monkeypatch):
    from orderflow.__main__ import PASSWORD_VARIABLE, broker_options
    assert "kafka.sasl.jaas.config" not in broker_options("b:9092", "t", None)
    monkeypatch.delenv(PASSWORD_VARIABLE, raising=False)
    with pytest.raises(ValueError):
        broker_options("b:9092", "t", "reader")
    # A made-up password.
    monkeypatch.setenv(PASSWORD_VARIABLE, "pw-for-test")
    options = broker_options("b:9092", "t", "reader")
    assert options["kafka.security.protocol"] == "SASL_SSL" and 'password="pw-for-test"' in options["kafka.sasl.jaas.config"]
