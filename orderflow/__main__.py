"""Command line: run a named job, or refresh the streaming tables.

    python -m orderflow list
    python -m orderflow run gold_sales_by_store /data/orders --out /data/reports/gold_store
    python -m orderflow refresh --folder /data/topic --root /data/lakehouse --env prod

With ``spark-submit``, pass this module's path the same arguments.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession


PASSWORD_VARIABLE = "ORDERFLOW_BROKER_PASSWORD"


def broker_options(bootstrap: str, topic: str, user: str | None) -> dict[str, str]:
    """Kafka options of a refresh; with a login, the password comes from the environment."""
    from orderflow.sources.messages import kafka_options
    if user is None:
        return kafka_options(bootstrap, topic)
    if not os.environ.get(PASSWORD_VARIABLE):
        raise ValueError(f"set {PASSWORD_VARIABLE} to the password of {user}")
    return kafka_options(bootstrap, topic, user, os.environ[PASSWORD_VARIABLE])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named jobs")
    run = sub.add_parser("run", help="run a named job over a data folder")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result as Parquet here (new folder); else show it")
    ref = sub.add_parser("refresh", help="carry new topic messages through bronze, silver and gold")
    ref.add_argument("--folder", help="message folder (Parquet envelope files)")
    ref.add_argument("--bootstrap", help="Kafka bootstrap servers")
    ref.add_argument("--topic", default="order-events")
    ref.add_argument("--user", help=f"broker login (SASL_SSL, SCRAM); its password is read from ${PASSWORD_VARIABLE}")
    ref.add_argument("--root", required=True, help="shared folder holding the environments")
    ref.add_argument("--env", default="dev", choices=("dev", "prod"))
    ref.add_argument("--max-per-trigger", type=int)
    args = parser.parse_args(argv)

    from orderflow.jobs import all_jobs
    if args.command == "list":
        for name in sorted(all_jobs()):
            print(name)
        return 0
    spark = SparkSession.builder.appName(f"orderflow-{args.command}").getOrCreate()
    if args.command == "run":
        jobs = all_jobs()
        if args.job not in jobs:
            parser.error(f"unknown job {args.job!r}; see `python -m orderflow list`")
        result = jobs[args.job](spark, args.data_dir)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        else:
            result.show(50, truncate=False)
        return 0
    from orderflow.sources.messages import Transport
    from orderflow.streaming.medallion import refresh
    from orderflow.streaming.workspace import current_layout
    if bool(args.folder) == bool(args.bootstrap):
        parser.error("give exactly one of --folder or --bootstrap")
    transport = (Transport(topic=args.topic, folder=args.folder) if args.folder
                 else Transport(topic=args.topic, options=broker_options(args.bootstrap, args.topic, args.user)))
    report = refresh(spark, transport, current_layout(spark, args.root, args.env), max_per_trigger=args.max_per_trigger)
    for batch_id, rule, action, passed, failed in report.rule_counts:
        print(f"batch {batch_id}: {rule} ({action}) passed {passed} failed {failed}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
