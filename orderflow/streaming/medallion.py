"""The restartable medallion refresh: topic -> bronze -> silver -> three gold tables.

Each table is written by its own Structured Streaming query with its own
checkpoint, run to completion with ``trigger(availableNow=True)``: bronze,
then silver, then the dropped-rows table and the three gold tables side by
side. Bronze and silver use the file sink (exactly once through its
metadata log); a silver batch that breaks a fail rule raises inside the
write, so nothing of it is committed and it fails again on restart. Gold
aggregates run in update mode with no watermark, so a late event updates its
old hour however late it comes; each micro-batch appends the changed keys as
a new version of a versioned table (see ``versioned``).
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from orderflow.operators.bronze import to_bronze
from orderflow.operators.policies import create_secure_view
from orderflow.operators.quality import SILVER_RULES, Rule, enforce, keep_condition, passes, quality_report
from orderflow.operators.sales import (ROW_COUNTS, SALES_ROWS, by_gold_key, full_measures, hourly_sales, revenue_measures, row_counts,
                                       stack_gold, totals_where)
from orderflow.operators.silver import quarantined, standardise
from orderflow.schemas import BRONZE_SCHEMA, QUARANTINE_SCHEMA, SILVER_SCHEMA
from orderflow.sources.messages import Transport, read_message_batch, read_message_stream
from orderflow.sources.tables import read_file_stream
from orderflow.streaming import versioned
from orderflow.streaming.workspace import Layout, shared_root

# Table name -> (comment, quality layer).
TABLES = {
    "bronze_orders": ("Order messages from the order topic, decoded, one row per delivery", "bronze"),
    "silver_orders": ("Standardised orders that passed the quality expectations", "silver"),
    "gold_sales_by_store": ("Hourly confirmed sales per store", "gold"),
    "gold_sales_by_category": ("Hourly confirmed sales per product category", "gold"),
    "gold_payment_method_summary": ("Hourly confirmed revenue and orders per payment method", "gold"),
    "dropped_orders": ("Bronze rows the order-status rule kept out of silver", "silver"),
}

# Gold table -> (dimension column, full measures?).
GOLD = {
    "gold_sales_by_store": ("store_id", True),
    "gold_sales_by_category": ("category", True),
    "gold_payment_method_summary": ("payment_method", False),
}
# Gold table -> its ``dimension`` value in the stacked form.
GOLD_DIMENSIONS = {
    "gold_sales_by_store": "store",
    "gold_sales_by_category": "category",
    "gold_payment_method_summary": "payment_method",
}
# The unfiltered rows behind the ``silver_orders`` view.
SILVER_DATA = "silver_orders_data"
# A gold table is compacted after this many micro-batches.
COMPACT_EVERY = 50
RULE_COUNTS = "silver_rule_metrics"
RULE_COUNTS_SCHEMA = "batch_id long, rule string, action string, passed long, failed long"


@dataclass
class RefreshReport:
    batches: dict[str, int] = field(default_factory=dict)
    rule_counts: list[tuple[int, str, str, int, int]] = field(default_factory=list)


def _measures(full: bool) -> list[str]:
    return ["total_revenue", "total_orders"] + (["avg_order_value", "total_units_sold"] if full else [])


def _gold_keys(name: str) -> list[str]:
    return ["event_hour", GOLD[name][0]]


def _gold_schema(name: str):
    dim, full = GOLD[name]
    types = {"total_revenue": "double", "total_orders": "bigint", "avg_order_value": "double", "total_units_sold": "bigint"}
    return f"event_hour timestamp, {dim} string, " + ", ".join([*(f"{c} {types[c]}" for c in _measures(full)), *(f"{c} bigint" for c in ROW_COUNTS)])


def ensure_tables(spark: SparkSession, layout: Layout, publish: bool = False, gold: tuple[str, ...] = tuple(GOLD)) -> bool:
    """Create what is missing of the environment's tables, with comment and quality property, and its gold views.

    Catalog names stay with the root folder that took them first: for another root nothing in the catalog
    changes, its tables are read by path, and the result is False. Only ``publish`` points names that this
    root holds already at the layout's generation. ``gold`` names the gold tables to create.
    """
    for name in gold:
        if not _exists(spark, layout.table(name)):
            versioned.create(spark, layout.table(name), spark.createDataFrame([], _gold_schema(name)).schema, _gold_keys(name))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {layout.schema} LOCATION '{layout.catalog}'")
    if not _holds_names(spark, layout):
        return False
    for name, table, schema in (("bronze_orders", "bronze_orders", BRONZE_SCHEMA), (SILVER_DATA, "silver_orders", SILVER_SCHEMA),
                                ("dropped_orders", "dropped_orders", QUARANTINE_SCHEMA)):
        comment, quality = TABLES[table]
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {layout.qualified(name)} ({cols}) USING parquet "
            f"LOCATION '{layout.table(table)}' COMMENT '{comment}' TBLPROPERTIES ('quality' = '{quality}')"
        )
        if publish:
            spark.sql(f"ALTER TABLE {layout.qualified(name)} SET LOCATION '{layout.table(table)}'")
    comment, quality = TABLES["silver_orders"]
    # Readers get silver through a view, so that policies can be bound to its name (see ``bind_policies``).
    spark.sql(f"CREATE VIEW IF NOT EXISTS {layout.qualified('silver_orders')} COMMENT '{comment}' "
              f"TBLPROPERTIES ('quality' = '{quality}') AS SELECT * FROM {layout.qualified(SILVER_DATA)}")
    for name in gold:
        dim, full = GOLD[name]
        comment, quality = TABLES[name]
        spark.sql(
            f"CREATE {'OR REPLACE VIEW' if publish else 'VIEW IF NOT EXISTS'} {layout.qualified(name)} COMMENT '{comment}' "
            f"TBLPROPERTIES ('quality' = '{quality}') AS "
            + versioned.current_rows_sql(layout.table(name), _gold_keys(name), _measures(full)))
    return True


def show_new_files(spark: SparkSession, layout: Layout) -> None:
    """Let this session's next reads of the environment's tables by name see what the streams wrote."""
    if _holds_names(spark, layout):
        for name in ("bronze_orders", SILVER_DATA, "dropped_orders"):
            spark.catalog.refreshTable(layout.qualified(name))


def _holds_names(spark: SparkSession, layout: Layout) -> bool:
    """Whether the catalog schema is free or belongs to the layout's root, by where its bronze table lies."""
    name = layout.qualified("bronze_orders")
    if not spark.catalog.tableExists(name):
        return True
    held = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]
    return _full_path(spark, held) == _full_path(spark, layout.table("bronze_orders"))


def _full_path(spark: SparkSession, path: str) -> str:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hpath).toString()


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


# State that grows with every order lies on the executors' disks, with a bounded part of it in memory.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "500",
}


def start_with_partitions(spark: SparkSession, writer, state_partitions: int | None, state: dict[str, str] | None = None) -> StreamingQuery:
    """Start a stateful stream; a new checkpoint records ``state_partitions`` (None: the session's setting).

    ``state`` has further settings of the state store, such as ``STATE_ON_DISK``.
    """
    settings = dict(state or {})
    if state_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    previous = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        return writer.start()
    finally:
        for k, v in previous.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query; a failed batch surfaces as RuntimeError."""
    try:
        query.awaitTermination()
    except StreamingQueryException as exc:
        raise RuntimeError(f"stream {query.name} failed: {exc}") from exc
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name} failed: {query.exception()}")
    return query


def run_bronze(spark: SparkSession, transport: Transport, layout: Layout,
               max_per_trigger: int | None = None, ingested_at: dt.datetime | None = None) -> StreamingQuery:
    bronze = to_bronze(read_message_stream(spark, transport, max_per_trigger), ingested_at)
    return run_to_end(
        bronze.writeStream.format("parquet")
        .option("path", layout.table("bronze_orders"))
        .option("checkpointLocation", layout.checkpoint("bronze_orders"))
        .queryName(f"{layout.env}_bronze_orders").trigger(availableNow=True).start()
    )


def start_silver(spark: SparkSession, layout: Layout, rules: tuple[Rule, ...] = SILVER_RULES,
                 max_per_trigger: int | None = None) -> StreamingQuery:
    standard = standardise(read_file_stream(spark, BRONZE_SCHEMA, layout.table("bronze_orders"), max_per_trigger))
    return (enforce(standard, rules).writeStream.format("parquet")
            .option("path", layout.table("silver_orders"))
            .option("checkpointLocation", layout.checkpoint("silver_orders"))
            .queryName(f"{layout.env}_silver_orders").trigger(availableNow=True).start())


def run_silver(spark: SparkSession, layout: Layout, rules: tuple[Rule, ...] = SILVER_RULES,
               max_per_trigger: int | None = None) -> StreamingQuery:
    return run_to_end(start_silver(spark, layout, rules, max_per_trigger))


def start_rule_counts(spark: SparkSession, layout: Layout, rules: tuple[Rule, ...], counted: list[tuple],
                      max_per_trigger: int | None = None) -> StreamingQuery:
    """Start counting, per micro-batch of bronze rows, how many pass and fail each rule.

    The counts have a checkpoint of their own, so they outlive a silver batch that fails. They are appended to
    the ``silver_rule_metrics`` table and to ``counted``.
    """
    path = layout.table(RULE_COUNTS)
    if not _exists(spark, path):
        spark.createDataFrame([], RULE_COUNTS_SCHEMA).write.mode("append").parquet(path)

    def append_counts(batch: DataFrame, batch_id: int) -> None:
        rows = [(batch_id, *row) for row in quality_report(batch, rules).collect()]
        spark.createDataFrame(rows, RULE_COUNTS_SCHEMA).coalesce(1).write.mode("append").parquet(path)
        counted.extend(rows)

    standard = standardise(read_file_stream(spark, BRONZE_SCHEMA, layout.table("bronze_orders"), max_per_trigger))
    return (standard.writeStream.foreachBatch(append_counts)
            .option("checkpointLocation", layout.checkpoint(RULE_COUNTS))
            .queryName(f"{layout.env}_{RULE_COUNTS}").trigger(availableNow=True).start())


def read_rule_counts(spark: SparkSession, layout: Layout) -> DataFrame:
    """The stored counts; a batch replayed after a crash has appended the same rows twice."""
    return spark.read.parquet(layout.table(RULE_COUNTS)).distinct()


def start_quarantine(spark: SparkSession, layout: Layout, rules: tuple[Rule, ...] = SILVER_RULES,
                     max_per_trigger: int | None = None) -> StreamingQuery:
    """Start streaming the bronze rows a drop rule removes into the ``dropped_orders`` table."""
    rows = quarantined(read_file_stream(spark, BRONZE_SCHEMA, layout.table("bronze_orders"), max_per_trigger), rules)
    return (rows.writeStream.format("parquet")
            .option("path", layout.table("dropped_orders"))
            .option("checkpointLocation", layout.checkpoint("dropped_orders"))
            .queryName(f"{layout.env}_dropped_orders").trigger(availableNow=True).start())


def run_quarantine(spark: SparkSession, layout: Layout, rules: tuple[Rule, ...] = SILVER_RULES,
                   max_per_trigger: int | None = None) -> StreamingQuery:
    return run_to_end(start_quarantine(spark, layout, rules, max_per_trigger))


def start_gold(spark: SparkSession, layout: Layout, name: str, max_per_trigger: int | None = None,
               state_partitions: int | None = None, changes: bool = False) -> StreamingQuery:
    """Start updating the gold table's versions from new silver rows.

    ``state_partitions`` sets the number of state-store partitions of a new
    checkpoint (later runs keep the number the checkpoint recorded); gold
    has few keys per hour, so it needs far fewer than a raw-data shuffle.
    With ``changes``, each micro-batch also appends its change rows (old
    and new values of every key it touched) to ``<name>_changes``.
    """
    dim, full = GOLD[name]
    measures = [*(full_measures() if full else revenue_measures()), *row_counts()]
    sales = hourly_sales(read_file_stream(spark, SILVER_SCHEMA, layout.table("silver_orders"), max_per_trigger), dim, measures)
    path, keys = layout.table(name), _gold_keys(name)

    def append_version(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % COMPACT_EVERY == 0:
            versioned.compact(spark, path, keys)
        if changes:
            write_changes(spark, batch, path, keys, batch_id, layout.table(f"{name}_changes"))
        versioned.write_version(batch, path, keys, batch_id)

    writer = (sales.writeStream.outputMode("update").foreachBatch(append_version)
              .option("checkpointLocation", layout.checkpoint(name))
              .queryName(f"{layout.env}_{name}").trigger(availableNow=True))
    return start_with_partitions(spark, writer, state_partitions)


def run_gold(spark: SparkSession, layout: Layout, name: str, max_per_trigger: int | None = None,
             state_partitions: int | None = None, changes: bool = False) -> StreamingQuery:
    return run_to_end(start_gold(spark, layout, name, max_per_trigger, state_partitions, changes))


def run_all_to_end(queries: list[StreamingQuery]) -> list[StreamingQuery]:
    """Wait for independent available-now queries that run side by side; raise the first failure."""
    failures = []
    for query in queries:
        try:
            run_to_end(query)
        except RuntimeError as exc:
            failures.append(exc)
    if failures:
        raise failures[0]
    return queries


def refresh(spark: SparkSession, transport: Transport, layout: Layout, rules: tuple[Rule, ...] = SILVER_RULES,
            max_per_trigger: int | None = None, ingested_at: dt.datetime | None = None,
            state_partitions: int | None = None, changes: bool = False) -> RefreshReport:
    """Carry new messages through bronze, silver and gold, in that order; resume from the checkpoints.

    Rule pass and fail counts per micro-batch are returned and appended to the
    ``silver_rule_metrics`` table, also when a rule makes silver fail.
    """
    ensure_tables(spark, layout)
    report = RefreshReport()
    q = run_bronze(spark, transport, layout, max_per_trigger, ingested_at)
    report.batches["bronze_orders"] = len(q.recentProgress)
    q, _ = run_all_to_end([start_silver(spark, layout, rules, max_per_trigger),
                           start_rule_counts(spark, layout, rules, report.rule_counts, max_per_trigger)])
    report.batches["silver_orders"] = len(q.recentProgress)
    # Once silver has committed, the quarantine and the three gold tables are
    # independent of each other and run side by side.
    started = {"dropped_orders": start_quarantine(spark, layout, rules, max_per_trigger)}
    for name in GOLD:
        started[name] = start_gold(spark, layout, name, max_per_trigger, state_partitions, changes)
    run_all_to_end(list(started.values()))
    for name, q in started.items():
        report.batches[name] = len(q.recentProgress)
    show_new_files(spark, layout)
    return report


def write_changes(spark: SparkSession, batch: DataFrame, path: str, keys: list[str], batch_id: int,
                  target: str) -> None:
    """Append the change rows of one micro-batch: key, old and new values as the table shows them, insert or update.

    A key's old values are those with fewer sales behind them, so a replayed
    batch yields the same rows again (identical duplicates, which
    ``read_changes`` removes).
    """
    values = versioned.totals(batch.columns, keys)
    versions = versioned.read_versions(spark, path)
    stored = versions.select(*[F.col(k).alias(f"old_{k}") for k in keys], F.struct(*values).alias("stored"), versioned.VERSION,
                             versioned.EPOCH, versioned.BASE, versioned.REPLACED)
    joined = batch.select(*keys, F.struct(*values).alias("new")).join(stored, [F.col(k).eqNullSafe(F.col(f"old_{k}")) for k in keys], "left")
    earlier = F.when(F.col(f"stored.{SALES_ROWS}") < F.col(f"new.{SALES_ROWS}"), F.struct(f"stored.{SALES_ROWS}", versioned.VERSION))
    rows = joined.groupBy(*keys, "new").agg(
        F.max_by("stored", earlier).alias("old"), *[F.max_by(c, versioned.EPOCH).alias(c) for c in (versioned.BASE, versioned.REPLACED)])
    measures = [c for c in values if c not in ROW_COUNTS]
    old, new = versioned.shown(values, "old"), versioned.shown(values, "new")
    rows.select(
        F.lit(batch_id).cast("bigint").alias("batch_id"), *keys,
        F.when(F.coalesce(F.expr(old[SALES_ROWS]), F.lit(0)) == 0, "insert").otherwise("update").alias("change"),
        *[F.expr(old[c]).alias(f"old_{c}") for c in measures], *[F.expr(new[c]).alias(f"new_{c}") for c in measures],
    ).write.mode("append").parquet(target)


def read_changes(spark: SparkSession, layout: Layout, name: str) -> DataFrame:
    return spark.read.parquet(layout.table(f"{name}_changes")).distinct()


def read_bronze(spark: SparkSession, layout: Layout) -> DataFrame:
    return spark.read.schema(BRONZE_SCHEMA).parquet(layout.table("bronze_orders"))


def read_dropped(spark: SparkSession, layout: Layout) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(layout.table("dropped_orders"))


def read_silver(spark: SparkSession, layout: Layout) -> DataFrame:
    """All silver rows, whatever policies are bound to the table's name."""
    return spark.read.schema(SILVER_SCHEMA).parquet(layout.table("silver_orders"))


def read_gold(spark: SparkSession, layout: Layout, name: str) -> DataFrame:
    """The current rows of one gold table."""
    return versioned.read_current(spark, layout.table(name), _gold_keys(name))


def read_gold_stacked(spark: SparkSession, layout: Layout) -> DataFrame:
    return stack_gold(read_gold(spark, layout, "gold_sales_by_store"),
                      read_gold(spark, layout, "gold_sales_by_category"),
                      read_gold(spark, layout, "gold_payment_method_summary"))


def backfill(spark: SparkSession, transport: Transport, layout: Layout, rules: tuple[Rule, ...] = SILVER_RULES,
             streamed_rules: tuple[Rule, ...] = SILVER_RULES) -> int:
    """Recompute the three gold tables from the whole message history and replace their contents.

    All three tables come from one pass over the messages (grouping sets),
    checkpointed to the shared folder before anything is written; the pass
    checks every message against the rules, so if it fails nothing is
    written and the gold tables are unchanged. The same pass counts what the
    streams make of these messages under ``streamed_rules``, the rules silver
    is refreshed with, so that the streams later add only newer orders.
    Returns the snapshot version.
    """
    ensure_tables(spark, layout)
    shared_root(spark)
    # Listed before the messages, so that every order in them is among the messages too.
    before = {name: versioned.read_versions(spark, layout.table(name)) for name in GOLD}
    standard = standardise(to_bronze(read_message_batch(spark, transport)))
    counted = standard.where(keep_condition(rules) | passes(streamed_rules))
    # One pass over all messages yields all three tables (gold-sized, so cheap to keep).
    stacked = by_gold_key(counted, {versioned.BASE: totals_where(passes(rules)),
                                    versioned.REPLACED: totals_where(passes(streamed_rules))}).checkpoint(eager=True)
    version = max(max(versioned.latest_version(spark, layout.table(n)) for n in GOLD), 0)
    snapshot = uuid.uuid4().hex
    for name, (dim, full) in GOLD.items():
        kept = [*_measures(full), *ROW_COUNTS]
        rows = stacked.where(F.col("dimension") == GOLD_DIMENSIONS[name]).select(
            "event_hour", F.col("dimension_value").alias(dim),
            *[F.struct(*[F.col(f"{part}.{c}") for c in kept]).alias(part) for part in (versioned.BASE, versioned.REPLACED)])
        versioned.write_epoch(rows, before[name], layout.table(name), _gold_keys(name), version, snapshot)
    versioned.publish(spark, {layout.table(name): snapshot for name in GOLD}, version)
    return version


def reprocess_silver(spark: SparkSession, layout: Layout, rules: tuple[Rule, ...],
                     state_partitions: int | None = None) -> tuple[Layout, RefreshReport]:
    """Rebuild silver from every bronze row under new rules, with gold rebuilt from fresh checkpoints.

    Typical use is turning ``valid_product_id`` from fail into drop to get
    past a poison message. The rebuild goes to the next generation of the
    environment, then the catalog names are pointed at it and the generation
    is published; the old generation's files are left in place. Returns the
    new layout (use it for later refreshes) and the rule counts.
    """
    new = layout.next_generation()
    report = RefreshReport()
    run_all_to_end([start_silver(spark, new, rules), start_rule_counts(spark, new, rules, report.rule_counts)])
    started = [start_quarantine(spark, new, rules)]
    for name in GOLD:
        path = new.table(name)
        if not _exists(spark, path):
            versioned.create(spark, path, spark.createDataFrame([], _gold_schema(name)).schema, _gold_keys(name))
        started.append(start_gold(spark, new, name, state_partitions=state_partitions))
    run_all_to_end(started)
    ensure_tables(spark, new, publish=True)
    spark.createDataFrame([(new.generation,)], "generation int").write.mode("append").json(new.generations)
    return new, report


def bind_policies(spark: SparkSession, layout: Layout, principals_location: str) -> str:
    """Bind the store row filter and the contact masks to the environment's ``silver_orders``.

    From then on plain SQL on that name shows the session user (``current_user()``) what the registered
    principals allow. Gold and other jobs keep reading the unfiltered data behind it.
    """
    if not ensure_tables(spark, layout, gold=()):
        raise ValueError(f"{layout.schema} names the tables of another root; give the layout a database of its own")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {layout.qualified('principals')} USING parquet "
              f"LOCATION '{principals_location}'")
    return create_secure_view(spark, layout.qualified("silver_orders"),
                              layout.qualified(SILVER_DATA), layout.qualified("principals"))


def compact_gold(spark: SparkSession, layout: Layout, name: str) -> int:
    return versioned.compact(spark, layout.table(name), _gold_keys(name))
