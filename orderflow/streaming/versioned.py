"""A keyed table of running sales kept as versions on Parquet (one current row per key).

Layout: ``<path>/batch_id=<n>/`` holds the rows of version ``n``: the changed keys of a micro-batch, or a full
snapshot, which carries a ``snapshot_id``. A stream's totals only grow, so its latest row of a key is the one with
the most sales behind it, whatever order versions were written in. Keys may be NULL, so versions are resolved by
grouping, never by an equi-join.

A backfill replaces what is there. It starts a new epoch: every key gets its recomputed totals (``base``) and the
stream's totals over the same messages (``replaced``). From then on a key shows its base plus what the stream has
counted beyond ``replaced``. So a total can go down, a stream still behind the backfill changes nothing, and later
sales are added.

Writes only ever append. Snapshots count once they are listed in the log that the tables of an environment share;
one entry there publishes the snapshots of several tables at once. Readers skip every version below the latest
listed snapshot (partition pruning), so older files stop being read without being removed.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.operators.sales import COUNTED_ROWS, PRICED_ROWS, ROW_COUNTS, SALES_ROWS

VERSION = "batch_id"
SNAPSHOT = "snapshot_id"
EPOCH, BASE, REPLACED = "epoch", "base", "replaced"
LOG_SCHEMA = f"name string, {VERSION} long, {SNAPSHOT} string"
# What each average or sum needs to be more than NULL.
SUMMED_ROWS = {"total_revenue": PRICED_ROWS, "total_units_sold": COUNTED_ROWS}


def snapshot_log(path: str) -> str:
    return os.path.join(os.path.dirname(path), "_snapshots")


def create(spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> None:
    """Create an empty versioned table (an empty first snapshot, listed before it is written)."""
    first = uuid.uuid4().hex
    publish(spark, {path: first}, -1)
    _with_epoch(spark.createDataFrame([], schema), keys).withColumn(SNAPSHOT, F.lit(first)).write.mode("append").parquet(f"{path}/{VERSION}=-1")


def totals(columns: list[str], keys: list[str]) -> list[str]:
    """The columns that hold a key's totals."""
    return [c for c in columns if c not in (*keys, VERSION, SNAPSHOT, EPOCH, BASE, REPLACED)]


def _with_epoch(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of a stream say nothing about an epoch."""
    if EPOCH in df.columns:
        return df
    kind = T.StructType([df.schema[c] for c in totals(df.columns, keys)])
    return df.withColumns({EPOCH: F.lit(None).cast("long"), BASE: F.lit(None).cast(kind), REPLACED: F.lit(None).cast(kind)})


def write_version(df: DataFrame, path: str, keys: list[str], version: int, snapshot: str | None = None) -> None:
    """Append rows as version ``version``, or as the latest snapshot's if that is higher."""
    version = max(version, published(df.sparkSession, path)[0])
    (_with_epoch(df, keys).withColumn(SNAPSHOT, F.lit(snapshot).cast("string"))
     .write.mode("append").parquet(f"{path}/{VERSION}={version}"))


def publish(spark: SparkSession, snapshots: dict[str, str], version: int) -> None:
    """List the written snapshots, by table path, in one file: all of them count from now on, or none."""
    rows = [(os.path.basename(path), version, snapshot) for path, snapshot in snapshots.items()]
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").json(snapshot_log(next(iter(snapshots))))


def published(spark: SparkSession, path: str) -> tuple[int, list[str]]:
    """The version of the table's latest snapshot, and the snapshots listed at that version."""
    log = spark.read.schema(LOG_SCHEMA).json(snapshot_log(path)).where(F.col("name") == os.path.basename(path))
    row = log.groupBy(VERSION).agg(F.collect_set(SNAPSHOT)).orderBy(F.desc(VERSION)).first()
    return int(row[0]), row[1]


def latest_version(spark: SparkSession, path: str) -> int:
    return int(spark.read.parquet(path).agg(F.coalesce(F.max(VERSION), F.lit(-1))).first()[0])


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """All rows of the versions still in use (from the latest snapshot on)."""
    floor, snapshots = published(spark, path)
    counts = F.col(SNAPSHOT).isNull() | F.col(SNAPSHOT).isin(snapshots)
    return spark.read.parquet(path).where((F.col(VERSION) >= floor) & counts)


def latest(values: list[str]) -> dict[str, str]:
    """Aggregates, in SQL: the stream's latest totals of a key as ``v``, and its latest epoch."""
    return {"v": f"max_by(struct({', '.join(values)}), CASE WHEN {SALES_ROWS} IS NOT NULL THEN struct({SALES_ROWS}, {VERSION}) END)",
            BASE: f"max_by({BASE}, {EPOCH})", REPLACED: f"max_by({REPLACED}, {EPOCH})", EPOCH: f"max({EPOCH})"}


def shown(values: list[str], stream: str = "v") -> dict[str, str]:
    """SQL of a key's current totals from the stream's (a struct by name), ``base`` and ``replaced``."""
    def both(c: str) -> str:
        return f"(coalesce({BASE}.{c}, 0) + coalesce({stream}.{c}, 0) - coalesce({REPLACED}.{c}, 0))"

    out = {}
    for c in values:
        if c == "avg_order_value":
            added = f"CASE WHEN {both(PRICED_ROWS)} > 0 THEN {both('total_revenue')} / {both(PRICED_ROWS)} END"
        elif c in SUMMED_ROWS:
            added = f"CASE WHEN {both(SUMMED_ROWS[c])} > 0 THEN {both(c)} END"
        else:
            added = both(c)
        out[c] = (f"CASE WHEN {BASE} IS NULL THEN {stream}.{c} "
                  f"WHEN coalesce({stream}.{SALES_ROWS}, 0) <= {REPLACED}.{SALES_ROWS} THEN {BASE}.{c} ELSE {added} END")
    return out


def resolve(versions: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the stream's latest totals as ``v``, and the latest epoch's ``base`` and ``replaced``."""
    values = totals(versions.columns, keys)
    return versions.groupBy(*keys).agg(*[F.expr(sql).alias(name) for name, sql in latest(values).items()])


def read_current(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    versions = read_versions(spark, path)
    current = shown(totals(versions.columns, keys))
    rows = resolve(versions, keys).select(*keys, *[F.expr(sql).alias(c) for c, sql in current.items()])
    return rows.where(F.col(SALES_ROWS) > 0).drop(*ROW_COUNTS)


def current_rows_sql(path: str, keys: list[str], values: list[str]) -> str:
    """SELECT that resolves the table as ``read_current`` does, whenever it is run."""
    log = f"json.`{snapshot_log(path)}` WHERE name = '{os.path.basename(path)}'"
    current, by_key = shown([*values, SALES_ROWS]), ", ".join(keys)
    resolved = ", ".join(f"{sql} AS {name}" for name, sql in latest([*values, *ROW_COUNTS]).items())
    return (f"SELECT {by_key}, " + ", ".join(f"{current[c]} AS {c}" for c in values)
            + f" FROM (SELECT {by_key}, {resolved} FROM parquet.`{path}` WHERE {VERSION} >= (SELECT max({VERSION}) FROM {log}) "
            f"AND ({SNAPSHOT} IS NULL OR {SNAPSHOT} IN (SELECT {SNAPSHOT} FROM {log})) GROUP BY {by_key}) WHERE {current[SALES_ROWS]} > 0")


def compact(spark: SparkSession, path: str, keys: list[str]) -> int:
    """Fold all versions into one snapshot at the latest version; returns that version.

    Readers see the same rows before and after. A stream that keeps writing
    continues with higher batch ids, and its checkpoint is untouched.
    """
    version, snapshot = latest_version(spark, path), uuid.uuid4().hex
    folded = resolve(read_versions(spark, path), keys).select(*keys, "v.*", EPOCH, BASE, REPLACED)
    write_version(folded, path, keys, version, snapshot)
    publish(spark, {path: snapshot}, version)
    return version


def write_epoch(recomputed: DataFrame, before: DataFrame, path: str, keys: list[str], version: int, snapshot: str) -> None:
    """Write the snapshot of a new epoch; it counts once it is published.

    ``recomputed`` has the ``base`` and ``replaced`` totals of every key. ``before`` holds the table's versions from
    before the messages were read: where the stream had already counted more than ``replaced`` says, or had a key
    that the messages no longer give, all it had is replaced.
    """
    values = totals(before.columns, keys)
    epoch = before.agg(F.coalesce(F.max(EPOCH), F.lit(0)) + 1).first()[0]
    kind = before.schema[BASE].dataType
    rows = resolve(before.unionByName(recomputed.withColumn(EPOCH, F.lit(epoch).cast("long")), allowMissingColumns=True), keys)
    found = F.coalesce(F.col(EPOCH) == epoch, F.lit(False))
    nothing = F.struct(*[F.lit(0 if c in ROW_COUNTS else None).cast(kind[c].dataType).alias(c) for c in values])
    behind = F.coalesce(F.col(f"v.{SALES_ROWS}"), F.lit(0)) <= F.col(f"{REPLACED}.{SALES_ROWS}")
    write_version(rows.select(*keys, "v.*", F.lit(epoch).cast("long").alias(EPOCH), F.when(found, F.col(BASE)).otherwise(nothing).alias(BASE),
                              F.when(found & behind, F.col(REPLACED)).otherwise(F.col("v")).alias(REPLACED)), path, keys, version, snapshot)
