"""Writing tables so that reruns are idempotent.

Snapshot and fact tables are Parquet folders partitioned by their date (or
hour) column. Writes use dynamic partition overwrite: a run replaces exactly
the partitions present in its output and leaves every other partition
untouched, so publishing a day twice gives the same table. Parquet folders
are not atomic for concurrent readers; a reader may see a partition being
replaced.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.session import checkpoint_root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint root, unique to this call."""
    return os.path.join(checkpoint_root(spark), "tables", f"{name}-{uuid.uuid4().hex[:12]}")


def overwrite_partitions(df: DataFrame, path: str, partition_cols) -> None:
    """Replace the partitions present in ``df``; other partitions stay.

    Rows are first gathered by the partition columns. Adaptive execution splits
    large partitions and joins small ones, so the number of files follows the
    volume (``spark.sql.adaptive.advisoryPartitionSizeInBytes`` each).
    """
    (df.hint("rebalance", *[F.col(c) for c in partition_cols]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols).parquet(path))


def append_rows(df: DataFrame, path: str, partition_cols=()) -> None:
    w = df.write.mode("append")
    if partition_cols:
        w = w.partitionBy(*partition_cols)
    w.parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: str, columns) -> DataFrame:
    """Read a partitioned folder back with a declared schema, columns in order."""
    return spark.read.schema(schema).parquet(path).select(*columns)


def publish_snapshot(df: DataFrame, path: str, snapshot: dt.date | dt.datetime, col: str = "snapshot", within=()) -> int:
    """Publish one run's rows into the target folder, replacing a previous run of that day or time.

    The run's partition is written as a whole, so a rerun without rows leaves it
    empty. It may be divided further by the columns ``within``. Returns the
    number of rows published, for the run log.
    """
    folder = f"{path}/{col}={str(snapshot).replace(':', '%3A')}"
    df.drop(col).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*within).parquet(folder)
    return df.sparkSession.read.schema(df.drop(col).schema).parquet(folder).count()


def scratch_database(spark: SparkSession, name: str = "scratch") -> str:
    """A fresh catalog database located below the shared checkpoint root.

    Managed tables created in it keep their files there, and Spark removes a
    partition's files when the partition is dropped.
    """
    db = f"tallyrank_{name}_{uuid.uuid4().hex[:10]}"
    location = os.path.join(checkpoint_root(spark), "tables", db)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'")
    return db


def publish_to_table(df: DataFrame, table: str, partition_cols) -> int:
    """Publish rows into a partitioned catalog table, replacing only the
    partitions the rows belong to; the table is created on first use.

    Returns the number of rows published.
    """
    spark = df.sparkSession
    rows = df.persist()
    try:
        n = rows.count()
        if not spark.catalog.tableExists(table):
            rows.write.partitionBy(*partition_cols).saveAsTable(table)
        else:
            ordered = rows.select(*spark.table(table).columns)
            prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
            try:
                ordered.write.insertInto(table, overwrite=True)
            finally:
                spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)
    finally:
        rows.unpersist()
    return n


def publish_day(df: DataFrame, table: str, day: dt.date, col: str = "snapshot") -> int:
    """Publish one day's rows into a catalog table, replacing what it held of that day.

    The rows are written to a new folder first. Then the day's partition is
    pointed there, a single step in the catalog, so readers see the old day or
    the new one, never a part. A rerun without rows leaves the day empty. Files
    of the run before stay where they are, for readers that have begun with
    them. The table is created on first use. Returns the number of rows.
    """
    spark = df.sparkSession
    rows = df.withColumn(col, F.lit(day).cast("date"))
    if not spark.catalog.tableExists(table):
        rows.limit(0).write.partitionBy(col).saveAsTable(table)
    home = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").filter("col_name = 'Location'").first()["data_type"]
    folder = f"{home}/{col}={day}/run-{uuid.uuid4().hex[:12]}"
    rows.select(*[c for c in spark.table(table).columns if c != col]).write.parquet(folder)
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({col} = DATE'{day}') LOCATION '{folder}'")
    spark.sql(f"ALTER TABLE {table} PARTITION ({col} = DATE'{day}') SET LOCATION '{folder}'")
    return spark.table(table).filter(F.col(col) == F.lit(day)).count()


def drop_old_partitions(spark: SparkSession, table: str, as_of: dt.date, days: int,
                        col: str = "snapshot") -> list[str]:
    """Drop the date partitions ``col <= as_of - days`` of a catalog table.

    A negative ``days`` drops nothing. The partition list is metadata, one
    entry per date.
    """
    if days < 0:
        return []
    cutoff = as_of - dt.timedelta(days=days)
    dropped = []
    for (spec,) in spark.sql(f"SHOW PARTITIONS {table}").collect():
        value = dict(kv.split("=", 1) for kv in spec.split("/"))[col]
        if dt.date.fromisoformat(value) <= cutoff:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({col} = DATE'{value}')")
            dropped.append(value)
    return dropped


def write_report(df: DataFrame, path: str) -> None:
    """A small metric or tuning table as one CSV file with a header."""
    df.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def log_run(spark: SparkSession, path: str, job: str, environment: str, snapshot_ts: dt.datetime,
            started_at: dt.datetime, rows: int | None, error: str | None = None) -> None:
    """Append one run-log row: ``Completed:<rows>`` or ``Failed: <reason>``."""
    status = f"Failed: {error}" if error else f"Completed:{rows}"
    row = [(uuid.uuid4().int & ((1 << 62) - 1), job, environment, snapshot_ts, started_at,
            dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), status)]
    schema = ("run_id bigint, job string, environment string, snapshot_ts timestamp_ntz, "
              "started_at timestamp_ntz, ended_at timestamp_ntz, status string")
    append_rows(spark.createDataFrame(row, schema), path)
