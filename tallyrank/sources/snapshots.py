"""Choosing snapshots: the newest rows of a table, or of a completed run.

The newest value is a scalar subquery over the snapshot column alone, so the
aggregate reads one column and, on a table partitioned by that column, is
answered from partition metadata while the main scan is pruned to one
partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_rows(df: DataFrame, col: str = "snapshot") -> DataFrame:
    """Rows whose ``col`` equals its maximum."""
    newest = df.select(F.max(col)).scalar()
    return df.filter(F.col(col) == newest)


def completed_run_dates(run_log: DataFrame, job: str, environment: str = "production") -> DataFrame:
    """Dates on which ``job`` logged a completed run in ``environment``."""
    return (run_log.filter((F.col("job") == job) & (F.col("environment") == environment)
                           & F.col("status").startswith("Completed"))
                   .select(F.to_date("snapshot_ts").alias("_run_date")).distinct())


def latest_completed_snapshot(table: DataFrame, run_log: DataFrame, job: str = "similarity",
                              environment: str = "production", col: str = "snapshot_ts") -> DataFrame:
    """Rows of the newest snapshot whose day has a completed run of ``job``.

    Newer snapshots written by running, failed or unlogged runs are ignored.
    """
    days = completed_run_dates(run_log, job, environment)
    qualified = table.select(col).join(days, F.to_date(F.col(col)) == F.col("_run_date"), "left_semi")
    newest = qualified.select(F.max(col)).scalar()
    return table.filter(F.col(col) == newest)
