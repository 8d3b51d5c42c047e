"""Data audits. Each returns its findings as a DataFrame; callers decide
whether a finding stops a job."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.functions.keys import is_decoded_key
from tallyrank.functions.timecols import in_window

FINISHED_STATUSES = ("success", "empty")


def pending_loads(status: DataFrame, start, end) -> DataFrame:
    """Provider-hours of [start, end) whose latest load attempt did not finish well.

    The latest attempt is the one with the largest (updated_at, load_id); a
    status is fine when, trimmed and lower-cased, it is 'success' or 'empty'.
    A null status is pending.
    """
    latest = (status.filter(in_window("load_hour", start, end, "left"))
                    .groupBy("provider_id", "load_hour")
                    .agg(F.max(F.struct("updated_at", "load_id", "status")).alias("_l"))
                    .select("provider_id", "load_hour", F.col("_l.status").alias("status"),
                            F.col("_l.load_id").alias("load_id")))
    ok = F.lower(F.trim(F.col("status"))).isin(*FINISHED_STATUSES)
    return latest.filter(~F.coalesce(ok, F.lit(False)))


def duplicate_keys(df: DataFrame, keys, value_col: str) -> DataFrame:
    """Keys occurring more than once (nulls equal), with row count and value sum."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"), F.sum(value_col).alias("total_count"))
              .filter(F.col("n_rows") > 1))


def orphan_keys(fact: DataFrame, dim: DataFrame, on) -> DataFrame:
    """Distinct non-null fact keys missing from the dimension, with their row counts."""
    on = list(on)
    rows = fact.select(*on).dropna(subset=on)
    missing = rows.join(dim.select(*on).distinct(), on, "left_anti")
    return missing.groupBy(*on).agg(F.count(F.lit(1)).alias("n_rows"))


def check_row(name: str, n_bad) -> DataFrame:
    """One finding row; ``n_bad`` is a scalar Column."""
    return None, name, n_bad


def findings(spark, checks: list[tuple[str, object]]) -> DataFrame:
    """Rows (check, n_bad, passed) from named scalar subquery Columns."""
    base = spark.range(1)
    rows = [base.select(F.lit(name).alias("check"), F.coalesce(col, F.lit(0)).cast("bigint").alias("n_bad"))
            for name, col in checks]
    out = reduce(DataFrame.unionByName, rows)
    return out.withColumn("passed", F.col("n_bad") == 0)


def list_slot_audit(lists_: DataFrame, n_slots: int = 10) -> DataFrame:
    """Per environment, snapshot and slot: null, 'NA' and undecoded values,
    and rows with the placeholder provider 0."""
    from tallyrank.operators.lists import to_long
    longf = to_long(lists_, ["environment", "snapshot", "provider_id"], "top_", n_slots)
    v = F.col("item")
    return longf.groupBy("environment", "snapshot", "slot").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(v.isNull()).alias("n_null"),
        F.count_if(v == "NA").alias("n_na"),
        F.count_if(v.isNotNull() & (v != "NA") & ~is_decoded_key(v)).alias("n_undecoded"),
        F.count_if(F.col("provider_id") == 0).alias("n_placeholder"))


def agreement(a: DataFrame, b: DataFrame, keys, cols) -> DataFrame:
    """Keyed agreement of two tables: per column the share of keys whose
    values are equal (nulls equal); a key on one side only is unequal."""
    keys = list(keys)
    la = a.select(*keys, *[F.col(c).alias(f"a_{c}") for c in cols], F.lit(True).alias("_in_a"))
    lb = b.select(*keys, *[F.col(c).alias(f"b_{c}") for c in cols], F.lit(True).alias("_in_b"))
    both = la.join(lb, keys, "full_outer")
    matched = F.col("_in_a").isNotNull() & F.col("_in_b").isNotNull()
    shares = [F.avg(F.when(matched & F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}")), 1.0).otherwise(0.0)).alias(c)
              for c in cols]
    return both.agg(*shares)
