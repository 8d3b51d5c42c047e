"""Whole-table rescaling of measure columns.

Statistics are one aggregate over the table, attached to every row as scalar
subqueries (Spark merges them into one pass and evaluates it once), so no
join or single-partition window is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _stat(df: DataFrame, expr: Column) -> Column:
    return df.select(expr).scalar()


def minmax(df: DataFrame, col: str) -> Column:
    """(x - min) / (max - min); a constant column scales to 0."""
    x = F.col(col).cast("double")
    lo = _stat(df, F.min(F.col(col)).cast("double"))
    hi = _stat(df, F.max(F.col(col)).cast("double"))
    return F.coalesce(F.try_divide(x - lo, hi - lo), F.lit(0.0))


def zscore(df: DataFrame, col: str) -> Column:
    """(x - mean) / sample standard deviation; 0 when the deviation is 0 or undefined."""
    x = F.col(col).cast("double")
    mean = _stat(df, F.avg(F.col(col).cast("double")))
    sd = _stat(df, F.stddev_samp(F.col(col).cast("double")))
    return F.coalesce(F.try_divide(x - mean, sd), F.lit(0.0))


def mean_range(df: DataFrame, col: str) -> Column:
    """(x - mean) / (max - min); 0 when max equals min."""
    x = F.col(col).cast("double")
    mean = _stat(df, F.avg(F.col(col).cast("double")))
    lo = _stat(df, F.min(F.col(col)).cast("double"))
    hi = _stat(df, F.max(F.col(col)).cast("double"))
    return F.coalesce(F.try_divide(x - mean, hi - lo), F.lit(0.0))


def blend(df: DataFrame, weights: dict[str, float]) -> Column:
    """Weighted sum of min-max scaled columns, e.g. {"amount": .5, "active_days": .5}."""
    total = None
    for col, w in weights.items():
        term = F.lit(float(w)) * minmax(df, col)
        total = term if total is None else total + term
    return total
