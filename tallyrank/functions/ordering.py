"""Ordering rules shared by every ranked list.

Scores are compared after rounding to six places so that floating noise from
different summation orders never changes a rank; ties then go to the lower id.
"""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

SCORE_PLACES = 6


def score_desc(col: str = "score") -> Column:
    return F.round(F.col(col), SCORE_PLACES).desc()


def ranked(partition_cols, order_cols) -> Column:
    """1-based ``row_number`` within each partition."""
    return F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_cols))


def keep_top(df, partition_cols, order_cols, k: int, rank_col: str = "rank"):
    """First ``k`` rows per group, ranked 1..k.

    Spark pushes the ``rank <= k`` limit into the window (group limit), so each
    task keeps only k rows per group before sorting the rest away.
    """
    return (df.withColumn(rank_col, ranked(partition_cols, order_cols))
              .filter(F.col(rank_col) <= k))
