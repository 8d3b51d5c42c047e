"""Readers for sources other than the Parquet tables: databases and CSV files.

Both read with a declared schema or partitioning so that a large source is
split over many tasks instead of one connection or one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_jdbc(spark: SparkSession, url: str, table: str, column: str | None = None, lower: int | None = None,
              upper: int | None = None, num_partitions: int | None = None,
              properties: dict | None = None) -> DataFrame:
    """A database table (or a parenthesised query with an alias) as a frame.

    With ``column``, ``lower``, ``upper`` and ``num_partitions`` the read is
    split into ranges of that numeric or time column, one query per task;
    without them the whole table comes through one connection, which only
    suits small lookup tables.
    """
    props = dict(properties or {})
    if column is not None:
        if None in (lower, upper, num_partitions):
            raise ValueError("a partitioned read needs lower, upper and num_partitions")
        return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                               numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def read_csv(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """CSV files with a header line, read with ``schema`` by position.

    The header's own names are ignored; columns are named and typed by the
    schema, and a row that does not fit it fails the read.
    """
    return (spark.read.schema(schema).option("header", True).option("mode", "FAILFAST")
                 .option("enforceSchema", True).csv(path))
