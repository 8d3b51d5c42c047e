"""What the corpus operators share: reading the table, and telling documents apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LAST = 2**62


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def order_key() -> Column:
    """``doc_id``; documents without one come last, in the order of a hash of their text."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST) + F.shiftrightunsigned(F.xxhash64("text"), 2))


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` (null becomes empty), and the key that tells documents apart: ``doc`` and ``part``.

    Rows that repeat a ``doc_id`` with another text differ in ``part``; rows that
    repeat both are one document.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return docs.select("doc_id", order_key().alias("doc"), (F.crc32("text") - 2**31).cast("int").alias("part"), "text")
