"""Stable hashes that give the same answer on every engine and run."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sha256_unit_prefix(text: Column) -> Column:
    """First 8 bytes of SHA-256 of the UTF-8 text, as an unsigned integer (decimal)."""
    return F.conv(F.substring(F.sha2(text, 256), 1, 16), 16, 10).cast("decimal(20,0)")


def stable_bucket(text: Column, n: int) -> Column:
    """Bucket 0..n-1 from the leading 8 bytes of SHA-256, read big-endian."""
    return F.pmod(sha256_unit_prefix(text), F.lit(n)).cast("int")


def stable_fraction(text: Column) -> Column:
    """A number in [0, 1) from the leading 8 bytes of SHA-256."""
    return (sha256_unit_prefix(text) / F.lit(str(2 ** 64)).cast("decimal(20,0)")).cast("double")
