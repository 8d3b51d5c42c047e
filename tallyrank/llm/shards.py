"""Shards of nearly equal size, by sampled splitters.

Documents are ordered by a hash of their text. A sample weighted by size gives
quantile boundaries, and many more ranges than shards lie between them. Ranges
that one text overfills are subdivided. Each shard is then a run of ranges, so
equal texts share a shard unless they alone would fill more than one.
"""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from .documents import read_table

ADDED = ("size", "text_crc32", "law", "shard", "slot", "grown_shard")


def literal(values: list, kind: str) -> Column:
    """A constant array, which the optimiser folds."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


def range_of(key: Column, bounds: list[float]) -> Column:
    """How many of the ascending bounds are at or below the key, by binary search."""
    bits = len(bounds).bit_length()
    padded = literal([*bounds, *["1e300"] * (2**bits - len(bounds))], "double")
    steps = F.array(*[F.lit(2**b) for b in reversed(range(bits))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(padded, at + step - 1) <= key, at + step).otherwise(at))


def placed(sizes: list[int], groups: list[int], shards: int) -> list[int]:
    """A shard for each cell, given the cells' sizes and the ascending range of each.

    Ranges stay whole unless one outweighs a shard. Heavy ones go first, each to
    the lightest shard; the others fill the shards in order.
    """
    share = sum(sizes) / shards
    weight = Counter()
    for size, group in zip(sizes, groups, strict=True):
        weight[group] += size
    units = [(g, 0) if weight[g] <= share else (g, i) for i, g in enumerate(groups)]
    weight = Counter()
    for size, unit in zip(sizes, units, strict=True):
        weight[unit] += size
    load, shard = [0] * shards, {}
    for unit in sorted((u for u in weight if weight[u] > share / 32), key=lambda u: (-weight[u], u)):
        shard[unit] = min(range(shards), key=load.__getitem__)
        load[shard[unit]] += weight[unit]
    at = 0
    for unit in sorted(u for u in weight if u not in shard):
        while at < shards - 1 and load[at] + weight[unit] / 2 > share:
            at += 1
        shard[unit] = at
        load[at] += weight[unit]
    return [shard[u] for u in units]


def sharded(docs: DataFrame, shards: int = 8, ranges_per_shard: int = 128, rows_per_range: int = 1_000_000, samples_per_range: int = 64) -> DataFrame:
    """Every row with its ``shard`` and its ``slot`` there, counted from 0 without gaps.

    ``size`` is the UTF-8 length of the text plus 1 and ``text_crc32`` its CRC-32;
    a null text counts as empty. ``law`` is ``bytes``: the shards' summed sizes are
    nearly equal. Columns of the input with these names are replaced. The driver
    sees a few figures for each range, never rows.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.drop(*ADDED).withColumns({"size": F.octet_length(text).cast("long") + 1, "text_crc32": F.crc32(text), "_key": F.shiftrightunsigned(F.xxhash64(text), 12)})
    slim = materialize(docs.select("doc_id", "size", "_key"))
    total, rows = slim.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    ranges = max(shards * ranges_per_shard, rows // rows_per_range)
    rate = ranges * samples_per_range / max(total, 1)
    copies = F.floor(F.col("size") * rate + F.pmod(F.xxhash64("doc_id", "_key"), F.lit(2**20)) / 2**20)
    sample = slim.select("_key", copies.alias("copies")).where("copies > 0")
    quantiles = sample.agg(F.percentile("_key", literal([i / ranges for i in range(1, ranges)], "double"), F.col("copies"))).first()[0] or []
    repeats = Counter(quantiles)
    bounds = sorted(repeats)
    # a bound that is drawn several times is a text that overfills its range
    pieces = [1, *(repeats[b] for b in bounds)]
    first = [0, *accumulate(pieces[:-1])]
    within = range_of(F.col("_key"), bounds)
    cell = (F.get(literal(first, "int"), F.col("_range")) + F.pmod(F.xxhash64("doc_id"), F.get(literal(pieces, "int"), F.col("_range")))).cast("int")
    counted = {r["_cell"]: r for r in slim.select("doc_id", "size", within.alias("_range")).select("size", "_range", cell.alias("_cell"))
               .groupBy("_range", "_cell").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    cells = sorted(counted)
    shard, slot = [0] * sum(pieces), [0] * sum(pieces)
    filled = [0] * shards
    for c, s in zip(cells, placed([counted[c]["size"] for c in cells], [counted[c]["_range"] for c in cells], shards), strict=True):
        shard[c], slot[c] = s, filled[s]
        filled[s] += counted[c]["n"]
    docs = docs.withColumn("_range", within).withColumn("_cell", cell)
    order = Window.partitionBy("_cell").orderBy("_key", "doc_id")
    return docs.withColumns({
        "law": F.lit("bytes"), "shard": F.get(literal(shard, "int"), F.col("_cell")),
        "slot": F.get(literal(slot, "long"), F.col("_cell")) + F.row_number().over(order) - 1,
        "grown_shard": F.lit(None).cast("int")}).drop("_key", "_range", "_cell")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    return sharded(read_table(spark, folder, "documents")).select("doc_id", *ADDED)
