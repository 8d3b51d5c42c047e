"""Mixing sources to target weights, by exact quotas.

Each source is cut into blocks, and its target says how many block copies the
mix takes. A splitting tree deals these quotas to the output parts: each node
draws from the multivariate hypergeometric distribution what goes to its left
half. So every part gets a fair sample of the sources, and the quotas add up
exactly. Each part then takes disjoint blocks in permuted order, and its
documents are shuffled among themselves.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .documents import read_table

WEIGHTS = (5, 2, 1)


def targets(sizes: list[int], weights: list[float], most: float = 3) -> list[float]:
    """Shares of the summed sizes by weight, none above ``most`` times its size; the excess is shared again."""
    left, out = float(sum(sizes)), [0.0] * len(sizes)
    open_ = set(range(len(sizes)))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        over = {i for i in open_ if weights[i] * unit >= most * sizes[i]}
        for i in over or open_:
            out[i] = float(most * sizes[i]) if over else weights[i] * unit
        left -= sum(out[i] for i in over)
        open_ = open_ - over if over else set()
    return out


def split(quotas: np.ndarray, parts: int, rng: np.random.Generator) -> np.ndarray:
    """Quotas by output part (rows) and source (columns), dealt down a tree of halves."""
    if parts == 1:
        return quotas[None]
    half = parts // 2
    left = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * half // parts, method="marginals")
    return np.concatenate([split(left, half, rng), split(quotas - left, parts - half, rng)])


def planned(docs: DataFrame, parts: int = 8, seed: int = 17, blocks: int = 1 << 14) -> DataFrame:
    """Every row with its ``size`` in words, its source's ``source_size`` and ``target``, and the output ``parts`` that take it.

    Sources weigh 5, 2, 1 and so on in the order of their code points, null last.
    A part stands in the list once for each copy. The driver plans with one row
    for each source and each of about ``blocks`` blocks. Rows that repeat a whole
    document share their block. Input columns with these names are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("size", "source_size", "target", "parts", "_block").withColumn("size", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long"))
    sources = sorted(docs.groupBy("source").agg(F.sum("size").alias("size")).collect(), key=lambda r: (r["source"] is None, (r["source"] or "").encode("utf-32-be")))
    if not sources:
        return docs.selectExpr("*", "0L source_size", "0D target", "array(0) parts")
    aim = targets([r["size"] for r in sources], [WEIGHTS[i % len(WEIGHTS)] for i in range(len(sources))])
    each = max(64, blocks // len(sources))
    docs = docs.withColumn("_block", F.pmod(F.xxhash64(F.lit(seed), "doc_id", F.crc32("text")), F.lit(each)).cast("int"))
    found: dict = {r["source"]: {} for r in sources}
    for r in docs.groupBy("source", "_block").agg(F.sum("size").alias("size")).collect():
        found[r["source"]][r["_block"]] = r["size"]
    rng = np.random.default_rng(seed)
    draws = []
    for row, target in zip(sources, aim, strict=True):
        own = sorted(found[row["source"]])
        whole = int(target // row["size"]) if row["size"] else 1
        left = target - whole * row["size"]
        taken = [own[i] for _ in range(whole) for i in rng.permutation(len(own))]
        for i in rng.permutation(len(own)):  # one more copy of permuted blocks, as far as they fit
            if found[row["source"]][own[i]] <= left:
                left -= found[row["source"]][own[i]]
                taken.append(own[i])
        draws.append(taken)
    quotas = split(np.array([len(d) for d in draws]), parts, rng)
    rows = []
    for i, (row, target) in enumerate(zip(sources, aim, strict=True)):
        where: dict[int, list[int]] = {b: [] for b in found[row["source"]]}
        for block, part in zip(draws[i], np.repeat(np.arange(parts), quotas[:, i]).tolist(), strict=True):
            where[block].append(part)
        rows += [(row["source"], b, row["size"], target, p) for b, p in where.items()]
    plan = spark.createDataFrame(rows, "_source string, _at int, source_size long, target double, parts array<int>")
    return docs.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("_source")) & (F.col("_block") == F.col("_at"))).drop("_source", "_at", "_block")


def mixed(docs: DataFrame, parts: int = 8, seed: int = 17) -> DataFrame:
    """The mix: the input's columns, a row for each copy taken, with its output ``part``; each part in shuffled order."""
    # whole rows in one column, so that the input's names can't meet those of the plan
    rows = docs.drop("part").select("doc_id", "text", "source", F.struct("*").alias("row"))
    plan = planned(rows, parts, seed).select("row", "doc_id", F.posexplode("parts").alias("copy", "part"))
    plan = plan.select("row", "part", F.xxhash64(F.lit(seed + 1), "doc_id", "copy").alias("order"))
    return plan.repartitionByRange("part", "order").sortWithinPartitions("part", "order").select("row.*", "part")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    plan = planned(read_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("parts")).alias("taken"), "parts")
