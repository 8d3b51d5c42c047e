"""Connected components of links too many for one machine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def joined(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of each node to the least node that it reaches over the given links."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    one, two = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while (label[one] != label[two]).any():
        roots = label[one], label[two]
        for root in roots:
            np.minimum.at(label, root, np.minimum(*roots))
        while (label != label[label]).any():
            label = label[label]
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def shortened(batches: Iterable[pa.RecordBatch], most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow``: the links of a task joined among themselves, about ``most`` at a time."""
    held: list[pa.RecordBatch] = []

    def sent() -> Iterator[pa.RecordBatch]:
        if held:
            links = joined(*(np.concatenate([b.column(i).to_numpy() for b in held]) for i in (0, 1)))
            held.clear()
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in links], names=["a", "b"])

    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= most:
            yield from sent()
    yield from sent()


def _star(links: DataFrame, both_ways: bool) -> DataFrame:
    """Points the neighbours of each node to its least neighbour; only the smaller neighbours unless ``both_ways``."""
    near = links.union(links.select("b", "a")).toDF("a", "b") if both_ways else links
    # keyed by the negated node, so that the join shuffles both sides anew and can split a node with many links
    least = near.groupBy((-F.col("a")).alias("key")).agg(F.min("b").alias("m")).select("key", F.least("m", -F.col("key")).alias("m"))
    moved = near.join(least, F.col("a") == -F.col("key"))
    moved = moved.where("b > a").select("b", "m") if both_ways else moved.select("b", "m").union(least.select(-F.col("key"), "m"))
    return moved.toDF("a", "b").where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for all nodes of the links ``a``, ``b``.

    Links that many tasks have found are sent on once. Tasks first join what links they hold. Then large and small stars alternate
    until each node points to its component's least node. Every pass is a join
    of links with one row for each node, so a node with many links is split like
    any skewed join.
    """
    links = links.where("a <> b").select("a", "b").distinct()
    links = materialize(links.mapInArrow(shortened, "a long, b long").distinct())
    before = None
    while True:
        links = materialize(_star(_star(links, True), False))
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
