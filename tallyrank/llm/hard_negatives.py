"""Hard negatives: for an anchor and a row of its label, the rows of other labels that score nearly as high.

Scores are inner products, found by threshold joins. All rows lie in blocks,
each an index that goes through the dimensions from the heaviest on. Anchors
visit every block. A pair's score is added up dimension by dimension and given
up as soon as what is left of both vectors can't lift it over the anchor's
threshold: their remaining norms bound the rest. A threshold starts where a few
rows of the block suggest, and is lowered while an anchor has too few partners.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.session import materialize

_FOUND = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("positive_score", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
#: Scores that a task holds at once, and rows that suggest the first thresholds.
CELLS, PILOT = 1 << 21, 512


class Index:
    """One block's vectors, dimensions in order of weight, with the norms of what follows each group of them."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, group: int = 16):
        self.ids, self.labels, self.group = ids, labels, group
        self.order = np.argsort(-np.square(vectors, dtype=float).sum(0), kind="stable")
        self.vectors = vectors[:, self.order]
        self.rest = self.norms(self.vectors)

    def norms(self, vectors: np.ndarray) -> np.ndarray:
        """Norms of the dimensions from each group's end on, a row for each group."""
        squares = np.square(vectors, dtype=float)
        left = np.cumsum(squares[:, ::-1], 1)[:, ::-1]
        return np.array([np.sqrt(left[:, k]) if k < left.shape[1] else np.zeros(len(left)) for k in range(self.group, left.shape[1] + self.group, self.group)])

    def above(self, anchors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchor, row and score of the pairs that score ``least`` or more, which is given for each anchor."""
        anchors = anchors[:, self.order]
        rest, width = self.norms(anchors), self.group
        # dense while most pairs live, then pair by pair
        score, k = np.zeros((len(anchors), len(self.ids))), 0
        live = None
        while k < len(rest):
            score += anchors[:, k * width:(k + 1) * width] @ self.vectors[:, k * width:(k + 1) * width].T
            bound = np.outer(rest[k], self.rest[k]) * (1 + 1e-9)
            live = score + bound >= least[:, None]
            k += 1
            if live.sum() < 0.1 * live.size:
                break
        a, v = np.nonzero(live) if live is not None else np.nonzero(score >= least[:, None])
        found = score[a, v]
        while k < len(rest) and len(a):
            found = found + np.einsum("ij,ij->i", anchors[a, k * width:(k + 1) * width], self.vectors[v, k * width:(k + 1) * width])
            keep = found + rest[k][a] * self.rest[k][v] * (1 + 1e-9) >= least[a]
            a, v, found, k = a[keep], v[keep], found[keep], k + 1
        return a, v, found


def best(index: Index, windows: dict[str, np.ndarray], vectors: np.ndarray, k: int, same: bool) -> pa.RecordBatch:
    """Of each window the ``k`` highest scores within its bounds, by rows of the same label or of others.

    A threshold begins at the k-th best of a few rows. Where these don't fill
    the window it is lowered to the window's foot, which needs no more tries.
    """
    anchor, label, low, high = (windows[c] for c in ("anchor_id", "label", "low", "high"))

    def fits(w, v, score):
        return ((index.labels[v] == label[w]) == same) & (index.ids[v] != anchor[w]) & (score >= low[w]) & (score <= high[w])

    some = np.linspace(0, len(index.ids) - 1, min(PILOT, len(index.ids))).astype(int)
    pilot = vectors[:, index.order] @ index.vectors[some].T
    w, v = np.indices(pilot.shape)
    pilot = np.where(fits(w, some[v], pilot), pilot, -np.inf)
    least = np.maximum(low, np.partition(pilot, -k, axis=1)[:, -k]) if len(some) >= k else low
    w, v, score = index.above(vectors, least)
    keep = fits(w, v, score)
    w, v, score = w[keep], v[keep], score[keep]
    order = np.lexsort((index.ids[v], -score, w))
    w, v, score = w[order], v[order], score[order]
    place = np.arange(len(w)) - np.searchsorted(w, w)
    w, v, score = w[place < k], v[place < k], score[place < k]
    return pa.RecordBatch.from_arrays([pa.array(anchor[w]), pa.array(windows["positive_id"][w]), pa.array(windows["positive_score"][w]),
                                       pa.array(index.ids[v]), pa.array(score.astype(np.int64))], schema=_FOUND)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.flatten().to_numpy(), float).reshape(len(column), -1)


def _joiner(k: int, same: bool):
    """A function for ``mapInArrow`` over blocks, each with its rows first and then the windows to fill."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, rows, index = None, [], None
        for batch in batches:
            number = batch.column("block").to_numpy()
            kind = batch.column("positive_id").is_valid().to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero((np.diff(number) != 0) | (np.diff(kind.astype(int)) != 0)) + 1).tolist(), len(batch)]
            for a, b in zip(edges, edges[1:], strict=False):
                part = batch.slice(a, b - a)
                if b > a and number[a] != block:
                    block, rows, index = number[a], [], None
                if b > a and not kind[a]:
                    rows.append((part.column("id").to_numpy(), part.column("label").to_numpy(), _matrix(part.column("vector"))))
                elif b > a and (rows or index):
                    if index is None:
                        index, rows = Index(*map(np.concatenate, zip(*rows, strict=True))), []
                    step = max(1, CELLS // len(index.ids))
                    for i in range(0, len(part), step):
                        some = part.slice(i, step)
                        windows = {c: some.column(c).to_numpy() for c in ("label", "positive_id", "positive_score", "low", "high")}
                        yield best(index, windows | {"anchor_id": some.column("id").to_numpy()}, _matrix(some.column("vector")), k, same)

    return run


def _filled(rows: DataFrame, windows: DataFrame, n_blocks: int, k: int, same: bool) -> DataFrame:
    """The first ``k`` rows of each window, ranked from 1; ``windows`` go to every block of ``rows``."""
    empty = {"positive_id": "long", "positive_score": "long", "low": "double", "high": "double"}
    blocks = rows.select(F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int").alias("block"), "id", "label", "vector", *[F.lit(None).cast(t).alias(c) for c, t in empty.items()])
    visits = windows.select(F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"), "id", "label", "vector", *empty)
    met = blocks.union(visits).repartition(n_blocks, "block").sortWithinPartitions("block", F.col("positive_id").isNotNull())
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return met.mapInArrow(_joiner(k, same), FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def whole_numbers(vector: str = "embedding", scale: int = 256) -> Column:
    """The vector times ``scale``, rounded down, so that scores are exact; null if it is empty or a component is null or not finite."""
    sound = (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels in a window.

    ``rows`` has ``vec_id``, ``label`` and ``vector``, an array of whole numbers
    of one length (see ``whole_numbers``) whose inner products stay below 2^53.
    Rows with a null in any of them take no part; of rows that repeat a
    ``vec_id`` the one with the least label and vector does. An anchor's
    positives are the ``positives`` other rows of its label that score highest,
    ties by smaller ``vec_id``. A negative's score lies between ``low`` and
    ``high`` percent of the positive's. Returns ``anchor_id``, ``positive_id``,
    ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    sound = rows.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("vector").cast("array<double>").alias("vector"), is_anchor.alias("anchor")).dropna(subset=["id", "label", "vector"])
    sound = sound.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")
    sound = materialize(sound)
    n = sound.count()
    # so many blocks that rows and the anchors' visits to blocks both stay cheap to move, and a block fits a task
    n_blocks = max(1, math.isqrt(n) // 16, n >> 18)
    anchors = sound.where("anchor").withColumn("positive_id", F.lit(0).cast("long")).withColumn("positive_score", F.lit(0).cast("long"))
    anywhere = anchors.withColumn("low", F.lit(float("-inf"))).withColumn("high", F.lit(float("inf")))
    near = _filled(sound, anywhere, n_blocks, positives, True).select(F.col("anchor_id").alias("id"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    windows = (sound.where("anchor").join(near, "id").where("positive_score >= 0")
               .withColumn("low", F.expr(f"double((positive_score * {low} + 99) div 100)")).withColumn("high", F.expr(f"double(positive_score * {high} div 100)")))
    return _filled(sound, windows, n_blocks, negatives, False).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
