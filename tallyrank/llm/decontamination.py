"""Benchmark passages in documents, found by the q-gram lemma.

A passage with e edits keeps at least m + 1 - q(e + 1) of its m + 1 - q runs of
q bytes, on diagonals at most e apart. Shared runs are counted in overlapping
bands of diagonals; a band that reaches the bound is aligned with the passage
inside the band, and stays if the edits are within the budget. Short passages
are searched by shorter runs, so that at least one is sure to be left.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import arrays
from .documents import read_table
from .repeated_bytes import eights

#: Bytes in a run, and fewest in a passage.
Q = 8
_GAP = re.compile(r"[\W_]+")
_FOUND = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("edits", pa.int32()), ("place", pa.int64())])


def plain(text: str | None) -> bytes:
    """Letters and digits alone, in lower case."""
    return _GAP.sub("", (text or "").lower()).encode()


def edits_within(item: np.ndarray, region: np.ndarray, budget: int) -> int:
    """Fewest edits that turn the item into some part of the region that starts in its first cells; budget + 1 if there are more.

    Only cells near the diagonal are filled: column j of row i stands for byte
    i + j of the region.
    """
    width = len(region) - len(item) + 1
    steps = np.arange(width, dtype=np.int32)
    row = np.zeros(width, np.int32)
    for i, byte in enumerate(item):
        other = region[i:i + width] != byte
        new = row + other
        new[:-1] = np.minimum(new[:-1], row[1:] + 1)
        row = np.minimum.accumulate(new - steps) + steps
        if row.min() > budget:
            return budget + 1
    return int(row.min())


def run_length(size: int, share: int) -> int:
    """Bytes in a run for a passage of so many: up to ``Q``, and few enough that the allowed edits can't destroy every run."""
    return max(1, min(Q, size // (size // share + 1)))


def searcher(items: list[tuple[int, bytes]], share: int, clean: bool = False):
    """A function for ``mapInArrow``: the items that each text holds with up to one edit in ``share`` bytes; if ``clean``, the rows that hold none.

    All items have the same ``run_length``.
    """
    q = run_length(len(items[0][1]), share)
    mask = np.uint64(2**(8 * q) - 1)
    texts = [np.frombuffer(t, np.uint8) for _, t in items]
    grams = np.concatenate([eights(t)[:len(t) - q + 1] & mask for t in texts])
    owner = np.repeat(np.arange(len(texts)), [len(t) - q + 1 for t in texts])
    offset = np.concatenate([np.arange(len(t) - q + 1) for t in texts])
    order = np.argsort(grams, kind="stable")
    grams, owner, offset = grams[order], owner[order], offset[order]
    budget = np.array([len(t) // share for t in texts])
    least = np.maximum(1, np.array([len(t) for t in texts]) + 1 - q * (budget + 1))

    def hashed(values: np.ndarray) -> np.ndarray:
        return values * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(42)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(1 << 22, bool)
        known[hashed(grams)] = True
        for batch in batches:
            for piece in arrays.pieces(batch, "text", 4 << 20):
                plains = [plain(t) for t in piece.column("text").to_pylist()]
                ends = np.cumsum([len(p) for p in plains])
                data = np.frombuffer(b"".join(plains), np.uint8)
                values = eights(data) & mask
                at = np.flatnonzero(known[hashed(values)])
                first, last = (np.searchsorted(grams, values[at], side=s) for s in ("left", "right"))
                doc = np.searchsorted(ends, at, side="right")
                count = np.where(at + q <= ends[doc], last - first, 0) if len(at) else first
                hit = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                item, at, doc = owner[hit], np.repeat(at, count), np.repeat(doc, count)
                # each diagonal lies in two bands, so that diagonals within the budget share one
                width = budget[item] + 1
                band = (at - offset[hit] + len(data)) // width
                key = np.concatenate([np.stack([item, doc, band - b], 1) for b in (0, 1)])
                code = (key[:, 0] * len(piece) + key[:, 1]) * (2 * len(data) + 2) + key[:, 2]
                code, index, shared = np.unique(code, return_index=True, return_counts=True)
                best: dict[tuple[int, int], tuple[int, int]] = {}
                for i, d, b in key[index[shared >= least[key[index, 0]]]].tolist():
                    if best.get((d, i), (1, 0))[0] == 0:
                        continue
                    low, size = b * (int(budget[i]) + 1) - len(data), len(texts[i])
                    begin, end = int(ends[d]) - len(plains[d]), int(ends[d])
                    region = data[max(begin, low):min(end, low + 2 * int(budget[i]) + 2 + size + int(budget[i]))]
                    before = max(0, begin - low)  # zeros stand for what lies outside the text
                    region = np.pad(region, (before, max(0, 3 * int(budget[i]) + 2 + size - before - len(region))))
                    n = 0 if texts[i].tobytes() in region.tobytes() else edits_within(texts[i], region, int(budget[i]))
                    if n <= budget[i]:
                        best[d, i] = min(best.get((d, i), (n, low)), (n, max(0, low - begin)))
                if clean:
                    yield piece.filter(pa.array(~np.isin(np.arange(len(piece)), [d for d, _ in best])))
                elif best:
                    ids = piece.column("doc_id").to_pylist()
                    rows = [(ids[d], items[i][0], n, place) for (d, i), (n, place) in sorted(best.items())]
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _FOUND, strict=True)], schema=_FOUND)

    return run


def item_blocks(benchmark: DataFrame, share: int, block: int) -> Iterator[list[tuple[int, bytes]]]:
    """The benchmark's plain texts in blocks of about ``block`` bytes, each of one ``run_length``."""
    n = 1 + (benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block
    for i in range(n):
        own = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(n)) == i).select(F.col("item_id").cast("long"), "text").distinct().collect()
        items = sorted((r for r in ((r[0], plain(r[1])) for r in own) if len(r[1]) >= Q), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
        for q in sorted({run_length(len(t), share) for _, t in items}):
            yield [item for item in items if run_length(len(item[1]), share) == q]


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, share: int = 10, block: int = 4 << 20) -> DataFrame:
    """``doc_id``, ``item_id``, ``edits`` and ``place`` of every benchmark text that a document holds.

    Only letters and digits count, in lower case; up to one byte in ``share`` may
    be edited. ``place`` is about where the passage starts, in bytes of these.
    Items with fewer than eight such bytes are too short to tell and aren't
    searched. The benchmark goes to the tasks in blocks of about ``block`` bytes,
    one pass over the documents for each; short items take passes of their own. Null texts hold nothing.
    """
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, edits int, place long")
    for items in item_blocks(benchmark, share, block):
        found = found.union(docs.mapInArrow(searcher(items, share), found.schema))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, share: int = 10, block: int = 4 << 20) -> DataFrame:
    """The rows, with all their columns, whose text holds no benchmark text in the sense of ``benchmark_leaks``."""
    for items in item_blocks(benchmark, share, block):
        docs = docs.mapInArrow(searcher(items, share, True), docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items stand in which documents."""
    return benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
