"""Pieces of many documents sent to numbered buckets in packed, compressed rows.

A task packs what it has for one bucket into a single row, so that millions of
small pieces cost a shuffle little more than their compressed bytes. A bucket
is read back in blocks of bounded size, however much it holds.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = "bucket int, size int, payload binary"
_ARROW = pa.schema([("bucket", pa.int32()), ("size", pa.int32()), ("payload", pa.binary())])


def bucket_count(docs: DataFrame, text: str = "text", bytes_per_bucket: int = 2 << 20) -> int:
    """So many buckets that each gets about as many bytes of the whole text."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return int(min(2**31 - 1, 1 + total // bytes_per_bucket))


class Outbox:
    """Gathers pieces by bucket; ``flush`` gives one row for each bucket."""

    def __init__(self, limit: int = 24 << 20):
        self.limit, self.held, self.size = limit, [], 0

    def add(self, bucket: np.ndarray, columns: tuple[np.ndarray, ...], texts: list[bytes] | None = None) -> None:
        """``columns`` and ``texts`` have one entry for each piece, as ``bucket``."""
        if len(bucket):
            self.held.append((bucket, columns, texts))
            self.size += sum(c.nbytes for c in columns) + (sum(map(len, texts)) if texts else 0)

    def full(self) -> bool:
        return self.size >= self.limit

    def flush(self) -> Iterator[pa.RecordBatch]:
        if not self.held:
            return
        bucket = np.concatenate([b for b, _, _ in self.held])
        columns = [np.concatenate(c) for c in zip(*(c for _, c, _ in self.held), strict=True)]
        texts = [t for _, _, part in self.held for t in part or ()]
        self.held, self.size = [], 0
        order = np.argsort(bucket, kind="stable")
        bucket, columns = bucket[order], [c[order] for c in columns]
        edges = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(bucket)]
        order = order.tolist() if texts else order
        codec = pa.Codec("zstd", compression_level=3)
        rows: list[tuple[int, int, bytes]] = []
        for a, b in zip(edges, edges[1:], strict=False):
            raw = pickle.dumps(([c[a:b] for c in columns], b"".join([texts[i] for i in order[a:b]]) if texts else b""), 5)
            rows.append((int(bucket[a]), len(raw), codec.compress(raw, asbytes=True)))
        for i in range(0, len(rows), 4096):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows[i:i + 4096], strict=True), _ARROW, strict=True)], schema=_ARROW)


def gathered(packed: DataFrame) -> DataFrame:
    """The rows of each bucket next to each other in one partition."""
    return packed.repartition("bucket").sortWithinPartitions("bucket")


def blocks(batches: Iterable[pa.RecordBatch], limit: int = 8 << 20) -> Iterator[tuple[int, bool, list[np.ndarray], bytes]]:
    """Of each bucket, blocks of about ``limit`` bytes: its number, whether it begins here, columns and texts."""
    current, fresh, parts, size = None, True, [], 0

    def joined():
        return current, fresh, [np.concatenate(c) for c in zip(*(p[0] for p in parts), strict=True)], b"".join(p[1] for p in parts)

    for batch in batches:
        for bucket, length, payload in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if parts and (bucket != current or size + length > limit):
                yield joined()
                fresh, parts, size = bucket != current, [], 0
            elif bucket != current:
                fresh = True
            current = bucket
            parts.append(pickle.loads(pa.decompress(payload, length, "zstd", asbytes=True)))
            size += length
    if parts:
        yield joined()
