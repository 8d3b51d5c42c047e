"""Substring dedup on words: passages that a corpus has had before are cut out.

Every window of consecutive words is sent to a bucket that its content alone
decides: the hash of the least of its word groups, its minimiser. Neighbouring
windows mostly share their minimiser, so they travel as one packed string. In
a bucket, sorting brings equal windows together; all but the earliest go.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import arrays, buckets
from .documents import keyed, read_table

#: Words in a group; the least group of a window chooses its bucket.
GROUP = 3
SPAN_SCHEMA = "doc long, part int, start int, length int"
_SPANS = pa.schema([("doc", pa.int64()), ("part", pa.int32()), ("start", pa.int32()), ("length", pa.int32())])
_KEPT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])


def spans_of(doc: np.ndarray, part: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, ...]:
    """Document, part, start and length of the spans that single starts make up."""
    order = np.lexsort((start, part, doc))
    doc, part, start = doc[order], part[order], start[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (part[1:] != part[:-1]) | (start[1:] > start[:-1] + 1)
    first, _ = arrays.runs(new)
    last = np.append(first[1:], len(doc)) - 1
    return doc[first], part[first], start[first], (start[last] - start[first] + 1).astype(np.int32)


def span_batch(columns: Iterable[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _SPANS, strict=True)], schema=_SPANS)


def later_windows(hashes: tuple[np.ndarray, np.ndarray], place: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Which windows have an equal one at an earlier place, and which stand at the very place of another.

    ``hashes`` are two independent 64-bit hashes of the window's words, together
    the key that is sorted; ``place`` is document, part and start.
    """
    later, again = np.zeros(len(hashes[0]), bool), np.zeros(len(hashes[0]), bool)
    order = np.argsort(hashes[0])
    same = np.diff(hashes[0][order]) == 0
    order = order[np.append(same, False) | np.append(False, same)]
    order = order[np.lexsort((*(p[order] for p in reversed(place)), hashes[1][order], hashes[0][order]))]
    if len(order):
        new = np.ones(len(order), bool)
        new[1:] = np.any([np.diff(h[order]) != 0 for h in hashes], axis=0)
        first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        moved = np.any([p[order] != p[first] for p in place], axis=0)
        later[order[moved]] = True
        again[order[~moved & ~new]] = True
    return later, again


def window_hashes(words: np.ndarray, window: int, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return tuple(arrays.slice_hashes(w, starts, starts + window) for w in (words, arrays.mixed(words, 1)))


def packer(window: int, n_buckets: int):
    """A function for ``mapInArrow``: each document's windows, packed by bucket.

    Windows repeated within a piece of the input are resolved there and only
    the earliest travels, so a passage that many documents share reaches its
    bucket once for each piece. The spans found so travel in buckets below 0.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = buckets.Outbox()
        for batch in batches:
            for piece in arrays.pieces(batch, "text", 4 << 20):
                data, offsets = arrays.utf8(piece.column("text"))
                starts, ends, first = arrays.words(data, offsets)
                of = np.repeat(np.arange(len(piece)), np.diff(first))
                at = np.flatnonzero(of[window - 1:] == of[:max(0, len(of) - window + 1)])
                if not len(at):
                    continue
                hashed = arrays.word_hashes(data, starts, ends)
                doc, part = (piece.column(c).to_numpy()[of[at]] for c in ("doc", "part"))
                start = (at - first[of[at]]).astype(np.int32)
                later, again = later_windows(window_hashes(hashed, window, at), (doc, part, start))
                if later.any():
                    known = spans_of(doc[later], part[later], start[later])
                    out.add((-1 - known[0] % n_buckets).astype(np.int32), known, [b""] * len(known[0]))
                groups = arrays.slice_hashes(hashed, i := np.arange(len(hashed) - GROUP + 1), i + GROUP)
                least = arrays.sliding(groups, window - GROUP + 1)[at]
                live = np.flatnonzero(~(later | again))
                new = np.ones(len(live), bool)
                new[1:] = (np.diff(live) != 1) | (np.diff(least[live]) != 0) | (np.diff(of[at[live]]) != 0)
                head, count = arrays.runs(new)
                head = live[head]
                text = data.tobytes()
                texts = [text[a:b] + b" " for a, b in zip(starts[at[head]].tolist(), ends[at[head] + count + window - 2].tolist(), strict=True)]
                out.add((arrays.mixed(least[head]) % np.uint64(n_buckets)).astype(np.int32),
                        (doc[head], part[head], start[head], count.astype(np.int32)), texts)
                if out.full():
                    yield from out.flush()
        yield from out.flush()

    return run


def resolver(window: int):
    """A function for ``mapInArrow`` over gathered buckets: the spans of windows that have an earlier equal.

    A bucket is read in blocks; between them only the earliest of each distinct window is held.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for bucket, fresh, (doc, part, start, count), text in buckets.blocks(batches):
            if bucket < 0:
                yield span_batch((doc, part, start, count))
                continue
            data = np.frombuffer(text, np.uint8)
            hashed = arrays.word_hashes(data, *arrays.words(data, np.array([0, len(data)]))[:2])
            of = np.repeat(np.arange(len(count)), count)
            step = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
            at = (np.cumsum(count + window - 1) - (count + window - 1))[of] + step
            new = [*window_hashes(hashed, window, at), doc[of], part[of], start[of] + step.astype(np.int32)]
            held = new if fresh else [np.concatenate(c) for c in zip(held, new, strict=True)]
            later, again = later_windows(tuple(held[:2]), tuple(held[2:]))
            if later.any():
                yield span_batch(spans_of(*(c[later] for c in held[2:])))
            held = [c[~(later | again)] for c in held]

    return run


def cutter(window: int):
    """A function for ``mapInArrow``: each text without the words that its spans cover."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in arrays.pieces(batch, "text", 8 << 20):
                rows = []
                for doc_id, text, spans in zip(*(piece.column(c).to_pylist() for c in ("doc_id", "text", "spans")), strict=True):
                    words = text.encode().split()
                    kept, end = [], 0
                    for span in sorted((s["start"], s["start"] + s["length"] + window - 1) for s in spans or ()):
                        kept += words[end:max(end, span[0])]
                        end = max(end, span[1])
                    kept += words[end:]
                    rows.append((doc_id, len(words), len(words) - len(kept), b" ".join(kept).decode()))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _KEPT, strict=True)], schema=_KEPT)

    return run


def without_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Each document without the words covered by a window of words that also starts earlier.

    Earlier means in a document of smaller ``doc_id``, or before it in the same
    document. Documents without an id come last. Rows that repeat a whole
    document get equal results and don't count against each other; a null or
    empty text has no words. Returns ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept``, the remaining words joined by one space.
    """
    docs = keyed(docs)
    n_buckets = buckets.bucket_count(docs)
    slim = docs.select("doc", "part", "text")
    packed = buckets.gathered(slim.mapInArrow(packer(window, n_buckets), buckets.SCHEMA))
    spans = packed.mapInArrow(resolver(window), SPAN_SCHEMA)
    spans = spans.groupBy("doc", "part").agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    joined = docs.join(spans.hint("shuffle_hash"), ["doc", "part"], "left")
    return joined.select("doc_id", "text", "spans").mapInArrow(cutter(window), "doc_id long, n_words long, n_removed long, kept string")


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every document after passages of 20 words that occur earlier are cut."""
    kept = without_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
