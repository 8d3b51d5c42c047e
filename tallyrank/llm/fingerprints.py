"""Document fingerprints from content-defined chunks.

A gear hash runs over a text's bytes and ends a chunk where its bits are zero,
so an edit changes the chunks around it and no others. Chunk lengths are
normalised: a stricter test below the usual length, a laxer one above it. A
fingerprint lists the digests of the distinct chunks with their lengths, and
the shared length says how much of one text another one holds.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import arrays
from .buckets import bucket_count
from .documents import keyed, read_table

#: Chunk lengths in bytes: least, usual, most. The most fits two hex digits.
LEAST, USUAL, MOST = 16, 48, 255
_PRINTS = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited", pa.string()), ("fingerprint", pa.string()),
                     ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Where the chunks of each text end."""
    gear = arrays.BYTE_VALUES[data]
    span = 1
    while span < LEAST:  # the hash of the last 16 bytes, each shifted by its distance
        moved = gear[:-span] << np.uint64(span)
        gear = gear.copy()
        gear[span:] += moved
        span *= 2
    bits = gear >> np.uint64(40)
    strict, lax = (np.flatnonzero((bits & np.uint64(mask)) == 0) + 1 for mask in (63, 15))
    strict, lax = strict.tolist(), lax.tolist()
    out = []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        ends = []
        while end - start > LEAST:
            i = bisect_left(strict, start + LEAST)
            cut = strict[i] if i < len(strict) else end
            if cut > start + USUAL:
                i = bisect_left(lax, start + USUAL)
                cut = min(lax[i] if i < len(lax) else end, start + MOST)
            start = min(cut, end)
            ends.append(start)
        if start < end:
            ends.append(end)
        out.append(np.array(ends, np.int64))
    return out


def chunk_sets(texts: list[str]) -> list[dict[str, int]]:
    """Digest and length of the distinct chunks of each text."""
    column = pa.array(texts, pa.large_string())
    data, offsets = arrays.utf8(column)
    ends = chunk_ends(data, offsets)
    stops = np.concatenate(ends) if ends else np.empty(0, np.int64)
    starts = np.concatenate([np.append(a, e[:-1]) if len(e) else e for a, e in zip(offsets[:-1], ends, strict=True)]).astype(np.int64)
    digests = (arrays.slice_hashes(arrays.BYTE_VALUES[data], starts, stops) >> np.uint64(24)).tolist() if len(stops) else []
    lengths, out, i = (stops - starts).tolist(), [], 0
    for e in ends:
        out.append(dict(zip(digests[i:i + len(e)], lengths[i:i + len(e)], strict=True)))
        i += len(e)
    return out


def written(chunks: dict[int, int]) -> str:
    """The fingerprint as text: ten hex digits of digest and two of length for each chunk, in order of the digests."""
    return "".join([f"{d:010x}{n:02x}" for d, n in sorted(chunks.items())])


def likeness(one: dict[int, int], other: dict[int, int]) -> float:
    """Length of the shared chunks, as a share of the longer fingerprint; 1 for two empty ones."""
    longer = max(sum(one.values()), sum(other.values()))
    return sum(n for d, n in one.items() if d in other) / longer if longer else 1.0


def dealer(bounds: np.ndarray, guards: dict[int, list[int]]):
    """A function for ``mapInArrow``: rows with their range of keys; a range's first document also goes behind the range before it."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = np.array(sorted(guards), np.int64)
        for batch in batches:
            doc = batch.column("doc").to_numpy()
            rows, ranges, guard = [np.arange(len(doc))], [np.searchsorted(bounds, doc, side="right")], [np.zeros(len(doc), np.int32)]
            for i in np.flatnonzero(np.isin(doc, keys)):
                for before in guards[int(doc[i])]:
                    rows.append([i]), ranges.append([before]), guard.append([1])
            rows = batch.take(pa.array(np.concatenate(rows)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(ranges), pa.int32()), pa.array(np.concatenate(guard), pa.int32()), *rows.columns],
                                             names=["range", "guard", *rows.schema.names])

    return run


def in_order(docs: DataFrame) -> DataFrame:
    """Ranges of the ordered documents, each range closed by a ``guard`` row: the document after its last one.

    The last range is closed by the first document. The text is shuffled once.
    """
    docs = keyed(docs)
    n = bucket_count(docs, bytes_per_bucket=8 << 20)
    bounds = np.unique(np.array(docs.approxQuantile("doc", [i / n for i in range(1, n)], 0.2 / n) if n > 1 else [], np.float64).astype(np.int64))

    def firsts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc = np.sort(batch.column(0).to_numpy())
            where, index = np.unique(np.searchsorted(bounds, doc, side="right"), return_index=True)
            yield pa.RecordBatch.from_arrays([pa.array(where, pa.int32()), pa.array(doc[index])], names=["range", "doc"])

    first = docs.select("doc").mapInArrow(firsts, "range int, doc long").groupBy("range").agg(F.min("doc").alias("doc")).orderBy("range").collect()
    guards: dict[int, list[int]] = {}
    for before, row in zip([first[-1], *first[:-1]] if first else [], first, strict=True):
        guards.setdefault(row["doc"], []).append(before["range"])
    dealt = docs.mapInArrow(dealer(bounds, guards), "range int, guard int, doc_id long, doc long, part int, text string")
    return dealt.repartition("range").sortWithinPartitions("range", "guard", "doc", "part")


def printer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of the rows of ``in_order``, each compared with its edited text and the next document."""
    held: list[tuple] = []
    for batch in batches:
        for piece in arrays.pieces(batch, "text", 2 << 20):
            rows = held + list(zip(*(piece.column(c).to_pylist() for c in ("range", "guard", "doc_id", "text")), strict=True))
            held = rows[-1:]
            pairs = [(i, rows[i][3][:-(len(rows[i][3]) // 2) or None] + rows[i + 1][3][:len(rows[i][3]) // 2])
                     for i in range(len(rows) - 1) if not rows[i][1] and rows[i + 1][0] == rows[i][0]]
            sets, edited = chunk_sets([r[3] for r in rows]), chunk_sets([t for _, t in pairs])
            out = [(rows[i][2], len(rows[i][3]), text, written(sets[i]), written(e), likeness(sets[i], e), likeness(sets[i], sets[i + 1]))
                   for (i, text), e in zip(pairs, edited, strict=True)]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), _PRINTS, strict=True)], schema=_PRINTS)


def compared_with_edits(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint, that of an edited copy, and how alike they are.

    In the copy, the last half of the code points gives way to the beginning of
    the next document by ``doc_id`` (after the last comes the first). Documents
    without an id come last, in the order of a hash of their text. A null text
    is empty; an empty text has an empty fingerprint. Every row gives one row.
    """
    return in_order(docs).mapInArrow(printer, "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and their likeness to an edited copy and to the next document."""
    prints = compared_with_edits(read_table(spark, folder, "documents"))
    return prints.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next")
