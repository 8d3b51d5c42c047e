"""Suffix-array dedup: long byte strings that occur more than once are cut out.

Cutting into phrases keeps the suffix sort small. A rolling hash of the bytes
sets triggers, and triggers cut texts into phrases. Each phrase travels, with
the bytes that its windows reach into, to a bucket that its trigger decides,
so equal windows meet. In a bucket the phrases are a dictionary: one whose
neighbourhood occurs once can't hold a repeat and leaves. The suffixes of the
rest are ranked by prefix doubling, and equal ranks over the full window
length are repeats; the parse, each phrase's place in its document, says where.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import arrays, buckets
from .documents import keyed, read_table
from .repeated_words import SPAN_SCHEMA, span_batch, spans_of

#: Bytes that the rolling hash of a trigger takes in.
TRIGGER = 16
_KEPT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])


def eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number; zeros follow the end."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[:len(data)] = data
    return np.ndarray((len(data),), "<u8", padded, strides=(1,))


def phrases(data: np.ndarray, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigger hash and trigger position of each window, given the ascending starts of the windows.

    A window's trigger is the place of its least rolling hash, so every window
    has one and equal windows have it at the same offset.
    """
    eight = eights(data)
    rolling = eight * np.uint64(0x9E3779B97F4A7C15)
    rolling[:-8] ^= eight[8:] * np.uint64(0xD6E8FEB86659FD93)
    rolling ^= rolling >> np.uint64(29)
    rolling *= np.uint64(0xBF58476D1CE4E5B9)
    rolling &= np.uint64(0xFFFFFFFF00000000)
    rolling |= np.arange(len(data), dtype=np.uint64)
    least = arrays.sliding(rolling, window - TRIGGER + 1)[starts]
    return (least >> np.uint64(32)), (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def often(values: np.ndarray, valid: np.ndarray) -> np.ndarray:
    """Which of the valid values occur more than once."""
    order = np.flatnonzero(valid)
    order = order[np.argsort(values[order])]
    same = np.diff(values[order]) == 0
    out = np.zeros(len(values), bool)
    out[order] = np.append(same, False) | np.append(False, same) if len(order) else False
    return out


def pair_ranks(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Dense ranks of pairs of numbers below 2**32."""
    n = len(high)
    bits = max(1, int(n).bit_length())
    key = high.astype(np.uint64) << np.uint64(32) | low.astype(np.uint64)
    if int(high.max(initial=0)).bit_length() + 2 * bits <= 64 and int(low.max(initial=0)) < 1 << bits:
        # the index fits beside the pair, and sorting values is far quicker than sorting an index
        key = np.sort((high.astype(np.uint64) << np.uint64(bits) | low.astype(np.uint64)) << np.uint64(bits) | np.arange(n, dtype=np.uint64))
        order, key = (key & np.uint64((1 << bits) - 1)).astype(np.int64), key >> np.uint64(bits)
    else:
        order = np.argsort(key)
        key = key[order]
    ranks = np.empty(n, np.uint32)
    ranks[order] = np.cumsum(np.append(0, np.diff(key) != 0)[:n])
    return ranks


def suffix_ranks(data: np.ndarray, window: int) -> np.ndarray:
    """Ranks of the suffixes by their first ``window`` bytes, for those that have so many."""
    low, high = (eights(data) & np.uint64(0xFFFFFFFF)).astype(np.uint32), (eights(data) >> np.uint64(32)).astype(np.uint32)
    ranks, known = pair_ranks(high, low), 8
    while known < window:
        step = min(known, window - known)
        ranks = pair_ranks(ranks, np.append(ranks[step:], np.zeros(min(step, len(ranks)), ranks.dtype)))
        known += step
    return ranks


def repeated_windows(data: np.ndarray, start: np.ndarray, count: np.ndarray, trigger: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of windows whose bytes occur at another start too, equal ones together, and which begin a new string.

    Phrase i holds ``count[i]`` windows from ``start[i]`` on, with one trigger
    (-1 where its hash stands at several places). Two equal windows agree on half
    a window to the left or to the right of their trigger.
    """
    end = start + count + window - 1
    half = (window + TRIGGER) // 2
    eight, alike = eights(data), trigger < 0
    for begin in (trigger, trigger + TRIGGER - half):
        valid = (trigger >= 0) & (begin >= start) & (begin + half <= end)
        key = np.zeros(len(start), np.uint64)
        for i in [*range(0, half - 8, 8), half - 8]:
            key[valid] = arrays.mixed(key[valid] ^ eight[begin[valid] + i], i + 1)
        alike |= often(key, valid)
    start, count, end = start[alike], count[alike], end[alike]
    if not len(start):
        return start, np.zeros(0, bool)
    edge = np.zeros(len(data) + 1, np.int32)
    np.add.at(edge, start, 1)
    np.add.at(edge, end, -1)
    chosen = np.cumsum(edge[:-1]) > 0
    ranks = suffix_ranks(data[chosen], window)
    at = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
    ranks = ranks[(np.cumsum(chosen) - 1)[at]]
    order = np.argsort(ranks, kind="stable")
    same = np.diff(ranks[order]) == 0
    order = order[np.append(same, False) | np.append(False, same)]
    return at[order], np.append(True, np.diff(ranks[order]) != 0)[:len(order)]


def packer(window: int, n_buckets: int):
    """A function for ``mapInArrow``: each document's phrases, packed by bucket.

    Strings repeated within a piece of the input are found there, and one witness
    of each travels on. The spans found so travel in buckets below 0.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = buckets.Outbox()
        for batch in batches:
            for piece in arrays.pieces(batch, "text", 2 << 20):
                data, offsets = arrays.utf8(piece.column("text"))
                sizes = np.maximum(0, np.diff(offsets) - window + 1)
                if not sizes.any():
                    continue
                of = np.repeat(np.arange(len(sizes)), sizes)
                at = np.arange(len(of)) + np.repeat(offsets[:-1] - np.cumsum(sizes) + sizes, sizes)
                least, place = phrases(data, at, window)
                doc, part = (piece.column(c).to_numpy() for c in ("doc", "part"))

                def cut(live: np.ndarray, of=of, least=least, place=place, at=at):
                    """First window, number of windows and trigger of each phrase."""
                    new = np.ones(len(live), bool)
                    new[1:] = (np.diff(live) != 1) | (np.diff(least[live]) != 0) | (np.diff(of[live]) != 0)
                    head, count = arrays.runs(new)
                    return live[head], count, np.where(place[live[head]] == place[live[head + count - 1]], place[live[head]], -1)

                head, count, trigger = cut(np.arange(len(at)))
                found, new = repeated_windows(data, at[head], count, trigger, window)
                live = np.ones(len(at), bool)
                if len(found):
                    index = np.searchsorted(at, found)
                    again = repeats_elsewhere((doc[of[index]], part[of[index]], found - offsets[of[index]]), new)
                    live[index[~new]] = False
                    known = index[again]
                    if len(known):
                        known = spans_of(doc[of[known]], part[of[known]], (at[known] - offsets[of[known]]).astype(np.int32))
                        out.add((-1 - known[0] % n_buckets).astype(np.int32), (*known, known[3]), [b""] * len(known[0]))
                    head, count, trigger = cut(np.flatnonzero(live))
                text, first = data.tobytes(), at[head]
                out.add((arrays.mixed(least[head]) % np.uint64(n_buckets)).astype(np.int32),
                        (doc[of[head]], part[of[head]], (first - offsets[of[head]]).astype(np.int32), count.astype(np.int32), np.where(trigger < 0, -1, trigger - first).astype(np.int32)),
                        [text[a:b] for a, b in zip(first.tolist(), (first + count + window - 1).tolist(), strict=True)])
                if out.full():
                    yield from out.flush()
        yield from out.flush()

    return run


def repeats_elsewhere(place: tuple[np.ndarray, ...], new: np.ndarray) -> np.ndarray:
    """Which windows of equal ones stand at more than one place; repeated rows of one document are one place."""
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    moved = np.any([p != p[first] for p in place], axis=0)
    return np.logical_or.reduceat(moved, np.flatnonzero(new))[np.cumsum(new) - 1]


def resolver(window: int):
    """A function for ``mapInArrow`` over gathered buckets: the spans of windows that occur at several places.

    A bucket is read in blocks; between them one witness of each distinct string is held.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] | None = None
        rest = b""
        for bucket, fresh, columns, text in buckets.blocks(batches, 6 << 20):
            if bucket < 0:
                yield span_batch(columns[:4])
                continue
            if not fresh:
                columns, text = [np.concatenate(c) for c in zip(held, columns, strict=True)], rest + text
            doc, part, start, count, trigger = columns
            data = np.frombuffer(text, np.uint8)
            size = count + window - 1
            base = np.cumsum(size, dtype=np.int64) - size
            found, new = repeated_windows(data, base, count, np.where(trigger < 0, -1, base + trigger), window)
            of = np.searchsorted(base, found, side="right") - 1
            at = (found - base[of]).astype(np.int32)
            if len(found):
                place = doc[of], part[of], start[of] + at
                again = repeats_elsewhere(place, new)
                if again.any():
                    yield span_batch(spans_of(*(p[again] for p in place)))
            held, rest = witnesses(columns, text, base, of[~new], at[~new], window)

    return run


def witnesses(columns: list[np.ndarray], text: bytes, base: np.ndarray, of: np.ndarray, at: np.ndarray, window: int) -> tuple[list[np.ndarray], bytes]:
    """The phrases without the windows at offsets ``at`` of phrases ``of``, cut where these leave gaps."""
    doc, part, start, count, trigger = columns
    first = np.cumsum(count, dtype=np.int64) - count
    live = np.ones(int(count.sum()), bool)
    live[first[of] + at] = False
    live = np.flatnonzero(live)
    phrase = np.searchsorted(first, live, side="right") - 1
    new = np.ones(len(live), bool)
    new[1:] = (np.diff(live) != 1) | (np.diff(phrase) != 0)
    head, length = arrays.runs(new)
    phrase, offset = phrase[head], (live[head] - first[phrase[head]]).astype(np.int32)
    begin = base[phrase] + offset
    rest = b"".join([text[a:b] for a, b in zip(begin.tolist(), (begin + length + window - 1).tolist(), strict=True)])
    held = trigger[phrase]
    held = np.where((held >= offset) & (held - offset + TRIGGER <= length + window - 1), held - offset, -1).astype(np.int32)
    return [doc[phrase], part[phrase], start[phrase] + offset, length.astype(np.int32), held], rest


def cutter(window: int):
    """A function for ``mapInArrow``: each text's bytes without those that its spans cover."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in arrays.pieces(batch, "text", 8 << 20):
                rows = []
                for doc_id, text, spans in zip(*(piece.column(c).to_pylist() for c in ("doc_id", "text", "spans")), strict=True):
                    data = text.encode()
                    kept, end, n = [], -1, 0
                    for a, b in sorted((s["start"], s["start"] + s["length"] + window - 1) for s in spans or ()):
                        if a > end:
                            kept.append(data[max(end, 0):a])
                            n += 1
                        end = max(end, b)
                    kept = b"".join(kept) + data[max(end, 0):]
                    rows.append((doc_id, len(data), len(data) - len(kept), n, kept))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _KEPT, strict=True)], schema=_KEPT)

    return run


def without_repeated_strings(docs: DataFrame, window: int = 200) -> DataFrame:
    """Each document's UTF-8 bytes without those covered by a string of ``window`` bytes that occurs elsewhere too.

    Every occurrence goes, the first as well; the same document counts as
    elsewhere, at another start. Rows that repeat a whole document get equal
    results and don't count against each other; a null text is empty. Returns
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and
    ``kept``, the remaining bytes.
    """
    docs = keyed(docs)
    n_buckets = buckets.bucket_count(docs, bytes_per_bucket=1 << 20)
    packed = buckets.gathered(docs.select("doc", "part", "text").mapInArrow(packer(window, n_buckets), buckets.SCHEMA))
    spans = packed.mapInArrow(resolver(window), SPAN_SCHEMA).groupBy("doc", "part").agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    joined = docs.join(spans.hint("shuffle_hash"), ["doc", "part"], "left")
    return joined.select("doc_id", "text", "spans").mapInArrow(cutter(window), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_strings_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every document after strings of 200 bytes that occur elsewhere are cut."""
    kept = without_repeated_strings(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
