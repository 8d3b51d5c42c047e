"""Near duplicates by a Jaccard join of word shingles, with PartEnum signatures.

Two sets as similar as asked, and so of nearly equal size, differ in at most k
shingles. The shingles' domain is partitioned so finely that in some partition
the two differ at most three times. That partition is cut in quarters, and each
quarter gives a signature: one of them is shared. With it go bit maps of the
whole partition and of the next one, in which each shingle flips one of 32 bits.
With the partitions in a ring, some partition differs at most three times and
at most seven times together with the next, and so do the maps. Documents without
such a common signature can't be linked. Those that have one form candidate clusters, and in these every pair of
distinct sets is compared exactly. Most near copies have the same sketch of
three least hashes, and the clusters join sketches, so that copies with hundreds
of common signatures hardly cause links.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from . import arrays, buckets
from .components import components, shortened
from .documents import read_table

#: A partition is cut in so many cells, and similar sets differ in at most so many shingles of some partition.
CELLS, DIFFER = 4, 3
#: Shingles that at most so many sets of a group hold are rare.
RARE = 32
#: Up to so many rows of three numbers and two groups are broadcast, about 60 MB.
KEYS_SENT = 500_000
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])
_NAMES = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set", pa.int64()), ("sketch", pa.int64()), ("text_hash", pa.int64())])
_GROUPS = pa.list_(pa.struct([("band", pa.int32()), ("blocks", pa.int32())]))
_CONTENTS = pa.schema([("set", pa.int64()), ("cluster", pa.int64()), ("groups", _GROUPS), ("shingles", pa.binary())])


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Hashes of the distinct runs of n words of each text, ASCII capitals lowered; fewer words are one run."""
    data, offsets = arrays.utf8(texts)
    data = _LOWER[data]
    starts, ends, first = arrays.words(data, offsets)
    hashed = arrays.word_hashes(data, starts, ends)
    count = np.diff(first)
    runs = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    at = np.repeat(first[:-1] - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
    shingles = arrays.slice_hashes(hashed, at, np.minimum(at + n, np.repeat(first[1:], runs)))
    return [np.unique(s) for s in np.split(shingles, np.cumsum(runs)[:-1])]


def band_ends(percent: int, size: int) -> list[int]:
    """Ascending bounds of the size bands up to beyond ``size``; similar sets lie in one band or in neighbours."""
    ends = [1]
    while ends[-1] <= size:
        ends.append(ends[-1] * 100 // percent + 1)
    return ends


def signatures(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of the sets, and of each the bit maps of its partition and the next, and the index of its set."""
    sizes = np.array([len(s) for s in sets])
    ends = np.array([*band_ends(percent, int(sizes.max(initial=0))), 0])
    ends[-1] = ends[-2] * 100 // percent + 1
    values, out, maps, owner = np.concatenate(sets), [], [], []
    of = np.repeat(np.arange(len(sets)), sizes)
    band = np.searchsorted(ends, sizes, side="right")
    for step in (0, 1):  # as the larger one of a pair, and as the smaller one
        largest = ends[band + step] - 1
        parts = np.where(sizes > 0, 2 * (100 - percent) * largest // (100 + percent) // (DIFFER + 1) + 1, 0)
        base = np.cumsum(parts) - parts
        part = base[of] + (arrays.mixed(values, 5) % parts[of].astype(np.uint64)).astype(np.int64)
        place = arrays.mixed(values, 6)
        cell = part * CELLS + (place % np.uint64(CELLS)).astype(np.int64)
        flips = np.bincount(part * 32 + (place >> np.uint64(59)).astype(np.int64), minlength=32 * int(parts.sum()))
        bits = np.packbits((flips & 1).astype(bool)).view(np.uint32).astype(np.uint64)
        sums = np.zeros(int(parts.sum()) * CELLS, np.uint64)
        np.add.at(sums, cell, arrays.mixed(values, 7))
        sums = sums.reshape(-1, CELLS)
        own = np.repeat(np.arange(len(sets)), parts)
        at = np.arange(len(own)) - base[own]
        following = base[own] + (at + 1) % parts[own]
        name = ((band + step)[own] << 40) + at
        for i, cells in enumerate(map(list, combinations(range(CELLS), CELLS - DIFFER))):
            out.append(arrays.mixed(sums[:, cells].sum(1) ^ arrays.mixed(name.astype(np.uint64), 10 + i)))
            maps.append(bits | bits[following] << np.uint64(32))
            owner.append(own)
    return np.concatenate(out), np.concatenate(maps), np.concatenate(owner)


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """A positive hash of each set's least shingles in three orders; 0 for an empty set."""
    sizes = np.array([len(s) for s in sets])
    held, out = sizes > 0, np.zeros(len(sets), np.uint64)
    if held.any():
        values, starts = np.concatenate(sets), (np.cumsum(sizes) - sizes)[held]
        for seed in (20, 21, 22):
            out[held] = arrays.mixed(out[held] ^ np.minimum.reduceat(arrays.mixed(values, seed), starts), seed)
    return (out >> np.uint64(1)).astype(np.int64)


def stars(keys: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of the least node of each key, and the distinct links of the others to it."""
    order = np.lexsort((nodes, keys))
    keys, nodes = keys[order], nodes[order]
    new = np.append(True, np.diff(keys) != 0)[:len(keys)]
    least = nodes[np.flatnonzero(new)][np.cumsum(new) - 1]
    links = np.unique(np.stack([nodes[nodes != least], least[nodes != least]], 1), axis=0)
    return order[new], links[:, 0], links[:, 1]


def close(keys: np.ndarray, maps: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between nodes of equal keys, given in ascending order, whose maps differ as little as those of similar sets."""
    at, step = np.arange(len(keys)), 0
    a, b = [nodes[:0]], [nodes[:0]]
    while len(at):
        step += 1
        at = at[:np.searchsorted(at, len(keys) - step)]
        at = at[keys[at] == keys[at + step]]
        flips = maps[at] ^ maps[at + step]
        near = at[(np.bitwise_count(flips.astype(np.uint32)) <= DIFFER) & (np.bitwise_count(flips) <= 2 * DIFFER + 1)]
        a.append(nodes[near])
        b.append(nodes[near + step])
    return np.concatenate(a), np.concatenate(b)


def signer(n: int, percent: int, n_buckets: int):
    """A function for ``mapInArrow``: signatures by bucket; of sketches that share one in a piece of the input, one sends it on."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays.return_memory()
        out = buckets.Outbox()
        for batch in batches:
            for piece in arrays.pieces(batch, "text", 4 << 20):
                sets = shingle_sets(piece.column("text"), n)
                keys, maps, owner = signatures(sets, percent)
                nodes = sketches(sets)[owner]
                sent, a, b = stars(keys ^ arrays.mixed(maps), nodes)
                out.add((-1 - a % n_buckets).astype(np.int32), (a, np.zeros(len(a), np.uint32), b.astype(np.uint64)))
                sent = np.sort(sent)
                out.add((keys[sent] % np.uint64(n_buckets)).astype(np.int32), (nodes[sent], (keys[sent] >> np.uint64(32)).astype(np.uint32), maps[sent]))
                if out.full():
                    yield from out.flush()
        yield from out.flush()

    return run


def candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between sketches with a common signature, from gathered buckets."""
    held = None
    for bucket, fresh, columns, _ in buckets.blocks(batches):
        if bucket < 0:
            a, b = columns[0], columns[2].astype(np.int64)
        else:
            if not fresh:
                columns = [np.append(*c) for c in zip(held, columns, strict=True)]
            nodes, keys, maps = columns
            sent, a, b = stars(maps ^ arrays.mixed(keys.astype(np.uint64)), nodes)
            sent = sent[np.argsort(keys[sent], kind="stable")]
            held = [c[sent] for c in columns]
            a, b = (np.concatenate(c) for c in zip((a, b), close(held[1], held[2], held[0]), strict=True))
        if len(a):
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], schema=_LINKS)


def joined_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The candidates of a task joined among themselves, so that a link found in many buckets is sent once."""
    yield from shortened(candidates(batches))


def names(sets: list[np.ndarray]) -> np.ndarray:
    """A positive hash of each set."""
    return (np.array([arrays.mixed(s).sum(dtype=np.uint64) for s in sets], np.uint64) >> np.uint64(1)).astype(np.int64)


def set_names(n: int):
    """A function for ``mapInArrow``: size, hash and sketch of each document's set."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays.return_memory()
        for batch in batches:
            for piece in arrays.pieces(batch, "text", 4 << 20):
                sets = shingle_sets(piece.column("text"), n)
                columns = [pa.array([len(s) for s in sets], pa.int64()), pa.array(names(sets)), pa.array(sketches(sets))]
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), *columns, piece.column("text_hash")], schema=_NAMES)

    return run


def set_contents(n: int):
    """A function for ``mapInArrow``: the set of each text in place of the text, where it is the one that ``set`` names."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays.return_memory()
        for batch in batches:
            for piece in arrays.pieces(batch, "text", 4 << 20):
                sets = shingle_sets(piece.column("text"), n)
                columns = [piece.column(f.name) for f in list(_CONTENTS)[:-1]]
                found = pa.RecordBatch.from_arrays([*columns, pa.array([s.tobytes() for s in sets], pa.binary())], schema=_CONTENTS)
                yield found.filter(pa.array(names(sets) == piece.column("set").to_numpy()))

    return run


def linked(percent: int):
    """A function for ``applyInArrow``: links that join the similar sets of one group, compared pair by pair."""

    def run(table: pa.Table) -> pa.Table:
        arrays.return_memory()
        nodes = table["set"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        sizes = np.array([len(s) for s in sets], np.float32)
        _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row, common = np.repeat(np.arange(len(sets)), sizes.astype(np.int64)), np.zeros((len(sets), len(sets)), np.float32)
        # pairs that share a rare shingle are counted one by one, frequent shingles by matrix products
        order = np.flatnonzero((count[column] > 1) & (count[column] <= RARE))
        order = order[np.argsort(column[order], kind="stable")]
        for step in range(1, RARE):
            at = np.flatnonzero(column[order[step:]] == column[order[:-step]])
            np.add.at(common.reshape(-1), row[order[at]] * len(sets) + row[order[at + step]], 1)
        common += common.T.copy()
        shared = count > RARE
        column = np.where(shared, np.cumsum(shared) - 1, -1)[column]
        order = np.argsort(column, kind="stable")
        column, row = column[order], row[order]
        for at in range(0, int(shared.sum()), 1024):
            a, b = np.searchsorted(column, (at, at + 1024))
            holds = np.zeros((len(sets), 1024), np.float32)
            holds[row[a:b], column[a:b] - at] = 1
            common += holds @ holds.T
        alike = 100 * common >= percent * (sizes[:, None] + sizes - common)
        np.fill_diagonal(alike, True)
        label, before = np.arange(len(sets)), None
        while before is None or (label != before).any():
            before = label
            label = np.array([before[a].min() for a in alike])
        return pa.table({"a": nodes, "b": nodes[label]}, schema=_LINKS)

    return run


def text_groups(docs: DataFrame, n: int, percent: int, sets_per_block: int, bytes_per_block: int) -> DataFrame:
    """The columns of ``near_duplicates``, with ``text_hash`` and the ``group`` of linked texts; a text without words has none.

    Equal sets are compared once. A cluster of many sets is compared in pairs of
    blocks, so no task holds more than two blocks.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    known = docs.where("doc_id is not null")
    packed = buckets.gathered(known.mapInArrow(signer(n, percent, buckets.bucket_count(docs, bytes_per_bucket=4 << 20)), buckets.SCHEMA))
    clusters = components(packed.mapInArrow(joined_candidates, "a long, b long"))
    sets = docs.mapInArrow(set_names(n), "doc_id long, n_shingles long, set long, sketch long, text_hash long")
    sets = sets.join(clusters, F.col("sketch") == F.col("node"), "left")
    sets = materialize(sets.select("doc_id", "text_hash", "n_shingles", "set", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "sketch")).alias("cluster")))
    distinct = sets.where("cluster is not null and n_shingles > 0").groupBy("cluster", "set").agg(F.min("doc_id").alias("rep"), F.first("n_shingles").alias("size"))
    distinct = materialize(distinct)
    # similar sets lie in one band of sizes or in neighbours, and a group holds two neighbouring bands
    band = F.floor(F.log("size") / (1.001 * log(100 / percent))).cast("int") if percent < 100 else F.col("size").cast("int")
    grouped = distinct.withColumn("band", F.explode(F.array(band, band + 1)))
    blocks = grouped.groupBy("cluster", "band").agg(F.greatest(F.ceil(F.count("*") / sets_per_block), F.ceil(F.sum("size") * 8 / bytes_per_block)).cast("int").alias("blocks"), F.count("*").alias("n"))
    # keyed by the negated cluster, so that the join shuffles both sides anew and can split a cluster with many sets
    blocks = blocks.where("n > 1").select((-F.col("cluster")).alias("key"), F.col("band").alias("of"), "blocks")
    compared = grouped.join(blocks, (-F.col("cluster") == F.col("key")) & (F.col("band") == F.col("of"))).groupBy("rep", "set", "cluster").agg(F.collect_list(F.struct("band", "blocks")).alias("groups"))
    compared = materialize(compared)
    # few texts need comparing; while their keys are small enough to send around, the other texts aren't shuffled
    compared = compared.hint("broadcast" if compared.count() <= KEYS_SENT else "shuffle_hash")
    dealt = known.join(compared, F.col("doc_id") == F.col("rep")).select("set", "cluster", "groups", "text")
    dealt = dealt.mapInArrow(set_contents(n), "set long, cluster long, groups array<struct<band:int,blocks:int>>, shingles binary")
    dealt = dealt.select("set", "cluster", "shingles", F.inline("groups")).withColumn("own", F.pmod("set", "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("cluster", "band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "set", "shingles")
    links = components(dealt.groupBy("cluster", "band", "i", "j").applyInArrow(linked(percent), "a long, b long"))
    members = distinct.join(links, F.col("set") == F.col("node"), "left").select("cluster", "set", "rep", F.coalesce("component", "set").alias("group"))
    members = members.join(members.groupBy("group").agg(F.min("rep").alias("least")), "group").drop("rep")
    return sets.join(members, ["cluster", "set"], "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"), "text_hash", "group")


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80, sets_per_block: int = 1500, bytes_per_block: int = 8 << 20) -> DataFrame:
    """``n_shingles`` and ``component_id`` of every row: the smallest ``doc_id`` it reaches over links.

    Two texts link where their sets of n-word shingles have a Jaccard similarity
    of at least ``percent``. A text without words has no shingles and no links.
    A row without ``doc_id`` links to nothing and has a null component. Texts
    that share a ``doc_id`` link only if they are similar.
    """
    return text_groups(docs, n, percent, sets_per_block, bytes_per_block).select("doc_id", "n_shingles", "component_id")


def one_of_each(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The row of smallest ``doc_id`` of each group of near duplicates, with all its columns; rows without an id all stay.

    Different texts under one ``doc_id`` are documents of their own.
    """
    kept = text_groups(docs, n, percent, 1500, 8 << 20).where("component_id = doc_id")
    kept = kept.groupBy("doc_id", F.coalesce("group", "text_hash")).agg(F.min("text_hash").alias("text_hash")).select("doc_id", "text_hash")
    # whole rows in one column, so that the input's names can't meet those used here
    known = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")).join(kept, ["doc_id", "text_hash"], "left_semi")
    return known.dropDuplicates(["doc_id", "text_hash"]).select("row.*").union(docs.where("doc_id is null"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by 85 percent of common four-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), 4, 85)
