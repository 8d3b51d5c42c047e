"""Texts scored by a probabilistic suffix tree, a language model with contexts of variable length.

The tree's states are runs of words. The next word's distribution after a
state is its counts in the training texts, smoothed by the distribution after
the state without its first word, down to single words at the root. A longer
context becomes a state only if its own distribution predicts the training
texts better than that of its longest suffix that is a state: the divergence
of the two, each occurrence judged without itself. A word is scored by the
longest state that precedes it.

Texts lie in chunks that stay where they are. Level by level, a chunk asks for
the counts of its distinct word runs. The questions go to buckets chosen by the
context, which add up the counts of all chunks, test the contexts and answer.
The next words of a very frequent context are spread over buckets; each tests its
part, and the sum over all parts decides. So what travels are distinct runs, never the places where they occur.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.session import materialize, release_shuffles
from tallyrank.sources.sinks import scratch_database

from . import arrays
from .buckets import bucket_count
from .documents import read_table

END = np.uint64(0x5EED)
ANSWERS = "chunk long, level int, bucket int, payload binary, tokens long, kinds long, context long, gain double"
SCORES = "row long, doc_id long, train boolean, n_tokens long, n_known long, base_score double, score double"
_TYPES = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "double": pa.float64(), "boolean": pa.bool_()}
#: Steps in which a task rounds the logarithms of probabilities for the test, to send them in one byte.
STEPS = 8


class Model(NamedTuple):
    """What a tree is built by.

    ``depth`` is the longest context in words, ``least`` how often a context
    must occur, ``weight`` how many occurrences the shorter context's
    distribution counts for. The next words of a context seen ``often`` are
    spread over buckets, which changes no result. ``floor`` is added to
    every word's count at the root, and to that of unknown words.
    """

    depth: int = 2
    least: int = 4
    weight: float = 200.0
    often: int = 1 << 16
    floor: float = 0.1


def table(schema: str, rows: list[tuple]) -> pa.Table:
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[] for _ in fields]
    return pa.table([pa.array(c, _TYPES[kind]) for c, (_, kind) in zip(columns, fields, strict=True)], names=[name for name, _ in fields])


def pack(*columns: np.ndarray) -> bytes:
    """Whole numbers in few bytes: first all lowest bytes, then all second ones, and so on, compressed."""
    parts = []
    for c in columns:
        c = np.ascontiguousarray(c)
        size = 1 if not len(c) else 8 if c.dtype == np.uint64 else max(1, (int(c.max()).bit_length() + 7) // 8)
        width = 1 << (size - 1).bit_length()
        planes = c.astype(f"u{width}").view(np.uint8).reshape(-1, width)[:, :size].T
        parts += [len(c).to_bytes(8, "little"), bytes([size]), planes.tobytes()]
    raw = b"".join(parts)
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def unpack(payload: bytes) -> list[np.ndarray]:
    """The columns as unsigned 64-bit numbers."""
    raw = pa.decompress(payload[8:], int.from_bytes(payload[:8], "little"), "zstd", asbytes=True)
    columns, at = [], 0
    while at < len(raw):
        n, size = int.from_bytes(raw[at:at + 8], "little"), raw[at + 8]
        width = 1 << (size - 1).bit_length()
        planes = np.zeros((n, width), np.uint8)
        planes[:, :size] = np.frombuffer(raw, np.uint8, n * size, at + 9).reshape(size, n).T
        columns.append(planes.view(f"u{width}").ravel().astype(np.uint64))
        at += 9 + n * size
    return columns


# ---- chunks of texts ------------------------------------------------------------

def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts, an end after each text, and the texts' numbers of tokens."""
    data, offsets = arrays.utf8(texts)
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    starts, ends, first = arrays.words(data, offsets)
    return np.insert(arrays.word_hashes(data, starts, ends), first[1:], END), np.diff(first) + 1


def parts(text: pa.Scalar, size: int) -> Iterator[pa.Array]:
    """A long text in parts of about ``size`` bytes, cut at white space."""
    data, at = memoryview(text.as_buffer()), 0
    while at < len(data):
        end = min(len(data), at + size)
        while end < len(data) and not arrays.SPACES[data[end]]:
            end += 1
        yield pa.array([bytes(data[at:end])], pa.binary()).cast(pa.string())
        at = end


def chunker(depth: int, size: int):
    """A function for ``mapInArrow``: texts in chunks of about ``size`` bytes.

    A longer text goes on in the next chunk, which repeats the last words
    before the cut as ``lead``.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 33
        n_rows = n_chunks = held = 0
        docs, words = [], []

        def chunk():
            nonlocal n_chunks, held
            hashes, word, count = np.unique(np.concatenate(words), return_inverse=True, return_counts=True)
            often = np.argsort(-count, kind="stable")
            rank = np.empty(len(often), np.int64)
            rank[often] = np.arange(len(often))
            row, doc_id, known, train, lengths, lead = map(np.concatenate, zip(*docs, strict=True))
            payload = pack(row, doc_id.astype(np.uint64), known, train, lengths, lead, rank[word], hashes[often])
            n_chunks += 1
            held = 0
            docs.clear()
            words.clear()
            return table("chunk long, payload binary", [(task + n_chunks, payload)]).to_batches()[0]

        for batch in batches:
            for piece in arrays.pieces(batch, "text", size):
                ids, train = piece.column("doc_id"), piece.column("train").to_numpy(zero_copy_only=False)
                about = (task + n_rows + np.arange(len(piece)), ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy(zero_copy_only=False), train)
                n_rows += len(piece)
                text = piece.column("text").fill_null("")
                if len(piece) == 1 and text.nbytes > 2 * size:
                    before = np.empty(0, np.uint64)
                    for part in parts(text[0], size):
                        own = tokens(part)[0][:-1]
                        words.append(np.concatenate([before, own]))
                        docs.append((*about, np.array([len(words[-1])]), np.array([len(before)])))
                        before = words[-1][len(words[-1]) - min(depth, len(words[-1])):]
                        yield chunk()
                    words.append(np.append(before, END))
                    docs.append((*about, np.array([len(before) + 1]), np.array([len(before)])))
                else:
                    own, lengths = tokens(text)
                    words.append(own)
                    docs.append((*about, lengths, np.zeros(len(lengths), np.int64)))
                held += text.nbytes
                if held >= size:
                    yield chunk()
        if words:
            yield chunk()

    return run


# ---- a chunk's questions and scores ------------------------------------------------

def questions(share: tuple[int, int], bucket: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, tuple[np.ndarray, ...]]]:
    """Each bucket's part of the columns; with a ``share`` (i, n), only of every n-th bucket from i on."""
    first, length = arrays.runs(np.append(True, np.diff(bucket) != 0) if len(bucket) else np.empty(0, bool))
    for a, n in zip(first.tolist(), length.tolist(), strict=True):
        if bucket[a] % share[1] == share[0]:
            yield int(bucket[a]), tuple(c[a:a + n] for c in columns)


def visit(payload: bytes, answers: dict[int, list[np.ndarray]], level: int, model: Model, n_buckets: int, total: tuple[int, int], frequent: np.ndarray,
          share: tuple[int, int] = (0, 1)):
    """Goes through a chunk with the answers so far: its questions of a level, or beyond the last level its scores.

    ``frequent`` has the hashes of the spread contexts that are states. Only a
    ``share`` of the buckets is asked.
    """
    row, doc_id, known, train, lengths, lead, word, hashes = unpack(payload)
    word, lengths = word.astype(np.int32), lengths.astype(np.int64)
    place = np.arange(len(word), dtype=np.int32) - np.repeat((np.cumsum(lengths) - lengths).astype(np.int32), lengths)
    own = place >= np.repeat(lead.astype(np.int32), lengths)
    learned = own & np.repeat(train == 1, lengths)

    small = np.uint16 if n_buckets < 1 << 16 else np.int64  # short numbers are sorted faster
    bucket = (arrays.mixed(hashes, 5) % np.uint64(n_buckets)).astype(small)
    order = np.argsort(bucket, kind="stable")
    if level == 0:
        counts = np.bincount(word, learned, len(hashes)).astype(np.int64)
        return [(b, pack(*columns)) for b, columns in questions(share, bucket[order], hashes[order], counts[order])]
    ids, counts = np.empty(len(hashes), np.int64), np.empty(len(hashes), np.int64)
    ids[order], counts[order] = answers[0]
    # words from here on in the order of their numbers, so that sorted runs have small steps between them
    order = np.argsort(ids)
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order))
    word, hashes, ids, counts = rank[word], hashes[order], ids[order], counts[order]
    known_words, all_tokens, kinds = counts > 0, *total
    base = (counts + model.floor) / (all_tokens + model.floor * (kinds + 1))
    chance, bits = base[word], len(hashes).bit_length()
    # the distinct runs of one length: their hashes, their counts in all training texts, and each place's run, or -1 if that is rare
    runs, at = hashes, np.where(counts >= model.least, np.arange(len(counts), dtype=np.int32), np.int32(-1))[word]
    for size in range(1, model.depth + 1):
        # the run before each place is its context; where that is known and frequent, ask for context and word together
        live = np.flatnonzero((place[1:] >= size) & (at[:-1] >= 0)) + 1
        pairs, live, first, length = arrays.grouped(at[live - 1].astype(np.int64) << bits | word[live], live)
        context, last, shorter = pairs >> bits, pairs & ((1 << bits) - 1), chance[live[first]]
        often, group = counts[context], runs[context]
        spread = np.flatnonzero(often >= model.often)
        group[spread] += hashes[last[spread]] % (often[spread] // model.often + 1).astype(np.uint64)
        group = arrays.mixed(group, size)
        bucket = (group % np.uint64(n_buckets)).astype(small)
        order = np.argsort(bucket, kind="stable")
        if size == level:
            order = order[bucket[order] % share[1] == share[0]]
            counts = np.diff(np.append(0, np.cumsum(learned[live]))[np.append(first, len(live))])
            steps = np.minimum(255, np.rint(-STEPS * np.log10(shorter[order]))).astype(np.int64)
            out = []
            for b, (group, often, context, numbers, *columns) in questions(share, bucket[order], group[order], often[order], runs[context[order]], ids[last[order]], counts[order], steps):
                first, length = arrays.runs(np.append(True, np.diff(group) != 0))
                jumps = np.diff(numbers, prepend=0)
                jumps[first] = numbers[first]
                out.append((b, pack(group[first] & np.uint64(2**48 - 1), length, often[first], context[first][often[first] >= model.often], jumps, *columns)))
            return out
        answer = np.empty(len(first), np.int64)
        if len(first):
            answer[order] = answers[size][0]
        counts, state = answer >> 1, (answer & 1).astype(bool)
        state[spread] = np.isin(runs[context[spread]], frequent)
        better = (counts + model.weight * shorter) / (often + model.weight)
        chance[live] = np.repeat(np.where(state, better, shorter), length)
        if size < model.depth:
            at = np.full(len(word), -1, np.int32)
            at[live] = np.repeat(np.where(counts >= model.least, np.arange(len(counts), dtype=np.int32), np.int32(-1)), length)
            runs = arrays.mixed(runs[context] * np.uint64(3) + hashes[last], 9)
    n = len(lengths)
    doc, word = np.repeat(np.arange(n), lengths)[own], word[own]
    sums = [np.bincount(doc, w, n) for w in (None, known_words[word], np.log10(base)[word], np.log10(chance[own]))]
    ids = [int(i) if k else None for i, k in zip(doc_id.astype(np.int64), known, strict=True)]
    return list(zip(row.astype(np.int64).tolist(), ids, (train == 1).tolist(), *(s.astype(t).tolist() for s, t in zip(sums, (int, int, float, float), strict=True)), strict=True))


def word_answers(asked: pa.Table) -> pa.Table:
    """A bucket's words: the number each gets, the lowest for the most frequent, and its count."""
    bucket, n_buckets = asked["bucket"][0].as_py(), asked["n_buckets"][0].as_py()
    columns = [unpack(p) for p in asked["payload"].to_pylist()]
    words, at = np.unique(np.concatenate([c[0] for c in columns]), return_inverse=True)
    counts = np.bincount(at, np.concatenate([c[1] for c in columns]), len(words)).astype(np.int64)
    numbers = np.empty(len(words), np.int64)
    numbers[np.argsort(-counts, kind="stable")] = np.arange(len(words)) * n_buckets + bucket
    ends = np.cumsum([len(c[0]) for c in columns])
    rows = []
    for i, (chunk, own) in enumerate(zip(asked["chunk"].to_pylist(), np.split(at, ends[:-1]), strict=True)):
        rows.append((chunk, 0, bucket, pack(numbers[own], counts[own]), 0 if i else int(counts.sum()), 0 if i else int((counts > 0).sum()), None, None))
    return table(ANSWERS, rows)


def run_answers(level: int, asked: pa.Table, model: Model) -> pa.Table:
    """A bucket's contexts with their next words: twice each count, and one more if the context is a state.

    Of a spread context the bucket has a part only, and gives the part's gain in a row without a chunk.
    """
    columns = [unpack(p) for p in asked["payload"].to_pylist()]
    group, length, often, context, word, counts, steps = (np.concatenate(c) for c in zip(*columns, strict=True))
    spread = np.zeros(len(group), np.uint64)
    spread[often >= model.often] = context
    length = length.astype(np.int64)
    sums, start = np.cumsum(word), np.cumsum(length) - length
    word = sums - np.repeat(sums[start] - word[start], length)
    _, first, group = np.unique(group, return_index=True, return_inverse=True)
    often, spread = often[first].astype(float), spread[first]
    of = np.repeat(group, length)
    bits = np.uint64(int(word.max()).bit_length())
    pairs, order, first, pair = arrays.grouped(of.astype(np.uint64) << bits | word, np.arange(len(of)))
    counts = np.diff(np.append(np.uint64(0), np.cumsum(counts[order]))[np.append(first, len(order))])
    shorter, of = 10 ** (-steps[order[first]].astype(float) / STEPS), (pairs.astype(np.uint64) >> bits).astype(np.int64)
    seen = counts > 0
    without = (counts[seen] - 1.0 + model.weight * shorter[seen]) / (often[of[seen]] - 1 + model.weight)
    gain = np.bincount(of[seen], counts[seen] * np.log(without / shorter[seen]), len(often))
    answers = np.empty(len(order), np.int64)
    answers[order] = np.repeat(2 * counts.astype(np.int64) + (gain > 0)[of], pair)
    ends = np.cumsum([len(c[4]) for c in columns])
    rows = [(chunk, level, bucket, pack(own), 0, 0, None, None)
            for chunk, bucket, own in zip(asked["chunk"].to_pylist(), asked["bucket"].to_pylist(), np.split(answers, ends[:-1]), strict=True)]
    part = often >= model.often
    return table(ANSWERS, rows + [(None, level, None, None, 0, 0, *g) for g in zip(spread[part].view(np.int64).tolist(), gain[part].tolist(), strict=True)])


# ---- the model over all texts --------------------------------------------------------

def _answers_of(rows: pa.Table) -> dict[int, list[np.ndarray]]:
    """Each level's answers to one chunk, end to end in the order of its questions."""
    found: dict[int, list[list[np.ndarray]]] = {}
    for row in rows.sort_by([("level", "ascending"), ("bucket", "ascending")]).select(["level", "payload"]).to_pylist():
        found.setdefault(row["level"], []).append(unpack(row["payload"]))
    return {level: [np.concatenate(c).astype(np.int64) for c in zip(*columns, strict=True)] for level, columns in found.items()}


def text_scores(docs: DataFrame, is_training: str, model: Model = Model(), chunk_bytes: int = 6 << 20, shares: int = 2) -> DataFrame:
    """The logarithm, to base 10, of each whole text's probability under a tree learned from the training texts.

    ``is_training`` is a condition on ``doc_id``. Words are runs of other than
    white space, letters A-Z lower-cased; a text's end is a token too, so an
    empty or null text has one. Every row gives one row: ``doc_id``, ``train``,
    ``n_tokens``, ``n_known`` (tokens that occur in training texts),
    ``train_tokens``, ``base_score`` (by the words' own frequencies) and
    ``score``. Repeated rows count as often as they occur. The texts' chunks
    are kept in a table of the shared folder until the scores are written.

    The buckets are asked in ``shares``, one after the other, so that only one
    share's questions lie on disk at a time. More shares take less disk and more
    time, since the chunks are gone through once for each.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(F.expr(is_training), F.lit(False)).alias("train"))
    n = bucket_count(docs, bytes_per_bucket=chunk_bytes)
    asked = "bucket int, n_buckets int, chunk long, payload binary"
    total, frequent = (0, 0), np.empty(0, np.uint64)

    def visited(schema: str, level: int, total: tuple[int, int], frequent: np.ndarray, share: tuple[int, int] = (0, 1)) -> DataFrame:
        def run(chunk: pa.Table, answers: pa.Table) -> pa.Table:
            if not len(chunk):
                return table(schema, [])
            with arrays.reused_memory():
                found = visit(chunk["payload"][0].as_py(), _answers_of(answers), level, model, n, total, frequent, share)
            return table(schema, found if schema == SCORES else [(b, n, chunk["chunk"][0].as_py(), payload) for b, payload in found])

        answers = spark.table(f"{database}.answers").where(F.col("chunk").isNotNull() & (F.col("level") < level)).select("chunk", "level", "bucket", "payload")
        return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(run, schema)

    def answered(questions: DataFrame, level: int) -> DataFrame:
        def run(asked: pa.Table) -> pa.Table:
            with arrays.reused_memory():
                return run_answers(level, asked, model) if level else word_answers(asked)

        return questions.groupBy("bucket").applyInArrow(run, ANSWERS)

    database = scratch_database(spark, "texts")
    try:
        # tables in buckets by chunk: no later step moves the texts or the answers again
        rows.mapInArrow(chunker(model.depth, chunk_bytes), "chunk long, payload binary").write.bucketBy(n, "chunk").saveAsTable(f"{database}.chunks")
        spark.createDataFrame([], ANSWERS).write.bucketBy(n, "chunk").saveAsTable(f"{database}.answers")
        chunks = spark.table(f"{database}.chunks")
        for level in range(model.depth + 1):
            parts = shares if level else 1  # words alone are few
            for part in range(parts):
                answered(visited(asked, level, total, frequent, (part, parts)), level).repartition(n, "chunk").write.mode("append").bucketBy(n, "chunk").saveAsTable(f"{database}.answers")
                release_shuffles(spark)
            found = spark.table(f"{database}.answers").where(F.col("level") == level)
            if not level:
                total = tuple(found.select(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("kinds"), F.lit(0))).first())
            else:
                # few: at most one context for every `often` words of the training texts; decimals add up alike in any order
                gains = found.where("chunk is null").groupBy("context").agg(F.sum(F.col("gain").cast("decimal(38,9)")).alias("gain"))
                states = [c for c, in gains.where("gain > 0").select("context").collect()]
                frequent = np.append(frequent, np.array(states, np.int64).view(np.uint64))
        scores = visited(SCORES, model.depth + 1, total, frequent).groupBy("row", "doc_id", "train").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")])
        return materialize(scores.drop("row").withColumn("train_tokens", F.lit(total[0]).cast("long")))
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's score by a tree learned from nine tenths of them, and which were held out."""
    scores = text_scores(read_table(spark, folder, "documents"), "crc32(string(doc_id)) % 10 != 0")
    return scores.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
