"""Toxicity from subword bags: a linear softmax over averaged character n-gram vectors.

Every word is a bag of its character n-grams. Their vectors are averaged and
a linear softmax reads the average; vectors and softmax are trained together.
A misspelling that training never saw shares most of its n-grams with a word
that it did see. One insult makes a long text toxic, so a text's odds are those
of its words added up, not of their average. For the same reason a very long
run of letters, as in text without spaces, is read as many overlapping words.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import arrays
from .documents import read_table

_WORD = re.compile(r"[^\W\d_]+")
_SCORES = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])
#: Lengths of the n-grams; words are read with < before and > behind them.
SIZES = (3, 4, 5, 6)
#: Runs of more letters are read in windows of so many, each begun halfway through the one before.
LONGEST, WINDOW = 40, 20


class Subwords(NamedTuple):
    """What remains of a trained model for scoring: each hashed n-gram's share in the log odds, and their offset."""

    weights: np.ndarray
    offset: float


def ngrams(words: list[str], n_hashes: int) -> tuple[np.ndarray, np.ndarray]:
    """Word index and hashed n-gram of every n-gram of the words; each word has at least one."""
    codes = np.frombuffer("".join(f"<{w}>" for w in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = np.fromiter((len(w) + 2 for w in words), np.int64, len(words))
    of, values = np.repeat(np.arange(len(words)), lengths), arrays.mixed(codes, 3)
    word, gram = [], []
    for size in SIZES:
        at = np.flatnonzero(of[size - 1:] == of[:max(0, len(of) - size + 1)])
        word.append(of[at])
        gram.append(arrays.slice_hashes(values, at, at + size) % np.uint64(n_hashes))
    return np.concatenate(word), np.concatenate(gram).astype(np.int64)


def ngram_words(lengths: np.ndarray) -> np.ndarray:
    """The word indexes that ``ngrams`` gives for words of these lengths."""
    return np.concatenate([np.repeat(np.arange(len(lengths)), np.maximum(0, lengths + 3 - size)) for size in SIZES])


def split(run: str) -> list[str]:
    """The run of letters itself, or its windows if it is too long for a word."""
    return [run] if len(run) <= LONGEST else [run[i:i + WINDOW] for i in range(0, len(run) - WINDOW // 2, WINDOW // 2)]


def distinct_words(texts: Iterable[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """All words, and of each text its distinct words as pairs of text and word index."""
    index: dict[str, int] = {}
    text, word = [], []
    for i, t in enumerate(texts):
        found = set(_WORD.findall((t or "").lower()))
        if found and max(map(len, found)) > LONGEST:
            found = {w for run in found for w in split(run)}
        own = [index.setdefault(w, len(index)) for w in found]
        text.append(np.full(len(own), i))
        word.append(np.array(own, np.int64))
    return list(index), np.concatenate(text), np.concatenate(word)


def fit(texts: list[str], labels: np.ndarray, n_hashes: int = 1 << 16, size: int = 4, steps: int = 300, batch: int = 60, rate: float = 0.05) -> Subwords:
    """Trains n-gram vectors and softmax together by Adam on the log loss of the texts' odds, a batch of texts at a time."""
    rng = np.random.default_rng(11)
    order = rng.permutation(len(texts))
    batches = []
    for i in range(0, len(texts), batch):
        own = order[i:i + batch]
        words, text, word = distinct_words([texts[j] for j in own])
        if words:
            # all batches are held at once: each n-gram's hash in few bytes, its word told by the words' lengths
            gram = ngrams(words, n_hashes)[1].astype(np.min_scalar_type(n_hashes - 1))
            batches.append((labels[own], text.astype(np.int32), word.astype(np.int32), np.array([len(w) for w in words]), gram))
    vectors = rng.normal(0, 0.3, (n_hashes, size))
    softmax = np.append(rng.normal(0, 0.3, size), -6.0)
    state = [[np.zeros_like(p), np.zeros_like(p)] for p in (vectors, softmax)]
    for step in range(1, steps + 1 if batches else 1):
        label, text, word, lengths, gram = batches[step % len(batches)]
        of = ngram_words(lengths)
        share = 1 / np.bincount(of, minlength=len(lengths))
        bags = np.stack([np.bincount(of, vectors[gram, k]) for k in range(size)], 1) * share[:, None]
        odds = np.exp(np.clip(bags @ softmax[:-1] + softmax[-1], -30, 30))
        total = np.bincount(text, odds[word], len(label)) + 1e-12
        error = (total / (1 + total) - label) / len(label)
        pull = np.bincount(word, (error / total)[text], len(share)) * odds
        slopes = (np.outer(np.bincount(gram, (pull * share)[of], n_hashes), softmax[:-1]) + 1e-6 * vectors, np.append(pull @ bags, pull.sum()))
        for value, slope, (mean, square) in zip((vectors, softmax), slopes, state, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value -= rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return Subwords((vectors @ softmax[:-1]).astype(np.float32), float(softmax[-1]))


def learned(docs: DataFrame, labels: DataFrame, most: int = 3000) -> Subwords:
    """A model from up to ``most`` toxic and as many other labelled documents.

    They are chosen by a hash of ``doc_id``. Documents where crc32(doc_id) mod 3
    is 1 are held out. Labels without a document, or null, don't count; of
    several labels for one document the highest does.
    """
    known = labels.where("crc32(string(doc_id)) % 3 != 1").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).where("toxic is not null")
    known = known.join(docs.select("doc_id"), "doc_id", "left_semi")
    chosen = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for c in (1, 0)]
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").toArrow().sort_by("doc_id")
    labels = np.array(sample["toxic"].to_pylist(), float)
    if len(set(labels.tolist())) < 2:
        return Subwords(np.zeros(1, np.float32), -30.0 if not labels.any() else 0.0)
    texts = sample["text"].to_pylist()
    del sample
    model = fit(texts, labels)
    del texts
    arrays.trim_memory()
    return model


def scores(texts: pa.Array, model: Subwords) -> np.ndarray:
    words, text, word = distinct_words(texts.to_pylist())
    total = np.zeros(len(texts))
    if words:
        of, gram = ngrams(words, len(model.weights))
        mean = np.bincount(of, model.weights[gram], len(words)) / np.bincount(of, minlength=len(words))
        total = np.bincount(text, np.exp(np.clip(mean + model.offset, -30, 30))[word], len(texts))
    return total / (1 + total)


def with_toxicity(docs: DataFrame, model: Subwords) -> DataFrame:
    """``doc_id`` and ``score`` between 0 and 1 of every row; a text without words, or null, scores 0."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in arrays.pieces(batch, "text", 4 << 20):
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(scores(piece.column("text"), model))], schema=_SCORES)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: Subwords, limit: float = 0.7) -> DataFrame:
    """The rows, with all their columns, whose text scores below ``limit``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays.return_memory()
        for batch in batches:
            for piece in arrays.pieces(batch, "text", 4 << 20):
                yield piece.filter(pa.array(scores(piece.column("text"), model) < limit))

    return docs.mapInArrow(run, docs.schema)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The score of every document, learned from the labels that aren't held out; 0.7 or more counts as toxic."""
    docs = read_table(spark, folder, "documents")
    scores = with_toxicity(docs, learned(docs, read_table(spark, folder, "labels")))
    return scores.selectExpr("doc_id", "coalesce(crc32(string(doc_id)) % 3 = 1, false) held_out", "score", "int(score >= 0.7) predicted")
