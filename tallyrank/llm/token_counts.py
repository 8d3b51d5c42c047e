"""Token counts by prefix, for texts that a sentencepiece BPE model will read.

No piece of such a model goes on past a word's end, so the tokens of a prefix
that ends with a word are those of the prefix one word shorter, plus the
word's. This recurrence gives the exact count at every prefix in one pass;
cutting a text to a budget then needs no second encoding.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from . import arrays
from .documents import read_table

_WORD = re.compile(" +[^ ]+| +")
_COUNTS = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64()), ("fitting_chars", pa.int64())])


class PrefixCounter(dict):
    """Tokens of each word, encoded once, and of each prefix of a text.

    A word here has the spaces before it. The dictionary holds the words met so
    far, up to ``most`` of them.
    """

    def __init__(self, model: str | bytes, most: int = 200_000):
        from sentencepiece import SentencePieceProcessor
        self.encoder = SentencePieceProcessor(model_proto=model) if isinstance(model, bytes) else SentencePieceProcessor(model_file=model)
        self.most = most
        if any("▁" in self.encoder.id_to_piece(i).lstrip("▁") for i in range(len(self.encoder))):
            raise ValueError("the model has pieces that reach over a word's end")

    def __missing__(self, word: str) -> int:
        # the encoder itself puts one space before what it reads, unless that is empty
        n = len(self.encoder.encode(word[1:])) if len(word) > 1 else 1
        if len(word) < 64:
            if len(self) >= self.most:
                self.clear()
            self[word] = n
        return n

    def words(self, text: str) -> list[str]:
        return _WORD.findall(" " + text.replace("▁", " ")) if text else []

    def table(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Code points and tokens of each prefix that ends with a word; the last is the whole text."""
        words = self.words(text)
        lengths = np.cumsum(np.fromiter(map(len, words), np.int64, len(words))) - 1
        return lengths, np.cumsum(np.fromiter(map(self.__getitem__, words), np.int64, len(words)))

    def prefix(self, text: str, n_chars: int) -> int:
        """Tokens of the first ``n_chars`` code points: a table entry, plus those of one cut word."""
        lengths, counts = self.table(text)
        i = int(np.searchsorted(lengths, n_chars, side="right"))
        whole, at = (int(counts[i - 1]), int(lengths[i - 1])) if i else (0, -1)
        rest = (" " + text.replace("▁", " "))[at + 1:n_chars + 1]
        return whole + (self[rest] if rest and n_chars else 0)


def counter(model: bytes, limit: int):
    """A function for ``mapInArrow``: counts of each text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefixes = PrefixCounter(model)
        for batch in batches:
            for piece in arrays.pieces(batch, "text", 8 << 20):
                rows = []
                for doc_id, text in zip(piece.column("doc_id").to_pylist(), piece.column("text").to_pylist(), strict=True):
                    lengths, counts = prefixes.table(text or "")
                    fit = int(np.searchsorted(counts, limit, side="right"))
                    rows.append((doc_id, len((text or "").encode()), int(counts[-1]) if len(counts) else 0, int(lengths[fit - 1]) if fit else 0))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _COUNTS, strict=True)], schema=_COUNTS)

    return run


def with_token_counts(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """``n_bytes`` and ``n_tokens`` of each whole text, and the code points of its longest prefix of whole words within ``limit`` tokens.

    ``model_file`` is read where the job starts and sent to the tasks. A null
    text is empty and has no tokens. Every input row gives one row.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    return docs.mapInArrow(counter(model, limit), "doc_id long, n_bytes long, n_tokens long, fitting_chars long")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document for the 32k piece model in ``$TOKENIZER_DIR``, and which exceed 4096."""
    counts = with_token_counts(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return counts.selectExpr("doc_id", "n_bytes", "n_tokens", "n_tokens > 4096 over_limit", "fitting_chars")
