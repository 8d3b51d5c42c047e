"""Memory that training a toxicity model takes; all texts are made up for the test."""

import random
import tracemalloc

import numpy as np

from tallyrank.llm import toxicity


def test_training_holds_few_bytes_for_each_ngram():
    rng = random.Random(4)
    texts = [" ".join("".join(rng.choices("abcdefghij", k=8)) for _ in range(200)) for _ in range(300)]
    words = sorted({w for t in texts for w in t.split()})
    of, _ = toxicity.ngrams(words, 1 << 16)
    assert (toxicity.ngram_words(np.array([len(w) for w in words])) == of).all()
    tracemalloc.start()
    toxicity.fit(texts, np.arange(300) % 2 * 1.0, size=1, steps=1, batch=10)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 * len(of)
