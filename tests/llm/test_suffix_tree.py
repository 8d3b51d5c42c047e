"""Suffix tree scores against a tree grown word by word; all texts are made up for the test."""

import math
import random
import resource
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyrank.llm import arrays, suffix_tree
from tallyrank.llm.suffix_tree import STEPS, Model, text_scores

SCHEMA = "doc_id long, text string, row string, train string"


def slow_scores(docs, model):
    """The same model with dictionaries: every state's next words, longer contexts after shorter ones."""
    split = {i: [*(text or "").lower().split(), None] for i, text in docs}
    learned = [words for i, words in split.items() if i % 5]
    words = Counter(w for own in learned for w in own)
    total = sum(words.values())
    after = defaultdict(Counter)
    for own in learned:
        for i, w in enumerate(own):
            for n in range(1, min(i, model.depth) + 1):
                after[tuple(own[i - n:i])][w] += 1
    states = set()

    def chance(context, w, longest):
        p = (words[w] + model.floor) / (total + model.floor * (len(words) + 1))
        for n in range(1, longest + 1):
            if (state := context[len(context) - n:]) in states:
                p = (after[state][w] + model.weight * p) / (after[state].total() + model.weight)
        return p

    for n in range(1, model.depth + 1):
        for context, following in after.items():
            seen = following.total()
            if len(context) == n and seen >= model.least:
                gain = 0
                for w, c in following.items():
                    p = 10 ** (-round(-STEPS * math.log10(chance(context, w, n - 1))) / STEPS)
                    gain += c * math.log((c - 1 + model.weight * p) / (seen - 1 + model.weight) / p)
                if gain > 0:
                    states.add(context)
    return {i: (len(own), sum(w in words for w in own), total, sum(math.log10(chance((), w, 0)) for w in own),
                sum(math.log10(chance(tuple(own[max(0, j - model.depth):j]), w, min(j, model.depth))) for j, w in enumerate(own)))
            for i, own in split.items()}, states


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(2)
    follows = {c: rng.sample("abcdefghijkl", 3) for c in "abcdefghijkl"}
    texts = []
    for _ in range(60):
        text = [rng.choice("abcdefghijkl")]
        for _ in range(rng.randrange(80)):
            text.append(rng.choice(follows.get(text[-1].lower(), "ab")) if rng.random() < 0.8 else rng.choice("ABCDEFGHIJKLMNOP"))
        texts.append(" ".join(text))
    texts += [None, "", " \n ", texts[1], "é" * 400 + " a b c " * 200]
    return list(enumerate(texts))


@pytest.mark.parametrize("model, chunk_bytes", [(Model(weight=5.0), 1 << 20), (Model(depth=3, least=2, weight=5.0, often=40), 300)])
def test_scores_equal_those_of_a_tree_grown_word_by_word(spark, docs, model, chunk_bytes):
    expected, states = slow_scores(docs, model)
    assert {len(s) for s in states} == set(range(1, model.depth + 1))
    df = spark.createDataFrame([(*d, "x", "y") for d in docs], SCHEMA)
    found = text_scores(df, "doc_id % 5 != 0", model, chunk_bytes).collect()
    assert sorted(r.doc_id for r in found) == sorted(expected)
    for r in found:
        assert r.train == (r.doc_id % 5 != 0)
        assert (r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) == pytest.approx(expected[r.doc_id])
    held = [r for r in found if not r.train]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_only_a_share_of_the_questions_lies_on_disk_at_a_time(spark, docs, monkeypatch):
    df = spark.createDataFrame([(*d, "x", "y") for d in docs], SCHEMA)
    model, rounds = Model(least=2, weight=5.0, often=40), []
    monkeypatch.setattr(suffix_tree, "release_shuffles", lambda _: rounds.append(1))
    scores = []
    for shares in (1, 3):
        found = text_scores(df, "doc_id % 5 != 0", model, 300, shares=shares).collect()
        scores.append([r.score for r in sorted(found, key=lambda r: r.doc_id)])
    assert scores[0] == pytest.approx(scores[1])
    assert len(rounds) == (1 + model.depth) + (1 + 3 * model.depth)
    asked = [{b for b, _ in suffix_tree.questions((i, 3), np.repeat(np.arange(10), 2))} for i in range(3)]
    assert asked == [{0, 3, 6, 9}, {1, 4, 7}, {2, 5, 8}]


def test_rows_without_an_id_or_training_texts(spark):
    df = spark.createDataFrame([(None, "a b", None, None), (5, "a", None, None), (5, "a", None, None)], SCHEMA)
    found = sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.score) for r in text_scores(df, "doc_id % 5 != 0").collect())
    assert found == [(0, 3, 0, 0.0), (5, 2, 0, 0.0), (5, 2, 0, 0.0)]
    assert text_scores(df.limit(0), "true").count() == 0


def test_short_lived_arrays_reuse_memory():
    before = resource.getrusage(resource.RUSAGE_SELF).ru_minflt
    with arrays.reused_memory():
        for _ in range(100):
            np.ones(1 << 18)
    pages = (8 << 18) // resource.getpagesize()
    assert resource.getrusage(resource.RUSAGE_SELF).ru_minflt - before < 10 * pages


@pytest.mark.parametrize("top", [0, 2**62])
def test_items_grouped_by_short_and_long_keys(top):
    keys, items = np.array([7, 3, top + 9, 3, 7, 3]), np.array([0, 2, 3, 5, 8, 9])
    found = arrays.grouped(keys, items)
    assert [f.tolist() for f in found] == [[3, 7, top + 9], [2, 5, 9, 0, 8, 3], [0, 3, 5], [3, 2, 1]]
    assert [len(f) for f in arrays.grouped(keys[:0], items[:0])] == [0, 0, 0, 0]
