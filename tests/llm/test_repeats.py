"""Repeated passages and strings against plain counting; all texts are made up for the test."""

import random

from tallyrank.llm.repeated_bytes import without_repeated_strings
from tallyrank.llm.repeated_words import without_repeated_passages

SCHEMA = "doc_id long, text string, size int"


def corpus():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcé") for _ in range(rng.randrange(1, 6)))
    passage = " ".join(word() for _ in range(60))
    texts = [" ".join(word() for _ in range(rng.randrange(200))) for _ in range(12)]
    texts = [t[:i * 9] + " " + passage + "\n" + t[i * 9:] if i % 2 else t for i, t in enumerate(texts)]
    texts += [texts[3], None, "", " \t ", "ab " * 500, "x" * 1200, passage]
    rows = [(i, t, 0) for i, t in enumerate(texts)]
    return [*rows, rows[1]]


def test_passages_that_occur_earlier_go(spark):
    rows = corpus()
    seen, expected = set(), {}
    for doc_id, text, _ in rows[:-1]:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        expected[doc_id] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    found = without_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(found) == len(rows)
    assert all((r.n_words, r.n_removed, r.kept) == expected[r.doc_id] for r in found)


def test_strings_that_occur_twice_go(spark):
    rows = corpus()
    places = {}
    for doc_id, text, _ in rows[:-1]:
        data = (text or "").encode()
        for i in range(len(data) - 199):
            places.setdefault(data[i:i + 200], []).append((doc_id, i))
    gone = {}
    for found in places.values():
        for doc_id, i in found if len(found) > 1 else ():
            gone.setdefault(doc_id, set()).update(range(i, i + 200))
    found = without_repeated_strings(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(found) == len(rows)
    for r in found:
        own, data = gone.get(r.doc_id, set()), (rows[r.doc_id][1] or "").encode()
        assert (r.n_bytes, r.n_removed) == (len(data), len(own))
        assert r.n_spans == sum(i - 1 not in own for i in own)
        assert bytes(r.kept) == bytes(b for i, b in enumerate(data) if i not in own)


def test_no_documents_and_no_ids(spark):
    for operator in (without_repeated_passages, without_repeated_strings):
        assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
        text = " ".join(map(str, range(100)))
        found = operator(spark.createDataFrame([(None, text, 1), (None, text + " x", 1)], SCHEMA)).collect()
        assert len(found) == 2 and any(r.n_removed for r in found)
