"""The other corpus operators on small tables; all texts, labels and pages are made up for the test."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyrank.llm import decontamination, fingerprints, main_text, mixing, near_duplicates, shards, token_counts, toxicity
from tallyrank.llm.components import components

SCHEMA = "doc_id long, text string, source string, shard string"


def words(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randrange(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = [words(rng, rng.randrange(1, 120)) for _ in range(40)]
    texts += [texts[0], texts[1] + " end", texts[2].upper(), None, "", "   ", "long " * 4000]
    made = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "x") for i, t in enumerate(texts)]
    return [*made, made[4], (None, texts[5], None, None)]


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, rows):
    def shingles(text):
        own = (text or "").lower().split()
        return frozenset(tuple(own[i:i + 4]) for i in range(max(1, len(own) - 3))) if own else frozenset()
    sets = {r[0]: shingles(r[1]) for r in rows if r[0] is not None}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA), 4, 85).collect()
    assert len(found) == len(rows)
    assert all(r.component_id == component.get(r.doc_id) for r in found)
    assert all(r.n_shingles == len(sets[r.doc_id]) for r in found if r.doc_id is not None)
    kept = near_duplicates.one_of_each(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "source", "shard"]
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(set(component.values()))


def test_copies_that_share_80_percent_are_near_duplicates(spark):
    text = [f"w{i}" for i in range(100)]
    docs = [(1, " ".join(text)), (2, " ".join(text[:90] + ["x"] * 3 + text[:7])), (3, " ".join(text[:80] + text[:20]))]
    assert [r.doc_id for r in near_duplicates.one_of_each(spark.createDataFrame(docs, "doc_id long, text string")).orderBy("doc_id").collect()] == [1, 3]


def test_different_texts_under_one_id_are_told_apart(spark):
    one, two = (" ".join(f"{c}{i}" for i in range(50)) for c in "ab")
    docs = spark.createDataFrame([(1, one), (1, two), (1, two + " end"), (2, one + " end"), (3, two), (4, "c"), (4, "d")], "doc_id long, text string")
    kept = sorted((r.doc_id, r.text[0]) for r in near_duplicates.one_of_each(docs).collect())
    assert kept == [(1, "a"), (1, "b"), (4, "c"), (4, "d")]


def test_all_similar_sets_are_candidates():
    rng = np.random.default_rng(4)
    sets = []
    for size in [*range(1, 30), *range(30, 900, 29)]:
        one = rng.integers(0, 2**63, size).astype(np.uint64)
        for _ in range(4):
            gone = rng.integers(0, size // 5 + 1)
            sets.append(np.unique(np.append(one[gone:], rng.integers(0, 2**63, rng.integers(0, size // 5 + 1)).astype(np.uint64))))
    keys, maps, owner = near_duplicates.signatures(sets, 80)
    order = np.argsort(keys)
    linked = {frozenset(p) for p in zip(*(c.tolist() for c in near_duplicates.close(keys[order], maps[order], owner[order])), strict=True)}
    own = [set(s.tolist()) for s in sets]
    similar = {frozenset((i, j)) for i in range(len(own)) for j in range(i) if 100 * len(own[i] & own[j]) >= 80 * len(own[i] | own[j])}
    assert len(similar) > 50 and similar <= linked


def test_shards_have_equal_bytes_and_gapless_slots(spark, rows):
    rng = random.Random(1)
    more = [(i, words(rng, 30), "a", None) for i in range(100, 900)]
    found = shards.sharded(spark.createDataFrame(rows + more, SCHEMA), 4).toPandas()
    assert len(found) == len(rows) + len(more)
    size = found.groupby("shard")["size"].sum()
    assert size.max() - size.min() < 0.05 * size.mean()
    assert all(sorted(g) == list(range(len(g))) for _, g in found.groupby("shard")["slot"])
    assert (found.groupby("text_crc32")["shard"].nunique() == 1).all()
    assert shards.sharded(spark.createDataFrame([], SCHEMA)).count() == 0


def test_the_mix_meets_its_targets(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mixing.planned(docs).toPandas()
    assert len(found) == len(rows)
    taken = found["size"] * found["parts"].map(len)
    assert (taken <= 3 * found["size"]).all()
    for _, own in found.groupby(found["source"].fillna("?")):
        assert abs(taken[own.index].sum() - own["target"].iloc[0]) <= own["size"].max()
    assert mixing.targets([100, 10, 10], [1, 5, 5]) == [60, 30, 30]
    mix = mixing.mixed(docs)
    assert mix.count() == found["parts"].map(len).sum() and mix.exceptAll(mixing.mixed(docs)).count() == 0
    quotas = np.array([5, 0, 9])
    assert (mixing.split(quotas, 5, np.random.default_rng(1)).sum(0) == quotas).all()


def test_token_counts_at_every_prefix(spark):
    from sentencepiece import SentencePieceProcessor
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoder, prefixes = SentencePieceProcessor(model_file=model), token_counts.PrefixCounter(model)
    for text in ("", " ", "a  b ", "the\tcat <s> sat\n\n on ▁ it 😀 é", "   x"):
        for n in range(len(text) + 1):
            assert prefixes.prefix(text, n) == len(encoder.encode(text[:n]))
    found = token_counts.with_token_counts(spark.createDataFrame([(1, "one two three"), (2, None)], "doc_id long, text string"), model, 2).collect()
    assert [(r.n_tokens, r.fitting_chars) for r in found] == [(3, 7), (0, 0)]


def test_fingerprints_notice_half_a_text(spark, rows):
    found = fingerprints.compared_with_edits(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    text = {r[0]: r[1] or "" for r in rows}
    prints = {}
    for r in found:
        assert prints.setdefault(text[r.doc_id] if r.doc_id is not None else rows[-1][1], r.fingerprint) == r.fingerprint
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        if 10 < (r.doc_id or 0) < 39:
            own, after = text[r.doc_id], text[r.doc_id + 1]
            assert r.edited == own[:len(own) - len(own) // 2] + after[:len(own) // 2]
            assert len(own) < 300 or r.near_edited > 0.2 > r.near_next
    assert fingerprints.compared_with_edits(spark.createDataFrame([], SCHEMA)).count() == 0


def test_benchmark_texts_are_found_with_a_few_edits(spark):
    rng = random.Random(9)
    item = words(rng, 40)
    edited = item[:50] + "q" + item[52:120] + item[122:]
    docs = [(1, words(rng, 60) + item.upper() + "!"), (2, words(rng, 300)), (3, edited), (4, None), (5, item[:len(item) // 2]), (6, item)]
    docs = spark.createDataFrame([(*d, 7) for d in docs], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(10, item), (11, None), (12, "tiny")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, benchmark).collect()) == [(1, 10), (3, 10), (6, 10)]
    assert sorted(r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()) == [2, 4, 5]


def test_short_benchmark_texts_are_found_with_every_allowed_edit(spark):
    items = ["abcdefghijklmnopqrstuvwxyz01234"[:n] for n in (12, 22, 31)]
    edited = ["abcdef9hijkl", "abcdefg9ijklmn9pqrstuv", "abcdefg9ijklmno9qrstuvw9yz01234"]
    docs = spark.createDataFrame([(i, f"00 {t} 77") for i, t in enumerate(edited)] + [(9, "nothing of the kind")], "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, benchmark).collect()}
    assert {(0, 0), (1, 1), (2, 2)} <= found and all(d != 9 for d, _ in found)
    assert [r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()] == [9]


def test_toxicity_knows_unseen_misspellings(spark):
    rng = random.Random(2)
    docs = [(i, words(rng, 50) + (" you nastyfool " if i % 3 == 0 else " ") + words(rng, 50)) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)] + [(None, 1), (9999, 1), (1, None)], "doc_id long, toxic int")
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    model = toxicity.learned(docs, labels)
    held = toxicity.with_toxicity(docs, model).where(F.expr("crc32(string(doc_id)) % 3 = 1")).collect()
    assert np.mean([(r.score >= 0.7) == (r.doc_id % 3 == 0) for r in held]) > 0.95
    more = spark.createDataFrame([(1, "a nastyfoool"), (2, "a bcd"), (3, None), (4, "")], "doc_id long, text string")
    assert [r.score >= 0.7 for r in toxicity.with_toxicity(more, model).collect()] == [True, False, False, False]
    calm = "".join(words(rng, 40).split())
    late = spark.createDataFrame([(1, calm), (2, calm + "nastyfool")], "doc_id long, text string")
    assert [r.score >= 0.7 for r in toxicity.with_toxicity(late, model).collect()] == [False, True]


def test_pages_give_their_article():
    known = main_text.weights([])
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href=/>Home</a></nav>
        <div class="cookie-notice">We use cookies</div><div><h1>A &amp; B</h1><p>First <b>bo</b>ld<br>line.<p>Second,  with
        many words to read.</p><aside>Buy this</aside><p>Last one here.</p></div><section id="comments"><p>Nice!</p></section><footer>(c)</footer>"""
    assert main_text.main_text(page, known) == "A & B First bold line. Second, with many words to read. Last one here."
    assert main_text.main_text("", known) == "" and main_text.main_text("<nav>x</nav><", known) in ("", "<")


def test_components_join_long_chains_and_hubs(spark):
    chain, hub = [(i + 1, i) for i in range(100, 160)], [(i, 500) for i in range(501, 560)]
    rows = [*chain, *hub, (160, 100), (7, 7), (900, 559)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(rows, "a long, b long").repartition(7)).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 500 for i in [*range(500, 560), 900]}}
