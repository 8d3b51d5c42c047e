"""Hard negatives against a comparison of all rows; all vectors are made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyrank.llm.hard_negatives import Index, hard_negatives, whole_numbers

SCHEMA = "vec_id long, label int, embedding array<float>, id string"


def expected(rows, positives=5, negatives=10):
    kept = [(i, label, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int)) for i, label, v, _ in rows
            if label is not None and v and None not in v and np.isfinite(v).all()]
    out = set()
    for anchor, own, a in kept:
        if anchor % 5 == 0:
            scored = sorted((-int(a @ v), i, label) for i, label, v in kept if i != anchor)
            for ps, positive in [(-s, i) for s, i, label in scored if label == own][:positives]:
                fit = [(-s, i) for s, i, label in scored if label != own and 30 * ps <= -100 * s <= 90 * ps][:negatives]
                out |= {(anchor, positive, rank, i, ps, s) for rank, (s, i) in enumerate(fit, 1)}
    return out


@pytest.mark.parametrize("n, width, spread", [(300, 24, 1.0), (1500, 40, 0.3)])
def test_negatives_equal_those_of_a_full_comparison(spark, n, width, spread):
    rng = np.random.default_rng(n)
    vectors = rng.normal(0, 0.2, (n, width)) * np.linspace(1, spread, width)
    vectors[7:12] = vectors[5]
    vectors[20] = 0
    rows = [(i, int(rng.integers(4)), v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(n + 5, None, rows[0][2], "x"), (n + 10, 1, None, "x"), (n + 15, 1, [None] * width, "x"), (n + 20, 1, [float("nan")] * width, None), (n + 25, 1, [float("inf")] * width, "x"), (n + 30, 1, [], "x")]
    df = spark.createDataFrame([*rows, rows[3]], SCHEMA).withColumn("vector", whole_numbers())
    found = hard_negatives(df, F.col("vec_id") % 5 == 0).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == expected(rows)


def test_pairs_given_up_early_are_those_below_the_threshold():
    rng = np.random.default_rng(1)
    vectors = np.round(rng.normal(0, 50, (400, 50)) * np.geomspace(1, 0.01, 50))
    index = Index(np.arange(400), np.zeros(400), vectors)
    scores = vectors[:30] @ vectors.T
    least = np.quantile(scores, 0.97, axis=1)
    a, v, score = index.above(vectors[:30], least)
    assert set(zip(a, v, score, strict=True)) == {(a, v, scores[a, v]) for a, v in zip(*np.nonzero(scores >= least[:, None]), strict=True)}


def test_no_rows(spark):
    df = spark.createDataFrame([], SCHEMA).withColumn("vector", whole_numbers())
    assert hard_negatives(df, F.lit(True)).count() == 0
