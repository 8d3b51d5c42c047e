"""Factor model, latent similarity and spectrum jobs, checked against dense
numpy computations and held-out error."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tallyrank.operators import factors
from tallyrank.plans import item_lists
from tallyrank.sources.tables import Tables

USER = ["site_id", "account"]


def dense_matrix(df, user_cols, item="game_id", value="value"):
    pdf = df.toPandas()
    users = sorted(set(map(tuple, pdf[user_cols].itertuples(index=False))))
    items = sorted(pdf[item].unique())
    x = np.zeros((len(users), len(items)))
    ui = {u: i for i, u in enumerate(users)}
    ii = {g: i for i, g in enumerate(items)}
    for row in pdf.itertuples(index=False):
        r = row._asdict()
        x[ui[tuple(r[c] for c in user_cols)], ii[r[item]]] += float(r[value])
    return x, items


def test_truncated_svd_and_energy_rank_match_numpy(spark):
    folder = data_dir("sf0.001")
    x, _ = dense_matrix(item_lists.matrix_of(Tables(spark, folder)), ["site_code", "member_id"])
    s = np.linalg.svd(x, compute_uv=False)
    s = s[s > s[0] * 1e-9]
    got = [r["sigma"] for r in item_lists.truncated_svd(spark, folder).orderBy("rank").collect()]
    assert np.allclose(got, s[:20], rtol=1e-6)
    e = item_lists.energy_rank(spark, folder).first()
    total = float((x ** 2).sum())
    cum = np.cumsum(s ** 2)
    k = int(np.argmax(cum >= 0.9 * total - 1e-9 * total) + 1)
    assert e["k"] == k and e["total_energy"] == pytest.approx(total)
    assert e["share_at_k"] == pytest.approx(cum[k - 1] / total)


@pytest.mark.parametrize("cosine, k", [(False, 4), (True, 4), (False, None)])
def test_top_k_by_dot_is_the_same_for_any_tile_size(spark, cosine, k):
    rng = np.random.default_rng(11)
    q = rng.normal(size=(60, 5))
    t = rng.normal(size=(230, 5)) * rng.geometric(0.2, 230)[:, None]
    t[50:60] = t[40]  # ties go to the lower id
    add = np.zeros(230) if cosine else rng.normal(size=230).round(1)
    add[50:60] = add[40]
    qdf = spark.createDataFrame([(i, f"u{i}", v) for i, v in enumerate(q.tolist())], "qid int, name string, v array<double>")
    tdf = spark.createDataFrame([(j, v, b) for j, (v, b) in enumerate(zip(t.tolist(), add.tolist()))], "gid int, v array<double>, b double")
    scores = q @ t.T + add
    if cosine:
        scores = scores / np.linalg.norm(q, axis=1)[:, None] / np.linalg.norm(t, axis=1)
    want = {(i, f"u{i}", j) for i in range(60) for j in sorted((j for j in range(230) if j != i), key=lambda j: (-scores[i, j].round(9), j))[:k]}
    for rows in (1000, 50):
        got = factors.top_k_by_dot(qdf, ["qid", "name"], "v", tdf, "gid", "v", k, target_add="b", skip_self_col="qid", cosine=cosine, tile_rows=rows).collect()
        assert len(got) == len(want) and {(r["qid"], r["name"], r["gid"]) for r in got} == want
        assert all(r["score"] == pytest.approx(scores[r["qid"], r["gid"]], abs=1e-8) for r in got)


def test_a_tile_stops_when_norms_rule_out_the_rest():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 8)) * np.geomspace(1, 0.001, 3000)[:, None]
    tile = factors.Tile(np.arange(3000), vectors, np.zeros(3000), 5, False)
    queries = rng.normal(size=(20, 8))
    query, ids, _ = tile.best(queries, np.full(20, -1), slice_rows=100)
    assert {(q, i) for q, i in zip(query, ids)} == {(q, i) for q in range(20) for i in np.argsort(-(queries[q] @ vectors.T))[:5]}


def test_latent_cosine_equals_cosine_of_predicted_columns(spark):
    rng = np.random.default_rng(5)
    p = rng.normal(size=(60, 4))
    qv = rng.normal(size=(9, 4))
    qv[4] = 0.0  # a game whose predicted column is all zero gets no rows
    users = spark.createDataFrame([(1, f"u{i}", i, 0.0, [float(v) for v in row]) for i, row in enumerate(p)],
                                  "site_id int, account string, user_idx int, bias double, factors array<double>")
    games = spark.createDataFrame([(g, 0.0, [float(v) for v in row]) for g, row in enumerate(qv)],
                                  "game_id int, bias double, factors array<double>")
    model = factors.FactorModel(0.0, users, games, ("site_id", "account"), "game_id", 4)
    got = {(r["game_id"], r["neighbor_id"]): r["sim"] for r in factors.latent_item_cosine(model).collect()}
    cols = p @ qv.T
    norms = np.linalg.norm(cols, axis=0)
    for i in range(9):
        for j in range(9):
            if i == j or norms[i] == 0 or norms[j] == 0:
                assert (i, j) not in got
            else:
                assert got[(i, j)] == pytest.approx(cols[:, i] @ cols[:, j] / (norms[i] * norms[j]), abs=1e-9)


def test_split_users_laws(spark):
    from tallyrank.plans import training
    a = training.split_users(spark, data_dir("sf0.001")).toPandas()
    b = training.split_users(spark, data_dir("sf0.001")).toPandas()
    assert a.equals(b)
    assert set(a["split"]) <= {"train", "validation", "test"}
    assert not a.duplicated(["site_code", "member_id"]).any()
    sub = training.split_users(spark, data_dir("odd")).toPandas()
    both = sub.merge(a, on=["site_code", "member_id"], suffixes=("_o", "_s"))
    assert len(both) > 0 and (both["split_o"] == both["split_s"]).all()


def test_cosine_distance_is_one_minus_cosine(spark):
    folder = data_dir("sf0.001")
    dist = item_lists.item_distance(spark, folder)
    sim = item_lists.item_cosine(spark, folder).withColumnRenamed("neighbor_id", "other_id")
    both = dist.join(sim, ["game_id", "other_id"], "left")
    bad = both.filter(F.abs(F.col("cosine_distance") - (1 - F.coalesce(F.col("sim"), F.lit(0.0)))) > 1e-9)
    assert both.count() == dist.count() > 0
    assert bad.count() == 0


def test_factors_predict_held_out_ratings_better_than_biases(spark):
    rng = np.random.default_rng(4)
    taste, kind = rng.normal(size=(80, 2)), rng.normal(size=(40, 2))
    ratings = [(1, f"u{u}", g, float(0.5 + 0.02 * taste[u] @ kind[g] + 0.001 * rng.normal())) for u in range(80) for g in range(40)]
    held = rng.random(len(ratings)) < 0.2
    schema = "site_id int, account string, game_id int, score double"
    model = factors.fit_biased_factors(spark.createDataFrame([r for r, h in zip(ratings, held) if not h], schema), USER, rank=4, max_iter=10)
    test = factors.predict(model, spark.createDataFrame([r for r, h in zip(ratings, held) if h], schema))
    test = test.join(model.users.select(*USER, F.col("bias").alias("_bu")), USER).join(model.games.select("game_id", F.col("bias").alias("_bi")), "game_id")
    err = test.select(F.avg((F.col("prediction") - F.col("score")) ** 2).alias("model"),
                      F.avg((F.col("_bu") + F.col("_bi") + model.mean - F.col("score")) ** 2).alias("biases")).first()
    assert err["model"] < 0.5 * err["biases"]
