"""Operator behaviour on small rows built here, including awkward ones:
single-item users, zero and negative values, repeated rows, ties, nulls."""

import datetime as dt
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyrank.functions.hashing import stable_bucket
from tallyrank.operators import activity, lists, metrics
from tallyrank.operators.indexing import dense_index

USER = ["site_id", "account"]


def brute_pairs(cells):
    by_user = {}
    for u, i, v in cells:
        by_user.setdefault(u, {})
        by_user[u][i] = by_user[u].get(i, 0.0) + v
    out = {}
    for items in by_user.values():
        for a, b in itertools.combinations(sorted(items), 2):
            d, m, n = out.get((a, b), (0.0, 0.0, 0))
            out[(a, b)] = (d + items[a] * items[b], m + min(items[a], items[b]), n + 1)
    return out


def test_in_list_auc_counts_hits_above_each_miss(spark):
    rows = [(1, "u", 1, 10, True), (1, "u", 2, 11, False), (1, "u", 3, 12, True), (1, "u", 4, 13, False),
            (1, "all", 1, 10, True), (1, "none", 1, 10, False)]
    df = spark.createDataFrame(rows, "site_id int, account string, rank int, game_id int, hit boolean")
    got = {r["account"]: r["auc"] for r in metrics.in_list_auc(df, USER).collect()}
    assert got == {"u": 0.75, "all": 1.0, "none": 0.0}


def test_graded_top_averages_tied_positions(spark):
    rows = [(1, "u", 1, 9.0), (1, "u", 2, 5.0), (1, "u", 3, 5.0), (1, "u", 4, 1.0)]
    df = spark.createDataFrame(rows, "site_id int, account string, game_id int, amount double")
    got = {r["game_id"]: r["grade"] for r in metrics.graded_top(df, USER, "amount", 12).collect()}
    assert got == {1: 1.0, 2: 2.5, 3: 2.5, 4: 4.0}
    got = {r["game_id"]: r["grade"] for r in metrics.graded_top(df, USER, "amount", 12, "descending").collect()}
    assert got == {1: 12.0, 2: 10.5, 3: 10.5, 4: 9.0}


def test_ndcg_against_listed_or_all_games(spark):
    listed = spark.createDataFrame([(1, "u", 1, 10), (1, "u", 2, 11), (1, "v", 1, 10)], "site_id int, account string, rank int, game_id int")
    rel = spark.createDataFrame([(1, "u", 11, 1.0), (1, "u", 12, 2.0), (1, "u", 13, 1.0)], "site_id int, account string, game_id int, rel double")
    second = 1 / np.log2(3)  # the discount of place 2; gains are 1 and 3
    for ideal, best in (("listed", 1.0), ("all", 3 + second)):
        got = {r["account"]: (r["idcg"], r["ndcg"]) for r in metrics.ndcg(listed, rel, USER, ideal=ideal).collect()}
        assert got == {"u": (pytest.approx(best), pytest.approx(second / best)), "v": (0.0, 0.0)}


def test_dense_index_has_no_gaps_and_follows_key_order(spark):
    keys = [(s, a) for s in (2, 1) for a in ("b", "B", "a", "é", "a ")]
    df = spark.createDataFrame(keys + keys, "site_id int, account string")
    got = sorted((r["user_idx"], r["site_id"], r["account"]) for r in dense_index(df, USER, "user_idx").collect())
    assert [g[0] for g in got] == list(range(len(keys)))
    assert [(g[1], g[2]) for g in got] == sorted(keys, key=lambda k: (k[0], k[1].encode("utf-8")))


def test_stable_bucket_is_sha256_prefix_mod_n(spark):
    import hashlib
    texts = ["1|alice", "3|qa_probe_07", "2|", "7|名字"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["b"] for r in df.select(stable_bucket(F.col("t"), 20).alias("b")).collect()]
    want = [int.from_bytes(hashlib.sha256(t.encode()).digest()[:8], "big") % 20 for t in texts]
    assert got == want


def test_hourly_rollup_hour_boundaries_and_positive_sums(spark):
    ts = dt.datetime
    rows = [(1, 1, 1, "Ann ", 5, ts(2024, 3, 1, 10, 0), "2.00"),   # exactly on the hour: starts it
            (2, 1, 1, "ann", 5, ts(2024, 3, 1, 10, 59), None),      # null stake counts, adds 0
            (3, 1, 1, "ann", 5, ts(2024, 3, 1, 11, 0), "-1.00"),   # negative sum: dropped
            (4, 1, 1, "ann", None, ts(2024, 3, 1, 11, 0), "3.00")]  # no game: dropped
    df = spark.createDataFrame(rows, "wager_id bigint, provider_id int, site_id int, account string, game_id int, "
                                     "bet_time_utc timestamp_ntz, stake string").withColumn(
        "stake", F.col("stake").cast("decimal(18,2)"))
    got = [(r["hour_end"], r["account"], float(r["stake_sum"]), r["bet_count"])
           for r in activity.hourly_rollup(df).collect()]
    assert got == [(ts(2024, 3, 1, 11, 0), "ann", 2.0, 2)]


def test_positional_backfill_takes_hot_ranks_after_the_list(spark):
    listed = spark.createDataFrame([(1, "u", 1, 50), (1, "u", 2, 51)], "site_id int, account string, rank int, game_id int")
    hot = F.array(*[F.lit(g) for g in [50, 60, 61, 62]])
    got = sorted((r["rank"], r["game_id"]) for r in lists.positional_backfill(listed, USER, hot, 4).collect())
    assert got == [(1, 50), (2, 51), (3, 61), (4, 62)]


def test_to_slots_uses_the_published_order(spark):
    rows = [(1, "u", r, 100 + r) for r in range(1, 12)]  # rank 12 missing
    df = spark.createDataFrame(rows, "site_id int, account string, rank int, game_id int")
    order = [3, 1, 2, 4, 7, 5, 6, 8, 11, 9, 10, 12]
    got = lists.to_slots(df, USER, "rank", "game_id", order, "slot_").first()
    assert [got[f"slot_{i}"] for i in range(1, 13)] == [100 + r for r in order[:-1]] + [None]


def test_slots_keep_a_user_without_items(spark):
    from tallyrank.operators import lists
    rows = spark.createDataFrame([(1, [7, 8]), (2, [])], "user int, items array<int>")
    assert [tuple(r) for r in lists.array_slots(rows, ["user"], "items", (2, 1, 3), "slot_").orderBy("user").collect()] == [(1, 8, 7, None), (2, None, None, None)]
