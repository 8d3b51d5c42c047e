"""Offline evaluation of ranked lists against a later test period.

Lists are long DataFrames (user..., rank, game_id); test activity is
(user..., game_id, measures...). Every metric is computed per user with
grouped aggregates or windows partitioned by user, whose groups are bounded
by the list length (or by the games one user played), and summarised with
one global aggregate. Nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.functions.ordering import keep_top


def top_by_value(stats: DataFrame, user_cols, value_col: str, k: int, item_col: str = "game_id") -> DataFrame:
    """Each user's ``k`` items with the largest value, then the lower id."""
    return keep_top(stats, list(user_cols), [F.col(value_col).desc(), item_col], k).select(
        *user_cols, F.col("rank").cast("int"), item_col)


def label_hits(lists: DataFrame, test_pairs: DataFrame, user_cols) -> DataFrame:
    """Listed rows of users present in the test pairs, with a hit flag and
    the user's hit and miss counts on every row."""
    keys = list(user_cols)
    truth = test_pairs.select(*keys, "game_id").distinct().withColumn("_hit", F.lit(True))
    users = test_pairs.select(*keys).distinct()
    rows = (lists.join(users, keys, "left_semi")
                 .join(truth, keys + ["game_id"], "left")
                 .withColumn("hit", F.coalesce("_hit", F.lit(False))).drop("_hit"))
    per_user = Window.partitionBy(*keys)
    n_hits = F.sum(F.col("hit").cast("int")).over(per_user).cast("int")
    n_all = F.count(F.lit(1)).over(per_user).cast("int")
    return rows.select(*keys, "rank", "game_id", "hit", n_hits.alias("n_hits"),
                       (n_all - n_hits).alias("n_misses"))


def in_list_auc(labelled: DataFrame, user_cols) -> DataFrame:
    """Per user: the share of (hit, miss) pairs whose hit is ranked above the
    miss; 0 with no hits, 1 with no misses.

    Each miss contributes the hits listed before it, a running count over the
    user's own list (at most k rows).
    """
    keys = list(user_cols)
    before = Window.partitionBy(*keys).orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    rows = labelled.withColumn("_above", F.coalesce(F.sum(F.col("hit").cast("int")).over(before), F.lit(0)))
    per_user = rows.groupBy(*keys).agg(
        F.sum(F.col("hit").cast("int")).cast("int").alias("n_hits"),
        F.sum((~F.col("hit")).cast("int")).cast("int").alias("n_misses"),
        F.sum(F.when(~F.col("hit"), F.col("_above")).otherwise(0)).alias("_ordered"))
    auc = (F.when(F.col("n_hits") == 0, F.lit(0.0))
            .when(F.col("n_misses") == 0, F.lit(1.0))
            .otherwise(F.col("_ordered").cast("double") / (F.col("n_hits") * F.col("n_misses")).cast("double")))
    return per_user.select(*keys, "n_hits", "n_misses", auc.alias("auc"))


def _gain(rel) -> F.Column:
    return F.pow(F.lit(2.0), rel) - F.lit(1.0)


def _discount(pos) -> F.Column:
    return F.log2(pos.cast("double") + F.lit(1.0))


def ndcg(lists: DataFrame, relevance: DataFrame, user_cols, group_cols=(), ideal: str = "listed") -> DataFrame:
    """dcg, idcg and ndcg per user (and group) of graded lists.

    ``lists`` has (group..., user..., rank, game_id) and ``relevance`` has
    (user..., game_id, rel); a listed game without a relevance row counts 0.
    With ``ideal="listed"`` the ideal order re-sorts the listed games by
    relevance. With ``"all"`` it takes as many of the user's most relevant
    games, listed or not, so a list also loses by what it leaves out. ndcg is 0
    when idcg is 0.
    """
    if ideal not in ("listed", "all"):
        raise ValueError("ideal must be 'listed' or 'all'")
    keys = list(group_cols) + list(user_cols)
    rows = (lists.join(relevance.select(*user_cols, "game_id", "rel"), list(user_cols) + ["game_id"], "left")
                 .withColumn("rel", F.coalesce(F.col("rel").cast("double"), F.lit(0.0))))
    resorted = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("rel").desc(), "rank"))
    rows = rows.withColumn("_ideal", resorted)
    out = rows.groupBy(*keys).agg(F.sum(_gain(F.col("rel")) / _discount(F.col("rank"))).alias("dcg"),
                                  F.sum(_gain(F.col("rel")) / _discount(F.col("_ideal"))).alias("idcg"), F.count(F.lit(1)).alias("_n"))
    if ideal == "all":
        place = F.row_number().over(Window.partitionBy(*user_cols).orderBy(F.col("rel").desc(), "game_id"))
        best = relevance.withColumn("_place", place).select(*user_cols, "_place", (_gain(F.col("rel").cast("double")) / _discount(F.col("_place"))).alias("_best"))
        best = out.select(*keys, "_n").join(best, list(user_cols)).filter(F.col("_place") <= F.col("_n")).groupBy(*keys).agg(F.sum("_best").alias("idcg"))
        out = out.drop("idcg").join(best, keys, "left").fillna(0.0, ["idcg"]).select(*keys, "dcg", "idcg")
    out = out.drop("_n")
    return out.withColumn("ndcg", F.coalesce(F.try_divide(F.col("dcg"), F.col("idcg")), F.lit(0.0)))


def precision(lists: DataFrame, test_pairs: DataFrame, user_cols) -> DataFrame:
    """One row: listed rows, hits among them, and their share."""
    keys = list(user_cols)
    truth = test_pairs.select(*keys, "game_id").distinct().withColumn("_hit", F.lit(1))
    rows = lists.join(truth, keys + ["game_id"], "left")
    out = rows.agg(F.count(F.lit(1)).alias("n_rows"), F.coalesce(F.sum("_hit"), F.lit(0)).cast("bigint").alias("n_hits"))
    return out.select("n_rows", "n_hits",
                      F.try_divide(F.col("n_hits").cast("double"), F.col("n_rows").cast("double")).alias("precision"))


def recall(lists: DataFrame, test_pairs: DataFrame, user_cols) -> DataFrame:
    """Per user in both: test games, listed test games, and their share."""
    keys = list(user_cols)
    listed = lists.select(*keys, "game_id").distinct().withColumn("_listed", F.lit(1))
    truth = test_pairs.select(*keys, "game_id").distinct()
    rows = truth.join(lists.select(*keys).distinct(), keys, "left_semi").join(listed, keys + ["game_id"], "left")
    out = rows.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("n_test"),
                                  F.coalesce(F.sum("_listed"), F.lit(0)).cast("int").alias("n_hit"))
    return out.withColumn("recall", F.col("n_hit").cast("double") / F.col("n_test").cast("double"))


def graded_top(stats: DataFrame, user_cols, value_col: str = "amount", k: int = 12, grade: str = "position") -> DataFrame:
    """Each user's top ``k`` items by value (then id) with a grade: the mean
    position of the kept items sharing that value, 1 for the largest. With
    ``grade="descending"`` the largest has the highest grade, ``k``."""
    if grade not in ("position", "descending"):
        raise ValueError("grade must be 'position' or 'descending'")
    keys = list(user_cols)
    top = keep_top(stats, keys, [F.col(value_col).desc(), "game_id"], k, "_pos")
    mean = F.avg(F.col("_pos").cast("double")).over(Window.partitionBy(*keys, value_col))
    return top.select(*keys, "game_id", value_col, (mean if grade == "position" else F.lit(k + 1.0) - mean).alias("grade"))


def fixed_list_ndcg(fixed: DataFrame, relevance: DataFrame, user_cols, group_col: str) -> DataFrame:
    """Mean ndcg of lists shared by every user, one row per list.

    ``fixed`` is (group, rank, game_id), the same list for all users;
    ``relevance`` is (user..., game_id, rel) with every user present. A user
    sharing no game with a list has dcg = idcg = 0 and ndcg 0, so only the
    matching (user, list game) rows are joined and the mean divides by the
    number of users; the user-by-list product is never formed.
    """
    keys = list(user_cols)
    n_users = relevance.select(*keys).distinct().select(F.count(F.lit(1))).scalar()
    hits = (relevance.filter(F.col("rel") != 0)
                     .join(fixed.select(group_col, "rank", "game_id"), "game_id"))
    per_user = ndcg(hits.select(group_col, *keys, "rank", "game_id"),
                    relevance, keys, [group_col])
    per_group = per_user.groupBy(group_col).agg(F.sum("ndcg").alias("_sum"))
    groups = fixed.select(group_col).distinct()
    out = groups.join(per_group, group_col, "left")
    return out.select(group_col, n_users.cast("bigint").alias("n_users"),
                      F.coalesce(F.try_divide(F.col("_sum"), n_users.cast("double")), F.lit(0.0)).alias("mean_ndcg"))
