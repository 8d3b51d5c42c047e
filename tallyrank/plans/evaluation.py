"""Offline evaluation jobs: baseline lists scored against the test week.

The training week is (TRAIN_START, TRAIN_END] and the test week
(TEST_START, TEST_END] over hourly facts. A test pair is a user-game pair
with a positive summed stake in the test week. Cold-start evaluation trains
on the last training day only, which leaves some test users unknown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.functions.keys import USER
from tallyrank.operators import lists, metrics
from tallyrank.operators.indexing import dense_index
from tallyrank.plans import calendar as cal
from tallyrank.plans import training as tr
from tallyrank.sources import sinks
from tallyrank.sources.tables import Tables

LIST_LEN = 12


# ---- shared steps -------------------------------------------------------------

def history_frame(t: Tables, k: int = LIST_LEN) -> DataFrame:
    """Each training user's own most-staked games."""
    return metrics.top_by_value(tr.positive_window_stats(t), USER, "amount", k)


def day_stats(t: Tables) -> DataFrame:
    """Multi-game training stats of the last training day."""
    return tr.multi_game_window_stats(t, cal.TRAIN_DAY_START, cal.TRAIN_END)


def hot_rows(stats: DataFrame, k: int = LIST_LEN) -> DataFrame:
    """Global top ``k`` games by summed amount, then game id, ranked 1..k."""
    per_game = stats.groupBy("game_id").agg(F.sum("amount").alias("_amount"))
    top = per_game.orderBy(F.col("_amount").desc(), "game_id").limit(k)
    return top.select(F.struct((-F.col("_amount")).alias("a"), F.col("game_id").alias("g")).alias("rank"), "game_id")


def same_list_for(users: DataFrame, hot: DataFrame) -> DataFrame:
    """Every user gets the hot list; the list is one array attached to each
    user row, so the work is one pass over the users."""
    arr = lists.hot_array(hot)
    return users.select(*USER, F.posexplode(arr).alias("_p", "game_id")).select(
        *USER, (F.col("_p") + 1).cast("int").alias("rank"), "game_id")


def cold_users_frame(t: Tables) -> DataFrame:
    test_users = tr.test_pairs(t).select(*USER).distinct()
    return test_users.join(day_stats(t).select(*USER).distinct(), list(USER), "left_anti")


def cold_lists_frame(t: Tables, k: int = LIST_LEN) -> DataFrame:
    return same_list_for(cold_users_frame(t), hot_rows(day_stats(t), k))


def relevance_of_test(t: Tables) -> DataFrame:
    """Graded relevance of test pairs: equal blend of min-max scaled amount
    and active days over all test pairs."""
    test = tr.test_pairs(t)
    return tr.blended_scores_frame(test).withColumnRenamed("score", "rel")


def model_scores(lists_: DataFrame, test: DataFrame, rel: DataFrame) -> DataFrame:
    """auc, ndcg, precision and recall of one model's lists, one row each.

    Each metric is one global aggregate; the four one-row results are
    stacked with a union, so the whole table is a single job.
    """
    metric = lambda name, df, col: df.select(F.lit(name).alias("metric"), F.col(col).cast("double").alias("value"))
    auc = metrics.in_list_auc(metrics.label_hits(lists_, test, USER), USER).agg(F.avg("auc").alias("v"))
    nd = metrics.ndcg(lists_.join(test.select(*USER).distinct(), list(USER), "left_semi"), rel, USER).agg(
        F.avg("ndcg").alias("v"))
    pr = metrics.precision(lists_, test, USER).select(F.col("precision").alias("v"))
    rc = metrics.recall(lists_, test, USER).agg(F.avg("recall").alias("v"))
    return (metric("auc", auc, "v").unionByName(metric("ndcg", nd, "v"))
            .unionByName(metric("precision", pr, "v")).unionByName(metric("recall", rc, "v")))


def scores_by_model(lists_: DataFrame, test: DataFrame, rel: DataFrame) -> DataFrame:
    """auc, ndcg, precision and recall of several models' lists at once.

    ``lists_`` is (model, user..., rank, game_id). The model is one more key
    of every per-user step and the grouping key of the final averages, so
    all models are scored by one plan over the union of their lists.
    """
    keys = ["model", *USER]
    truth = test.select(*USER, "game_id").distinct().withColumn("_hit", F.lit(True))
    in_test = lists_.join(test.select(*USER).distinct(), list(USER), "left_semi")
    labelled = (in_test.join(truth, list(USER) + ["game_id"], "left")
                       .withColumn("hit", F.coalesce("_hit", F.lit(False))).drop("_hit"))
    auc = metrics.in_list_auc(labelled, keys).groupBy("model").agg(F.avg("auc").alias("value"))
    nd = metrics.ndcg(in_test, rel, USER, ["model"]).groupBy("model").agg(F.avg("ndcg").alias("value"))
    pr = (lists_.join(truth, list(USER) + ["game_id"], "left").groupBy("model")
                .agg((F.count("_hit").cast("double") / F.count(F.lit(1)).cast("double")).alias("value")))
    n_test = truth.groupBy(*USER).agg(F.count(F.lit(1)).alias("_n_test"))
    n_hit = labelled.groupBy(*keys).agg(F.sum(F.col("hit").cast("int")).alias("_n_hit"))
    rc = (n_hit.join(n_test, list(USER))
               .groupBy("model").agg(F.avg(F.col("_n_hit") / F.col("_n_test")).alias("value")))
    tag = lambda df, name: df.select("model", F.lit(name).alias("metric"), F.col("value").cast("double"))
    return (tag(auc, "auc").unionByName(tag(nd, "ndcg")).unionByName(tag(pr, "precision"))
            .unionByName(tag(rc, "recall")))


# ---- jobs ---------------------------------------------------------------------

def history_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Each training user's most-staked games, twelve at most."""
    return history_frame(Tables(spark, tables))


def label_hits(spark: SparkSession, tables: str) -> DataFrame:
    """Hit flag of every listed game of users present in the test week."""
    t = Tables(spark, tables)
    return metrics.label_hits(history_frame(t), tr.test_pairs(t), USER)


def ndcg_at_12(spark: SparkSession, tables: str) -> DataFrame:
    """Per-user NDCG of the history lists with graded test-week relevance."""
    t = Tables(spark, tables)
    users = tr.test_pairs(t).select(*USER).distinct()
    listed = history_frame(t).join(users, list(USER), "left_semi")
    return metrics.ndcg(listed, relevance_of_test(t), USER).select(*USER, "dcg", "idcg", "ndcg")


def auc_warm(spark: SparkSession, tables: str) -> DataFrame:
    """In-list AUC of the history lists for users known to training."""
    t = Tables(spark, tables)
    return metrics.in_list_auc(metrics.label_hits(history_frame(t), tr.test_pairs(t), USER), USER)


def auc_cold(spark: SparkSession, tables: str) -> DataFrame:
    """In-list AUC of the hot list served to cold test users."""
    t = Tables(spark, tables)
    return metrics.in_list_auc(metrics.label_hits(cold_lists_frame(t), tr.test_pairs(t), USER), USER)


def auc_overall(spark: SparkSession, tables: str) -> DataFrame:
    """Mean in-list AUC over warm and cold users, training on the last day."""
    t = Tables(spark, tables)
    test = tr.test_pairs(t)
    warm_lists = metrics.top_by_value(day_stats(t), USER, "amount", LIST_LEN)
    warm = metrics.in_list_auc(metrics.label_hits(warm_lists, test, USER), USER).withColumn("_warm", F.lit(1))
    cold = metrics.in_list_auc(metrics.label_hits(cold_lists_frame(t), test, USER), USER).withColumn("_warm", F.lit(0))
    both = warm.unionByName(cold)
    return both.agg(F.sum("_warm").cast("bigint").alias("n_warm"),
                    F.sum(1 - F.col("_warm")).cast("bigint").alias("n_cold"),
                    F.avg("auc").alias("auc"))


def precision_at_12(spark: SparkSession, tables: str) -> DataFrame:
    """Share of all listed rows that are hits; absent users count as misses."""
    t = Tables(spark, tables)
    return metrics.precision(history_frame(t), tr.test_pairs(t), USER)


def recall_at_12(spark: SparkSession, tables: str) -> DataFrame:
    """Per-user share of test-week games named by the list."""
    t = Tables(spark, tables)
    return metrics.recall(history_frame(t), tr.test_pairs(t), USER)


def rank_relevance(spark: SparkSession, tables: str) -> DataFrame:
    """Each test user's top twelve games by stake, graded by tied mean rank."""
    stats = tr.window_stats(Tables(spark, tables), cal.TEST_START, cal.TEST_END)
    return metrics.graded_top(stats, USER, "amount", LIST_LEN)


def cold_users(spark: SparkSession, tables: str) -> DataFrame:
    """Test-week users with no multi-game rows on the training day."""
    return cold_users_frame(Tables(spark, tables))


def cold_start_lists(spark: SparkSession, tables: str) -> DataFrame:
    """The training day's hot list given to every cold test user."""
    return cold_lists_frame(Tables(spark, tables))


def restrict_to_vocabulary(spark: SparkSession, tables: str) -> DataFrame:
    """Test pairs whose game was trained on, with its 0-based training index."""
    t = Tables(spark, tables)
    games = dense_index(tr.multi_game_window_stats(t).select("game_id"), ["game_id"], "game_idx")
    return tr.test_pairs(t).join(games, "game_id").select(*USER, "game_id", "amount", "game_idx")


def curated_lists_frame(t: Tables) -> DataFrame:
    from pyspark.sql import Window
    rows = t.featured_games.select("feature_date", "game_id").distinct()
    by_day = Window.partitionBy("feature_date")
    return rows.select("feature_date",
                       F.row_number().over(by_day.orderBy("game_id")).cast("int").alias("rank"),
                       "game_id", F.count(F.lit(1)).over(by_day).cast("int").alias("n_listed"))


def curated_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Hand-picked games per day as de-duplicated lists ranked by game id."""
    return curated_lists_frame(Tables(spark, tables))


def curated_list_ndcg(spark: SparkSession, tables: str) -> DataFrame:
    """Mean NDCG of each day's hand-picked list over every test user."""
    t = Tables(spark, tables)
    stats = tr.window_stats(t, cal.TEST_START, cal.TEST_END)
    rel = metrics.graded_top(stats, USER, "amount", LIST_LEN).withColumnRenamed("grade", "rel")
    return metrics.fixed_list_ndcg(curated_lists_frame(t), rel, USER, "feature_date")


def model_summary_frame(t: Tables) -> DataFrame:
    """The history lists and the hot list, scored together in one plan."""
    test = tr.test_pairs(t)
    rel = relevance_of_test(t)
    history = history_frame(t)
    hot = same_list_for(history.select(*USER).distinct(), hot_rows(tr.positive_window_stats(t)))
    both = (history.select(F.lit("history").alias("model"), *USER, "rank", "game_id")
                   .unionByName(hot.select(F.lit("hot").alias("model"), *USER, "rank", "game_id")))
    return scores_by_model(both, test, rel).select("model", "metric", "value")


def model_summary(spark: SparkSession, tables: str, report_path: str | None = None) -> DataFrame:
    """History lists and the hot list on AUC, NDCG, precision and recall,
    also written as a CSV report with a header."""
    out = model_summary_frame(Tables(spark, tables)).persist()
    sinks.write_report(out, report_path or sinks.scratch_path(spark, "model_summary"))
    return out


def cooccurrence_pr_curve(spark: SparkSession, tables: str, day=cal.HOLDOUT_LIST_DAY,
                          holdout_day=cal.LIST_DAY, k: int = 10, environment: str = "production") -> DataFrame:
    """Precision and recall of published item lists against each source
    game's top co-occurring games in a later play-count snapshot, for truth
    sizes j = 1..k.

    Sum over sources of min(j, truths) equals the number of truth rows of
    rank <= j, so both curves are running sums over at most k per-rank counts.
    """
    from pyspark.sql import Window
    from tallyrank.functions.keys import MEMBER
    from tallyrank.functions.ordering import keep_top
    from tallyrank.operators import catalog, similarity
    from tallyrank.plans import item_lists as il
    t = Tables(spark, tables)
    keys = catalog.game_keys(t.game_catalog)
    rows = t.list_snapshots.filter((F.col("environment") == environment) & (F.col("snapshot") == F.lit(day)))
    src = rows.join(keys.select("provider_id", "game_code", "game_id"), ["provider_id", "game_code"])
    listed = (lists.to_long(src, ["game_id"], "top_", k)
                   .join(keys.select(F.col("game_key").alias("item"), F.col("game_id").alias("neighbor_id")), "item")
                   .select("game_id", "neighbor_id").distinct())
    cooc = similarity.item_cooccurrence(il.matrix_of(t, il.counts_of_day(t, holdout_day)), MEMBER)
    truth = keep_top(cooc.filter((F.col("cooc") > 0) & (F.col("game_id") != F.col("neighbor_id")))
                         .join(src.select("game_id").distinct(), "game_id", "left_semi"),
                     ["game_id"], [F.col("cooc").desc(), "neighbor_id"], k, "t_rank")
    truth = truth.select("game_id", "t_rank", "neighbor_id").persist()
    n_sources = truth.select(F.countDistinct("game_id")).scalar()
    hit = listed.withColumn("_hit", F.lit(1))
    per_rank = (truth.join(hit, ["game_id", "neighbor_id"], "left")
                     .groupBy("t_rank").agg(F.count(F.lit(1)).alias("_truths"),
                                            F.coalesce(F.sum("_hit"), F.lit(0)).alias("_hits")))
    js = spark.range(1, k + 1).select(F.col("id").cast("int").alias("j"))
    upto = Window.orderBy("j").rowsBetween(Window.unboundedPreceding, 0)
    curve = (js.join(per_rank, F.col("j") == F.col("t_rank"), "left")
               .select("j", F.sum(F.coalesce("_hits", F.lit(0))).over(upto).cast("bigint").alias("hits"),
                       F.sum(F.coalesce("_truths", F.lit(0))).over(upto).alias("_truth_rows")))
    return curve.select(
        "j", n_sources.cast("bigint").alias("n_sources"), "hits",
        F.try_divide(F.col("hits").cast("double"), (n_sources * F.lit(k)).cast("double")).alias("precision"),
        F.try_divide(F.col("hits").cast("double"), F.col("_truth_rows").cast("double")).alias("recall"))
