"""Training-set jobs: window statistics, filters, scores and encodings.

The training set is built in steps that each job exposes: user-game stats of
the training week, the positive rows, the rows of users with at least two
games, and scores derived from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.functions import scaling
from tallyrank.functions.hashing import stable_bucket
from tallyrank.functions.keys import USER
from tallyrank.functions.timecols import in_window, shift_hours, ts_lit
from tallyrank.operators import activity, catalog
from tallyrank.operators.indexing import dense_index
from tallyrank.plans import calendar as cal
from tallyrank.session import materialize
from tallyrank.sources.tables import Tables

STAT_COLS = ["site_id", "account", "game_id", "amount", "active_days", "n_bets"]


# ---- shared steps -------------------------------------------------------------

def window_stats(t: Tables, start=cal.TRAIN_START, end=cal.TRAIN_END) -> DataFrame:
    """User-game stats of a window, computed once: filters, scalers and
    rankings built on them read the written stats, not the facts."""
    def build():
        facts = activity.facts_in_window(t.hourly_activity, start, end)
        return materialize(activity.user_game_stats(facts).select(*STAT_COLS))
    return t.derived(("window_stats", start, end), build)


def positive_window_stats(t: Tables, start=cal.TRAIN_START, end=cal.TRAIN_END) -> DataFrame:
    return activity.filter_positive(window_stats(t, start, end))


def multi_game_window_stats(t: Tables, start=cal.TRAIN_START, end=cal.TRAIN_END) -> DataFrame:
    return activity.filter_min_items(positive_window_stats(t, start, end), USER, 2)


def test_pairs(t: Tables, start=cal.TEST_START, end=cal.TEST_END) -> DataFrame:
    """User-game pairs of the test week with a positive summed stake."""
    return window_stats(t, start, end).filter(F.col("amount") > 0)


# ---- jobs ---------------------------------------------------------------------

def user_game_stats(spark: SparkSession, tables: str, start=cal.TRAIN_START, end=cal.TRAIN_END) -> DataFrame:
    """Total stake, active days and wager count per user and game of the training week."""
    return window_stats(Tables(spark, tables), start, end)


def positive_stats(spark: SparkSession, tables: str, start=cal.TRAIN_START, end=cal.TRAIN_END) -> DataFrame:
    """Training stats whose amount and active days are both positive."""
    return positive_window_stats(Tables(spark, tables), start, end)


def multi_game_users(spark: SparkSession, tables: str, start=cal.TRAIN_START, end=cal.TRAIN_END) -> DataFrame:
    """Positive training stats of users with at least two games (user = site and account)."""
    return multi_game_window_stats(Tables(spark, tables), start, end)


def exclude_blocked_games(spark: SparkSession, tables: str) -> DataFrame:
    """Positive training stats without games of blocked providers."""
    t = Tables(spark, tables)
    rows = catalog.exclude_blocked_games(positive_window_stats(t), t.game_catalog, t.blocked_providers)
    return rows.select(*STAT_COLS)


def expected_earning(spark: SparkSession, tables: str) -> DataFrame:
    """Stake times the game's house share, and that per active day."""
    t = Tables(spark, tables)
    stats = positive_window_stats(t)
    ratio = t.game_catalog.select("game_id", "earning_ratio")
    earning = F.col("amount").cast("double") * F.col("earning_ratio")
    return (stats.join(ratio, "game_id", "left")
                 .select(*USER, "game_id", earning.alias("earning"),
                         F.try_divide(earning, F.col("active_days").cast("double")).alias("earning_per_day")))


def minmax_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Amount and active days rescaled to [0, 1] over the training table."""
    stats = positive_window_stats(Tables(spark, tables))
    return stats.select(*USER, "game_id", scaling.minmax(stats, "amount").alias("amount_scaled"),
                        scaling.minmax(stats, "active_days").alias("days_scaled"))


def zscore_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Amount and active days standardised by mean and sample deviation."""
    stats = positive_window_stats(Tables(spark, tables))
    return stats.select(*USER, "game_id", scaling.zscore(stats, "amount").alias("amount_z"),
                        scaling.zscore(stats, "active_days").alias("days_z"))


def mean_scaled_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Amount and active days centred on the mean and divided by the range."""
    stats = positive_window_stats(Tables(spark, tables))
    return stats.select(*USER, "game_id", scaling.mean_range(stats, "amount").alias("amount_centred"),
                        scaling.mean_range(stats, "active_days").alias("days_centred"))


def blended_scores_frame(stats: DataFrame) -> DataFrame:
    """Implicit rating: 0.5 x minmax(amount) + 0.5 x minmax(active_days)."""
    score = scaling.blend(stats, {"amount": 0.5, "active_days": 0.5})
    return stats.select(*USER, "game_id", score.alias("score"))


def blended_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Implicit rating per user and game on the production training set."""
    return blended_scores_frame(multi_game_window_stats(Tables(spark, tables)))


def encode_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Dense 0-based user and game indexes in sorted key order, on each training row."""
    stats = multi_game_window_stats(Tables(spark, tables)).select(*USER, "game_id")
    users = dense_index(stats, USER, "user_idx")
    games = dense_index(stats, ["game_id"], "game_idx")
    return stats.join(users, list(USER)).join(games, "game_id").select(*USER, "game_id", "user_idx", "game_idx")


def user_game_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Sorted array of each user's games in the training week."""
    stats = positive_window_stats(Tables(spark, tables))
    return (stats.groupBy(*USER).agg(F.sort_array(F.collect_set("game_id")).alias("games"))
                 .withColumn("n_games", F.size("games").cast("int")))


def items_per_user_profile(spark: SparkSession, tables: str, q: float = 0.95) -> DataFrame:
    """Distribution of games per user and the count at its ``q`` quantile.

    The distribution has one row per distinct game count, so it is bounded by
    the catalog size; the cumulative share runs over those few rows.
    """
    from pyspark.sql import Window
    stats = positive_window_stats(Tables(spark, tables))
    per_user = stats.groupBy(*USER).agg(F.countDistinct("game_id").cast("int").alias("n_games"))
    dist = per_user.groupBy("n_games").agg(F.count(F.lit(1)).alias("n_users"))
    total = per_user.select(F.count(F.lit(1))).scalar()
    cum = F.sum("n_users").over(Window.orderBy("n_games").rowsBetween(Window.unboundedPreceding, 0))
    dist = dist.withColumn("cum_share", cum.cast("double") / total.cast("double"))
    p = dist.filter(F.col("cum_share") >= q).select(F.min("n_games")).scalar()
    return dist.withColumn("is_p95", F.coalesce(F.col("n_games") == p, F.lit(False)))


def split_by_time(spark: SparkSession, tables: str) -> DataFrame:
    """Per user-game stats of the training week and the test week, labelled by set."""
    t = Tables(spark, tables)
    facts = activity.facts_in_window(t.hourly_activity, cal.TRAIN_START, cal.TEST_END)
    split = F.when(F.col("hour_end") <= ts_lit(cal.TRAIN_END), F.lit("train")).otherwise(F.lit("test"))
    return (facts.withColumn("split", split)
                 .groupBy("split", *USER, "game_id")
                 .agg(F.sum("stake_sum").alias("amount"),
                      F.countDistinct(F.to_date("hour_end")).alias("active_days")))


def split_users(spark: SparkSession, tables: str, seed: int = 20240313,
                validation: float = 0.10, test: float = 0.05) -> DataFrame:
    """Whole users assigned to train, validation or test from a seeded SHA-256 draw.

    A user's set depends only on the seed and its own key, never on which
    other users are present.
    """
    from tallyrank.functions.hashing import stable_fraction
    users = Tables(spark, tables).play_counts.select("site_code", "member_id").distinct()
    u = stable_fraction(F.concat_ws("|", F.lit(str(seed)), F.col("site_code"), F.col("member_id").cast("string")))
    split = (F.when(u < validation, "validation").when(u < validation + test, "test").otherwise("train"))
    return users.select("site_code", "member_id", split.alias("split"))


def user_buckets(spark: SparkSession, tables: str, n: int = 20) -> DataFrame:
    """Stable output bucket 0..n-1 per recently active user."""
    t = Tables(spark, tables)
    users = activity.facts_in_window(t.hourly_activity, cal.TEST_START, cal.TEST_END).select(*USER).distinct()
    text = F.concat_ws("|", F.col("site_id").cast("string"), F.col("account"))
    return users.select(*USER, stable_bucket(text, n).alias("bucket"))


def recent_user_history(spark: SparkSession, tables: str, as_of=cal.LIST_RUN_AT,
                        hours: int = cal.HISTORY_HOURS) -> DataFrame:
    """Distinct user-game pairs of the ``hours`` before the run; no other filter."""
    import datetime as dt
    start = as_of - dt.timedelta(hours=hours)
    facts = activity.facts_in_window(Tables(spark, tables).hourly_activity, start, as_of)
    return activity.user_history(facts).withColumn("as_of", ts_lit(as_of))


def blocked_category_games(spark: SparkSession, tables: str) -> DataFrame:
    """Training games whose provider is in a never-recommended category."""
    t = Tables(spark, tables)
    games = multi_game_window_stats(t).select("game_id")
    return catalog.games_in_categories(games, t.game_catalog, t.providers)


def hot_games_frame(stats: DataFrame, n: int = 12) -> DataFrame:
    """Top ``n`` games by summed amount and by number of users.

    Each ranking is a global top-n: Spark keeps n rows per task and merges
    them, without sorting the table.
    """
    per_game = stats.groupBy("game_id").agg(F.sum("amount").alias("_amount"),
                                            F.count(F.lit(1)).alias("_users"))
    out = None
    for measure, col in (("amount", "_amount"), ("users", "_users")):
        top = (per_game.select("game_id", F.col(col).cast("decimal(38,2)").alias("value"))
                       .orderBy(F.col("value").desc(), F.col("game_id")).limit(n)
                       .withColumn("measure", F.lit(measure)))
        out = top if out is None else out.unionByName(top)
    from tallyrank.functions.ordering import ranked
    return out.select("measure", ranked(["measure"], [F.col("value").desc(), "game_id"]).cast("int").alias("rank"),
                      "game_id", "value")


def hot_games(spark: SparkSession, tables: str, n: int = 12) -> DataFrame:
    """Ranked most popular training games, by summed stake and by users."""
    return hot_games_frame(multi_game_window_stats(Tables(spark, tables)), n)


def revisit_gap(spark: SparkSession, tables: str) -> DataFrame:
    """Per site: mean hours between a user's successive distinct activity hours."""
    return activity.revisit_gap(activity.distinct_facts(Tables(spark, tables).hourly_activity))
