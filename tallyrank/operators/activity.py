"""Activity facts: windows, user-game statistics and hourly roll-ups.

Inputs are hourly facts (``hour_end, site_id, account, game_id, stake_sum,
bet_count, source_shard``) or raw wagers. Exact repeated fact rows are counted
once. Aggregations rely on Spark's partial (map-side) aggregation, so a hot
user, game or group of copies is collapsed inside each task before the
shuffle and never lands whole on one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrank.functions.keys import USER, norm_account
from tallyrank.functions.timecols import hour_end, hour_start, in_window, to_utc


def facts_in_window(activity: DataFrame, start, end, closed: str = "right",
                    time_col: str = "hour_end") -> DataFrame:
    """Distinct fact rows in the window, with the account normalised.

    The window filter comes first so that it is pushed into the Parquet scan;
    exact repeats are removed on the delivered text, before normalising.
    """
    rows = activity.filter(in_window(time_col, start, end, closed)).distinct()
    return rows.withColumn("account", norm_account("account"))


def distinct_facts(activity: DataFrame) -> DataFrame:
    """All distinct fact rows, account normalised."""
    return activity.distinct().withColumn("account", norm_account("account"))


def user_game_stats(facts: DataFrame, with_bets: bool = True) -> DataFrame:
    """Total stake, distinct active days and wager count per user and game."""
    aggs = [F.sum("stake_sum").alias("amount"),
            F.countDistinct(F.to_date("hour_end")).alias("active_days")]
    if with_bets:
        aggs.append(F.sum("bet_count").alias("n_bets"))
    return facts.groupBy(*USER, "game_id").agg(*aggs)


def filter_positive(stats: DataFrame, cols=("amount", "active_days"), how: str = "all") -> DataFrame:
    """Keep rows whose measures are positive: all of them, or any of them."""
    conds = [F.col(c) > 0 for c in cols]
    cond = conds[0]
    for c in conds[1:]:
        cond = (cond & c) if how == "all" else (cond | c)
    if how not in ("all", "any"):
        raise ValueError("how must be 'all' or 'any'")
    return stats.filter(cond)


def filter_min_items(stats: DataFrame, user_cols=USER, n: int = 2, item_col: str = "game_id") -> DataFrame:
    """Drop users with fewer than ``n`` distinct items.

    The count is a per-user aggregate joined back on the user key; both sides
    are partitioned by user, so the join adds no shuffle of its own.
    """
    counts = (stats.groupBy(*user_cols).agg(F.countDistinct(item_col).alias("_n"))
                   .filter(F.col("_n") >= n).drop("_n"))
    return stats.join(counts, list(user_cols), "left_semi")


def user_history(facts: DataFrame, item_col: str = "game_id") -> DataFrame:
    """Distinct (user, game) pairs of a window of facts."""
    return facts.select(*USER, item_col).distinct()


def utc_wagers(wagers: DataFrame, providers: DataFrame) -> DataFrame:
    """Wagers with ``bet_time_utc``; wagers of unknown providers are left out."""
    offsets = providers.select("provider_id", "utc_offset_hours")
    return (wagers.join(offsets, "provider_id", "inner")
                  .withColumn("bet_time_utc", to_utc("bet_time", "utc_offset_hours"))
                  .drop("utc_offset_hours"))


def one_delivery(wagers: DataFrame) -> DataFrame:
    """One row per wager_id: its earliest delivery, and how many there were.

    Wagers are shuffled and sorted once, by id and ``loaded_at``; ties go to
    the least values in column order. Select the needed columns before, so that
    only they travel.
    """
    each = Window.partitionBy("wager_id")
    first = F.row_number().over(each.orderBy("loaded_at", *[c for c in wagers.columns if c not in ("wager_id", "loaded_at")]))
    rows = wagers.withColumn("_nth", first).withColumn("n_deliveries", F.count(F.lit(1)).over(each))
    return rows.filter("_nth = 1").drop("_nth")


def hourly_rollup(wagers_utc: DataFrame) -> DataFrame:
    """The hourly sums that are positive."""
    return hourly_sums(wagers_utc).filter(F.col("stake_sum") > 0)


def hourly_sums(wagers_utc: DataFrame, *keys: str) -> DataFrame:
    """Stake sum (null as 0) and wager count per UTC hour, user and game, and per further ``keys``.

    Expects one delivery per wager and ``bet_time_utc``. A wager exactly on the
    hour belongs to the hour that starts then; rows are stamped with the hour's
    end.
    """
    rows = (wagers_utc.filter(F.col("game_id").isNotNull())
                      .withColumn("account", norm_account("account"))
                      .withColumn("hour_end", hour_end("bet_time_utc")))
    return (rows.groupBy(*keys, "hour_end", *USER, "game_id")
                .agg(F.sum(F.coalesce("stake", F.lit(0).cast("decimal(18,2)"))).cast("decimal(18,2)").alias("stake_sum"),
                     F.count(F.lit(1)).alias("bet_count")))


def merge_shard_rollups(facts: DataFrame) -> DataFrame:
    """Re-sum partial hourly rows delivered by several shards.

    The positivity test runs after summing across shards, so a negative part
    only lowers its hour's total.
    """
    return (facts.groupBy("hour_end", *USER, "game_id")
                 .agg(F.sum("stake_sum").cast("decimal(18,2)").alias("stake_sum"),
                      F.sum("bet_count").alias("bet_count"),
                      F.countDistinct("source_shard").cast("int").alias("n_shards"))
                 .filter(F.col("stake_sum") > 0))


def revisit_gap(facts: DataFrame) -> DataFrame:
    """Per site: number of gaps between a user's successive distinct activity
    hours and their mean length in hours.

    The gaps of one user telescope: they sum to (last - first) and number
    (distinct hours - 1). So each user reduces to three aggregates and no
    ordered window over a user's history is needed.
    """
    per_user = (facts.groupBy(*USER)
                     .agg(F.min("hour_end").alias("_first"), F.max("hour_end").alias("_last"),
                          F.countDistinct("hour_end").alias("_n"))
                     .filter(F.col("_n") > 1))
    per_user = per_user.select(
        "site_id",
        F.timestamp_diff("HOUR", F.col("_first"), F.col("_last")).alias("_span"),
        (F.col("_n") - 1).alias("_gaps"))
    out = per_user.groupBy("site_id").agg(F.sum("_gaps").alias("n_gaps"), F.sum("_span").alias("_span"))
    mean = (F.col("_span").cast("double") / F.col("n_gaps").cast("double"))
    return out.select("site_id", F.col("n_gaps").cast("bigint"), mean.alias("mean_hours"),
                      F.floor(mean).cast("bigint").alias("mean_hours_int"))
