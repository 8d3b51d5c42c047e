"""What settled wagers tell about games and players."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrank.functions.keys import USER, norm_account
from tallyrank.operators import activity
from tallyrank.sources.tables import Tables

#: Minutes without a wager after which the next one begins a new session.
SESSION_GAP = 30


def earning_ratios(spark: SparkSession, tables: str) -> DataFrame:
    """Each catalog game's house share, measured from wagers whose stake and payout are known.

    The catalog's assumed share stands beside it. A game without stake has none.
    """
    t = Tables(spark, tables)
    wagers = activity.one_delivery(t.wagers.select("wager_id", "game_id", "stake", "payout", "loaded_at"))
    settled = F.col("stake").isNotNull() & F.col("payout").isNotNull()
    per_game = wagers.groupBy("game_id").agg(
        F.count_if(settled).alias("n_wagers"), F.count_if(~settled).alias("n_open"),
        *[F.coalesce(F.sum(F.when(settled, F.col(c))), F.lit(0)).cast("decimal(28,2)").alias(c) for c in ("stake", "payout")])
    rows = t.game_catalog.select("game_id", F.col("earning_ratio").alias("catalog_ratio")).join(per_game, "game_id", "left").fillna(0, ["n_wagers", "n_open"])
    stake, payout = (F.coalesce(c, F.lit(0)).cast("decimal(28,2)") for c in ("stake", "payout"))
    measured = F.when(stake > 0, (stake - payout).cast("double") / stake.cast("double"))
    return rows.select("game_id", "n_wagers", "n_open", stake.alias("stake"), payout.alias("payout"), measured.alias("measured_ratio"), "catalog_ratio")


def sessions(wagers: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Sessions of each user: their first and last wager and number of wagers.

    ``wagers`` has a user and ``bet_time_utc``. Wagers of one user lie in one
    session while at most ``gap`` minutes pass between them. Those within the
    same ``gap`` minutes of the clock always do, so they are counted together
    before a user's times are put in order, however much the user plays.
    """
    slot = F.floor(F.timestamp_diff("MINUTE", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("bet_time_utc")) / gap)
    slots = wagers.groupBy(*USER, slot.alias("slot")).agg(F.min("bet_time_utc").alias("first"), F.max("bet_time_utc").alias("last"), F.count(F.lit(1)).alias("n_wagers"))
    in_order = Window.partitionBy(*USER).orderBy("slot")
    pause = F.timestamp_diff("MICROSECOND", F.lag("last").over(in_order), F.col("first"))
    begins = slots.withColumn("begins", F.coalesce(pause > gap * 60_000_000, F.lit(True)).cast("int"))
    numbered = begins.withColumn("session", F.sum("begins").over(in_order))
    return numbered.groupBy(*USER, "session").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n_wagers").alias("n_wagers"))


def online_time(spark: SparkSession, tables: str) -> DataFrame:
    """Users, sessions and mean session length in minutes per site and UTC day on which the sessions begin."""
    t = Tables(spark, tables)
    first = activity.one_delivery(t.wagers.select("wager_id", "provider_id", "site_id", "account", "bet_time", "loaded_at"))
    rows = sessions(activity.utc_wagers(first, t.providers).withColumn("account", norm_account()))
    minutes = F.timestamp_diff("MICROSECOND", F.col("first"), F.col("last")) / 60_000_000
    return rows.groupBy("site_id", F.to_date("first").alias("start_date")).agg(
        F.countDistinct("account").alias("n_users"), F.count(F.lit(1)).alias("n_sessions"), F.sum("n_wagers").alias("n_wagers"), F.avg(minutes).alias("mean_minutes"))
