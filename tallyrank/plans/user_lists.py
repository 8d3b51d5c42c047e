"""Personal list jobs: neighbours of played games, without played games,
padded from the hot list, in the published slot order.

History is the distinct (user, game) pairs of the 168 hours before the run.
Neighbours come from the newest similarity snapshot whose run completed.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.functions.hashing import stable_bucket
from tallyrank.functions.keys import USER
from tallyrank.operators import activity, catalog, lists
from tallyrank.plans import calendar as cal
from tallyrank.sources import sinks
from tallyrank.sources.snapshots import latest_completed_snapshot
from tallyrank.session import materialize
from tallyrank.sources.tables import Tables

CANDIDATES = 30
LIST_LEN = 12
BUCKETS = 20


# ---- shared steps -------------------------------------------------------------

def window_facts(t: Tables, as_of=cal.LIST_RUN_AT, hours: int = cal.HISTORY_HOURS) -> DataFrame:
    """Distinct facts of the look-back window, computed once: history, own
    stake and the hot list all read them."""
    def build():
        facts = activity.facts_in_window(t.hourly_activity, as_of - dt.timedelta(hours=hours), as_of)
        return materialize(facts.select("hour_end", *USER, "game_id", "stake_sum", "bet_count"))
    return t.derived(("window_facts", as_of, hours), build)


def history_of(t: Tables, as_of=cal.LIST_RUN_AT) -> DataFrame:
    return activity.user_history(window_facts(t, as_of))


def neighbors_of(t: Tables) -> DataFrame:
    return latest_completed_snapshot(t.item_neighbors, t.run_log, "similarity", "production")


def own_stake(t: Tables, as_of=cal.LIST_RUN_AT) -> DataFrame:
    return window_facts(t, as_of).groupBy(*USER, "game_id").agg(F.sum("stake_sum").alias("own"))


def hot_by_stake(facts: DataFrame, eligible: DataFrame | None = None, n: int | None = None) -> DataFrame:
    """Games ranked by summed stake in the window, then game id.

    With ``n`` this is a global top-n (kept per task and merged); without it,
    the full ranking of at most the catalog's games.
    """
    per_game = facts.groupBy("game_id").agg(F.sum("stake_sum").alias("_stake"))
    if eligible is not None:
        per_game = per_game.join(eligible, "game_id", "left_semi")
    if n is not None:
        per_game = per_game.orderBy(F.col("_stake").desc(), "game_id").limit(n)
    order = F.struct((-F.col("_stake")).alias("s"), F.col("game_id").alias("g"))
    return per_game.select(order.alias("rank"), "game_id")


def scored_candidates(t: Tables, as_of=cal.LIST_RUN_AT) -> DataFrame:
    return lists.candidate_scores(history_of(t, as_of), neighbors_of(t), USER)


def candidates(t: Tables, k: int = CANDIDATES) -> DataFrame:
    return lists.rank_candidates(scored_candidates(t), USER, k)


def unplayed_top(t: Tables, k: int = LIST_LEN) -> DataFrame:
    hist = history_of(t)
    fresh = scored_candidates(t).join(hist, list(USER) + ["game_id"], "left_anti")
    return lists.rank_candidates(fresh, USER, k)


def played_arrays(t: Tables) -> DataFrame:
    return history_of(t).groupBy(*USER).agg(F.collect_set("game_id").alias("played"))


def padded(t: Tables, k: int = LIST_LEN) -> DataFrame:
    listed = lists.ordered_array(unplayed_top(t, k), USER, "rank", "game_id", "listed")
    hot = lists.hot_array(hot_by_stake(window_facts(t)))
    filled = lists.backfill(listed, played_arrays(t), USER, hot, k, exclude_col="played")
    return lists.explode_ranked(filled, USER, "_items", "_n_listed", "game_id")


# ---- jobs ---------------------------------------------------------------------

def latest_similarity_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Neighbour rows of the newest snapshot whose similarity run completed."""
    return neighbors_of(Tables(spark, tables)).select("snapshot_ts", "game_id", "neighbor_id", "sim")


def decode_item_keys(spark: SparkSession, tables: str) -> DataFrame:
    """The chosen neighbour snapshot keyed by provider and code."""
    t = Tables(spark, tables)
    return catalog.decode_neighbors(neighbors_of(t), t.game_catalog)


def user_candidates(spark: SparkSession, tables: str, k: int = CANDIDATES) -> DataFrame:
    """Up to 30 candidates per recent user by best similarity to a played game."""
    return candidates(Tables(spark, tables), k)


def drop_seen(spark: SparkSession, tables: str) -> DataFrame:
    """Candidates minus games the user played in the look-back window."""
    t = Tables(spark, tables)
    return candidates(t).join(history_of(t), list(USER) + ["game_id"], "left_anti").select(
        *USER, "rank", "game_id", "score")


def top_k_per_user(spark: SparkSession, tables: str, k: int = LIST_LEN) -> DataFrame:
    """Each user's twelve best unplayed candidates."""
    return unplayed_top(Tables(spark, tables), k)


def rerank_by_history(spark: SparkSession, tables: str, k: int = LIST_LEN) -> DataFrame:
    """Candidates reordered by the user's own stake on them, zero if unplayed."""
    t = Tables(spark, tables)
    return lists.rerank_by_value(candidates(t), own_stake(t), USER, "own", k)


def vote_ensemble(spark: SparkSession, tables: str, k: int = LIST_LEN) -> DataFrame:
    """Twelve games per user named most often by three lists, by own stake."""
    t = Tables(spark, tables)
    cands = candidates(t)
    users = cands.select(*USER).distinct()
    hot = lists.hot_array(hot_by_stake(window_facts(t), n=k))
    hot_rows = users.select(*USER, F.posexplode(hot).alias("_p", "game_id")).select(
        *USER, (F.col("_p") + 1).alias("rank"), "game_id")
    by_history = lists.rerank_by_value(cands, own_stake(t), USER, "own", k)
    picked = lists.vote([unplayed_top(t, k), by_history, hot_rows], USER, k)
    own = own_stake(t)
    rows = picked.join(own, list(USER) + ["game_id"], "left").withColumn(
        "own", F.coalesce("own", F.lit(0).cast("decimal(28,2)")))
    from tallyrank.functions.ordering import keep_top
    return keep_top(rows, list(USER), [F.col("own").desc(), F.col("votes").desc(), "game_id"], k).select(
        *USER, F.col("rank").cast("int"), "game_id", "votes")


def backfill_user_lists(spark: SparkSession, tables: str, k: int = LIST_LEN) -> DataFrame:
    """Every recent user's list padded to twelve with unseen, unlisted hot games."""
    return padded(Tables(spark, tables), k)


def backfill_user_lists_positional(spark: SparkSession, tables: str, k: int = LIST_LEN) -> DataFrame:
    """Lists of length m followed by hot ranks m+1..12, unchecked."""
    t = Tables(spark, tables)
    hot = lists.hot_array(hot_by_stake(window_facts(t), n=k))
    return lists.positional_backfill(unplayed_top(t, k), USER, hot, k)


def user_slots(spark: SparkSession, tables: str) -> DataFrame:
    """Padded lists as one wide row per user in the published slot order."""
    rows = padded(Tables(spark, tables))
    return lists.to_slots(rows, USER, "rank", "game_id", lists.USER_SLOT_RANKS, "slot_")


def personal_lists_frame(t: Tables, as_of=cal.LIST_RUN_AT, k: int = LIST_LEN) -> DataFrame:
    """Twelve eligible, unplayed games per history user, in slot order."""
    facts = window_facts(t, as_of)
    hist = activity.user_history(facts)
    eligible = catalog.eligible_games(t.game_catalog, t.blocked_providers)
    cands = (lists.candidate_scores(hist, neighbors_of(t), USER)
                  .join(hist, list(USER) + ["game_id"], "left_anti")
                  .join(eligible, "game_id", "left_semi"))
    top = lists.rank_candidates(cands, USER, k)
    listed = lists.ordered_array(top, USER, "rank", "game_id", "listed")
    played = hist.groupBy(*USER).agg(F.collect_set("game_id").alias("played"))
    hot = lists.hot_array(hot_by_stake(facts, eligible))
    filled = lists.backfill(listed, played, USER, hot, k, exclude_col="played")
    return lists.array_slots(filled, USER, "_items", lists.USER_SLOT_RANKS, "slot_")


def personal_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Twelve recommended games per recently active user, in published slot order."""
    return personal_lists_frame(Tables(spark, tables))


def publish_personal_lists(spark: SparkSession, tables: str, target_root: str, run_at: dt.datetime,
                           environment: str = "production", max_wait_s: float = 1800,
                           poll_s: float = 30) -> int:
    """The daily personal-list job.

    Waits (up to ``max_wait_s``) until no provider load of the look-back
    window is pending, builds the lists, writes them as one snapshot stamped
    with the run time and split into stable user buckets, and logs the run.
    """
    from tallyrank.operators.audit import pending_loads
    t = Tables(spark, tables)
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    log_path = f"{target_root}/run_log"
    deadline = time.monotonic() + max_wait_s
    start = run_at - dt.timedelta(hours=cal.HISTORY_HOURS)
    while True:
        pending = pending_loads(Tables(spark, tables).load_status, start, run_at).limit(1).count()
        if not pending:
            break
        if time.monotonic() >= deadline:
            sinks.log_run(spark, log_path, "personal_lists", environment, run_at, started, None,
                          "timeout waiting for loads")
            raise TimeoutError("provider loads still pending")
        time.sleep(poll_s)
    wide = personal_lists_frame(t, run_at)
    text = F.concat_ws("|", F.col("site_id").cast("string"), F.col("account"))
    out = wide.withColumn("bucket", stable_bucket(text, BUCKETS)).repartition("bucket")
    n = sinks.publish_snapshot(out, f"{target_root}/personal_lists_{environment}", run_at, "snapshot_ts", ["bucket"])
    sinks.log_run(spark, log_path, "personal_lists", environment, run_at, started, n)
    return n
