"""List jobs replayed on data whose outcome is known.

``validate_item_lists`` holds users back: the similar-game lists are built
without them and must name the games that they play together.
``backtest_personal_lists`` goes back in time: the personal lists of past days
are made from what was known then, and compared with the next day's play.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyrank.functions.hashing import stable_bucket
from tallyrank.functions.keys import MEMBER, USER
from tallyrank.functions.ordering import keep_top
from tallyrank.functions.timecols import shift_hours, ts_lit
from tallyrank.operators import activity, catalog, lists, similarity
from tallyrank.plans import calendar as cal
from tallyrank.plans import item_lists as il
from tallyrank.session import materialize
from tallyrank.sources.snapshots import completed_run_dates
from tallyrank.sources.tables import Tables

#: Users held back by their stable bucket out of 100: the first, and the one after the last.
HOLDOUT = {"validation": (0, 10), "test": (10, 15)}
BACKTEST_RUNS = tuple(dt.datetime(2024, 3, day) for day in (17, 18, 19))
SOURCES = ("similar", "hot")


def ratio(a: str, b: str | Column) -> Column:
    """a / b with fractions, null where b is 0."""
    return F.try_divide(F.col(a).cast("double"), (F.col(b) if isinstance(b, str) else b).cast("double"))


# ---- held-out users ---------------------------------------------------------------

def with_holdout(cells: DataFrame, holdout: dict[str, tuple[int, int]] = HOLDOUT) -> DataFrame:
    """``cells`` with the ``split`` that each user is held back for, null for the others."""
    bucket = stable_bucket(F.concat_ws("|", "site_code", F.col("member_id").cast("string")), 100)
    split = F.coalesce(*[F.when(F.col("_bucket").between(a, b - 1), name) for name, (a, b) in holdout.items()])
    return cells.withColumn("_bucket", bucket).withColumn("split", split).drop("_bucket")


def holdout_truths(cells: DataFrame, k: int) -> DataFrame:
    """Each game's ``k`` games of highest co-occurrence among the users of ``cells``, numbered by ``place``."""
    cooc = similarity.item_cooccurrence(cells, MEMBER)
    return keep_top(cooc, ["game_id"], [F.desc("cooc"), "neighbor_id"], k, "place").select("game_id", "place", "neighbor_id")


def holdout_scores(listed: DataFrame, sources: DataFrame, truths: DataFrame, splits: tuple[str, ...], k: int = 10) -> DataFrame:
    """Coverage, precision and recall of item lists for each split and j = 1..k.

    ``listed`` is (game_id, rank, neighbor_id), ``sources`` the games that have
    a list, maybe an empty one, and ``truths`` (split, game_id, place,
    neighbor_id). The figures of j are running sums over at most k counts.
    """
    n_sources = sources.select(F.count(F.lit(1))).scalar()
    reached = listed.groupBy("neighbor_id").agg(F.min("rank").alias("j")).groupBy("j").agg(F.count(F.lit(1)).alias("new"))
    known = truths.join(sources, "game_id", "left_semi").join(listed.select("game_id", "neighbor_id", F.lit(1).alias("hit")), ["game_id", "neighbor_id"], "left")
    found = known.groupBy("split", F.col("place").alias("j")).agg(F.count(F.lit(1)).alias("truths"), F.count("hit").alias("hits"), F.count_if(F.col("place") == 1).alias("tested"))
    frame = listed.sparkSession.range(1, k + 1).select(F.explode(F.array(*map(F.lit, splits))).alias("split"), F.col("id").cast("int").alias("j"))
    so_far = Window.partitionBy("split").orderBy("j")
    rows = frame.join(reached, "j", "left").join(found, ["split", "j"], "left").fillna(0)
    rows = rows.select("split", "j", n_sources.alias("n_sources"), *[F.sum(c).over(so_far).alias(c) for c in ("new", "truths", "hits", "tested")])
    return rows.select("split", "j", "n_sources", ratio("new", "n_sources").alias("coverage"), F.col("tested").alias("n_tested"), "hits",
                       ratio("hits", F.col("tested") * k).alias("precision"), ratio("hits", "truths").alias("recall"))


def item_list_validation(t: Tables, k: int = 10) -> DataFrame:
    cells = materialize(with_holdout(il.matrix_of(t)))
    building = cells.where("split is null").drop("split")
    listed = materialize(il.padded_lists(t, k, matrix=building).select("game_id", "rank", "neighbor_id"))
    truths = [holdout_truths(cells.where(F.col("split") == name), k).withColumn("split", F.lit(name)) for name in HOLDOUT]
    return holdout_scores(listed, building.select("game_id").distinct(), reduce(DataFrame.unionByName, truths), tuple(HOLDOUT), k)


def validate_item_lists(spark: SparkSession, tables: str) -> DataFrame:
    """How well similar-game lists built without some users predict what those users play together.

    The lists follow the rules of the published ones. A held-out user's games
    tell which games belong together: a game's truths are the j games played
    most along with it. Coverage is the share of games that the first j places
    of all lists reach.
    """
    return item_list_validation(Tables(spark, tables))


# ---- past days --------------------------------------------------------------------

def by_run(rows: DataFrame, time: str, runs: tuple[dt.datetime, ...], after: int, until: int) -> DataFrame:
    """Rows for every run ``as_of`` that has them between ``after`` (exclusive) and ``until`` hours from it.

    Runs are a few literals, so that no join is needed and the outer bounds
    reach the scan.
    """
    hours = dt.timedelta(hours=1)
    rows = rows.where((F.col(time) > ts_lit(min(runs) + after * hours)) & (F.col(time) <= ts_lit(max(runs) + until * hours)))
    own = F.filter(F.array(*map(ts_lit, runs)), lambda run: (F.col(time) > shift_hours(run, after)) & (F.col(time) <= shift_hours(run, until)))
    return rows.withColumn("as_of", F.explode(own))


def neighbors_by_run(neighbors: DataFrame, run_log: DataFrame, runs: tuple[dt.datetime, ...]) -> DataFrame:
    """For every run the newest neighbour snapshot before it whose similarity run was completed; none if there isn't any."""
    days = completed_run_dates(run_log, "similarity")
    snapshots = neighbors.select("snapshot_ts").distinct().join(days, F.to_date("snapshot_ts") == F.col("_run_date"), "left_semi")
    earlier = F.explode(F.filter(F.array(*map(ts_lit, runs)), lambda run: F.col("snapshot_ts") < run))
    newest = snapshots.select(earlier.alias("as_of"), "snapshot_ts").groupBy("as_of").agg(F.max("snapshot_ts").alias("snapshot_ts"))
    return neighbors.join(newest, "snapshot_ts").select("as_of", "game_id", "neighbor_id", "sim")


def replayed_lists(facts: DataFrame, history: DataFrame, neighbors: DataFrame, eligible: DataFrame, k: int = 12) -> DataFrame:
    """The personal lists of several runs in one plan, by the rules of the daily job: (as_of, user, rank, game_id, source).

    ``facts`` and ``history`` hold the rows and the distinct user-game pairs of
    each run's window, ``neighbors`` each run's snapshot.
    """
    keys = ["as_of", *USER]
    scores = history.join(neighbors, ["as_of", "game_id"]).groupBy(*keys, F.col("neighbor_id").alias("game_id")).agg(F.max("sim").alias("score"))
    fresh = scores.join(history, [*keys, "game_id"], "left_anti").join(eligible, "game_id", "left_semi")
    listed = lists.ordered_array(lists.rank_candidates(fresh, keys, k), keys, "rank", "game_id", "listed")
    stakes = facts.join(eligible, "game_id", "left_semi").groupBy("as_of", "game_id").agg((-F.sum("stake_sum")).alias("stake"))
    hot = lists.ordered_array(stakes.select("as_of", "game_id", F.struct("stake", "game_id").alias("place")), ["as_of"], "place", "game_id", "hot")
    played = history.groupBy(*keys).agg(F.collect_set("game_id").alias("played")).join(hot, "as_of", "left")
    filled = lists.backfill(listed, played, keys, F.coalesce("hot", F.array().cast("array<int>")), k, exclude_col="played")
    return lists.explode_ranked(filled, keys, "_items", "_n_listed", "game_id")


def list_backtest(t: Tables, runs: tuple[dt.datetime, ...] = BACKTEST_RUNS) -> DataFrame:
    raw = t.hourly_activity
    first, last = min(runs) - dt.timedelta(hours=cal.HISTORY_HOURS), max(runs) + dt.timedelta(hours=24)
    facts = materialize(activity.facts_in_window(raw, first, last).select("hour_end", *USER, "game_id", "stake_sum"))
    eligible = catalog.eligible_games(t.game_catalog, t.blocked_providers)
    before = by_run(facts, "hour_end", runs, -cal.HISTORY_HOURS, 0)
    history = materialize(before.select("as_of", *USER, "game_id").distinct())
    listed = replayed_lists(before, history, neighbors_by_run(t.item_neighbors, t.run_log, runs), eligible)
    taken_up = (by_run(facts, "hour_end", runs, 0, 24).groupBy("as_of", *USER, "game_id").agg(F.sum("stake_sum").alias("stake")).where("stake > 0")
                .join(eligible, "game_id", "left_semi").join(history, ["as_of", *USER, "game_id"], "left_anti")
                .join(history.select("as_of", *USER).distinct(), ["as_of", *USER], "left_semi")
                .select("as_of", *USER, "game_id", F.lit(1).alias("hit")))
    hits = listed.join(taken_up, ["as_of", *USER, "game_id"], "left").groupBy("as_of", "source").agg(F.count(F.lit(1)).alias("n_listed"), F.count("hit").alias("n_hits"))
    new = taken_up.groupBy("as_of").agg(F.count(F.lit(1)).alias("n_new"))
    frame = t.spark.range(1).select(F.explode(F.array(*map(ts_lit, runs))).alias("as_of")).select("as_of", F.explode(F.array(*map(F.lit, SOURCES))).alias("source"))
    rows = frame.join(hits, ["as_of", "source"], "left").join(new, "as_of", "left").fillna(0)
    return rows.select("as_of", "source", "n_listed", "n_hits", "n_new", ratio("n_hits", "n_listed").alias("precision"), ratio("n_hits", "n_new").alias("recall"))


def backtest_personal_lists(spark: SparkSession, tables: str) -> DataFrame:
    """How many games named by the personal lists of past days their users newly took up the day after.

    Each day's lists are made from the look-back window and the neighbour
    snapshot of that time. A day without a snapshot has hot games only. Similar
    and hot games are counted apart.
    """
    return list_backtest(Tables(spark, tables))
