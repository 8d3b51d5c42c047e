"""Item-to-item list jobs from daily play-count snapshots.

The newest snapshot is mapped to catalog games on (provider_id, game_code);
users are (site_code, member_id). Similarity is the cosine of the games'
play-count columns; lists prefer other categories, then other providers, and
are padded from the most-played games.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrank.functions.keys import MEMBER, game_key
from tallyrank.functions.ordering import ranked
from tallyrank.operators import catalog, lists, similarity
from tallyrank.operators.indexing import dense_index
from tallyrank.plans import calendar as cal
from tallyrank.sources import sinks
from tallyrank.sources.snapshots import latest_rows
from tallyrank.session import materialize
from tallyrank.sources.tables import Tables

TOP_COLS = [f"top_{i}" for i in range(1, 11)]


# ---- shared steps -------------------------------------------------------------

def newest_counts(t: Tables) -> DataFrame:
    return latest_rows(t.play_counts, "snapshot")


def counts_of_day(t: Tables, day: dt.date) -> DataFrame:
    return t.play_counts.filter(F.col("snapshot") == F.lit(day))


def mapped_counts(t: Tables, counts: DataFrame | None = None) -> DataFrame:
    return catalog.map_to_catalog(newest_counts(t) if counts is None else counts, t.game_catalog)


def matrix_of(t: Tables, counts: DataFrame | None = None) -> DataFrame:
    """The user-by-game matrix, computed once: pair statistics, norms and
    spectra all read it."""
    build = lambda: materialize(similarity.interaction_matrix(mapped_counts(t, counts), MEMBER))
    return build() if counts is not None else t.derived("newest_matrix", build)


def hot_by_reach(t: Tables, counts: DataFrame | None = None, n: int = 10) -> DataFrame:
    """Top ``n`` games by play-count rows in a snapshot, blocked providers out."""
    rows = (newest_counts(t) if counts is None else counts).join(
        catalog.blocked_provider_ids(t.blocked_providers), "provider_id", "left_anti")
    per_game = catalog.map_to_catalog(rows, t.game_catalog).groupBy("game_id").agg(
        F.count(F.lit(1)).alias("n_rows"))
    top = per_game.orderBy(F.col("n_rows").desc(), "game_id").limit(n)
    keys = t.game_catalog.select("game_id", "provider_id", "game_code")
    return top.join(keys, "game_id").select(
        ranked([], [F.col("n_rows").desc(), "game_id"]).cast("int").alias("rank"),
        "game_id", "provider_id", "game_code", "n_rows")


def game_facts(t: Tables) -> DataFrame:
    return t.game_catalog.select("game_id", "category", "provider_id")


def excluded_games(t: Tables) -> DataFrame:
    return catalog.games_of_blocked_providers(t.game_catalog, t.blocked_providers)


def diverse_lists(t: Tables, k: int = 10, cutoff: float = 0.1, matrix: DataFrame | None = None) -> DataFrame:
    sim = similarity.item_cosine(matrix_of(t) if matrix is None else matrix, MEMBER)
    return lists.diverse_neighbors(sim, game_facts(t), excluded_games(t), k, cutoff)


def padded_lists(t: Tables, k: int = 10, cutoff: float = 0.1, matrix: DataFrame | None = None) -> DataFrame:
    """Each game's list as ranked rows, built from ``matrix`` or the newest snapshot; hot games are the newest snapshot's."""
    matrix = matrix_of(t) if matrix is None else matrix
    sources = matrix.select("game_id").distinct()
    listed = lists.ordered_array(diverse_lists(t, k, cutoff, matrix), ["game_id"], "rank", "neighbor_id", "listed")
    hot = lists.hot_array(hot_by_reach(t))
    filled = lists.backfill(listed, sources, ["game_id"], hot, k, self_col="game_id")
    return lists.explode_ranked(filled, ["game_id"], "_items", "_n_listed", "neighbor_id")


# ---- jobs ---------------------------------------------------------------------

def interaction_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Long user-by-game play-count matrix of the newest snapshot."""
    return matrix_of(Tables(spark, tables)).select(*MEMBER, "game_id", "value")


def snapshot_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """Newest snapshot's mapped play counts with a 1-based dense user index."""
    t = Tables(spark, tables)
    cells = mapped_counts(t).groupBy(*MEMBER, "game_id").agg(F.sum("play_count").alias("play_count"))
    users = dense_index(cells, MEMBER, "user_idx", base=1)
    return cells.join(users, list(MEMBER)).select("user_idx", *MEMBER, "game_id", "play_count")


def modelled_game_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Games of the newest snapshot with code, category, provider and block flag."""
    t = Tables(spark, tables)
    games = mapped_counts(t).select("game_id").distinct()
    blocked = catalog.blocked_provider_ids(t.blocked_providers).withColumn("excluded", F.lit(True))
    return (games.join(t.game_catalog.select("game_id", "provider_id", "game_code", "category"), "game_id")
                 .join(blocked, "provider_id", "left")
                 .select("game_id", "provider_id", "game_code", "category",
                         F.coalesce("excluded", F.lit(False)).alias("excluded")))


def hot_games_by_reach(spark: SparkSession, tables: str) -> DataFrame:
    """Top ten games by play-count rows of the newest snapshot."""
    return hot_by_reach(Tables(spark, tables))


def item_cosine(spark: SparkSession, tables: str) -> DataFrame:
    """Cosine of every pair of games sharing a user in the newest snapshot."""
    return similarity.item_cosine(matrix_of(Tables(spark, tables)), MEMBER)


def item_cooccurrence(spark: SparkSession, tables: str) -> DataFrame:
    """Value-weighted co-occurrence of every pair of games sharing a user."""
    return similarity.item_cooccurrence(matrix_of(Tables(spark, tables)), MEMBER)


def item_distance(spark: SparkSession, tables: str) -> DataFrame:
    """Euclidean, Manhattan and cosine distance of every pair of games."""
    return similarity.item_distance(matrix_of(Tables(spark, tables)), MEMBER)


def top_neighbors(spark: SparkSession, tables: str, n: int = 12) -> DataFrame:
    """Twelve nearest games per game, never pointing at never-recommended categories."""
    t = Tables(spark, tables)
    sim = similarity.item_cosine(matrix_of(t), MEMBER)
    bad = catalog.games_in_categories(t.game_catalog.select("game_id"), t.game_catalog, t.providers)
    return lists.top_neighbors(sim, n, bad.select("game_id"))


def diverse_neighbors(spark: SparkSession, tables: str, k: int = 10, cutoff: float = 0.1) -> DataFrame:
    """Up to ten diverse neighbours per game above the similarity cutoff."""
    return diverse_lists(Tables(spark, tables), k, cutoff)


def backfill_item_lists(spark: SparkSession, tables: str, k: int = 10, cutoff: float = 0.1) -> DataFrame:
    """Diverse lists completed to ten from the most-played games."""
    return padded_lists(Tables(spark, tables), k, cutoff)


def wide_item_lists(t: Tables, k: int = 10, cutoff: float = 0.1) -> DataFrame:
    """One row per game of the matrix, also if its list is empty."""
    rows = padded_lists(t, k, cutoff)
    keys = catalog.game_keys(t.game_catalog)
    decoded = rows.join(keys.select(F.col("game_id").alias("neighbor_id"), F.col("game_key").alias("_key")),
                        "neighbor_id")
    wide = lists.to_slots(decoded, ["game_id"], "rank", "_key", range(1, k + 1), "top_")
    sources = keys.join(matrix_of(t), "game_id", "left_semi").select("game_id", "provider_id", "game_code")
    return sources.join(wide, "game_id", "left").select(
        "provider_id", "game_code", *[f"top_{i}" for i in range(1, k + 1)])


def similar_item_lists(spark: SparkSession, tables: str, k: int = 10, cutoff: float = 0.1) -> DataFrame:
    """Ten diverse similar games per game as published wide rows."""
    return wide_item_lists(Tables(spark, tables), k, cutoff)


def truncated_svd(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """Leading singular values of the newest play-count matrix."""
    _, sigma, _, _ = similarity.components(matrix_of(Tables(spark, tables)), MEMBER, k=k)
    return spark.createDataFrame([(i, float(s)) for i, s in enumerate(sigma, 1)], "rank int, sigma double")


def energy_rank(spark: SparkSession, tables: str, share: float = 0.9) -> DataFrame:
    """Fewest singular components holding ``share`` of the matrix energy."""
    _, sigma, _, total = similarity.components(matrix_of(Tables(spark, tables)), MEMBER, share=share)
    at_k = float((sigma ** 2).sum()) / total if total else 0.0
    return spark.createDataFrame([(len(sigma), total, at_k)], "k int, total_energy double, share_at_k double")


#: Input checks whose failure doesn't stop publishing: new games have no players yet.
REPORTED_CHECKS = ("catalog_not_in_matrix",)


def publish_similar_item_lists(spark: SparkSession, tables: str, database: str, log_path: str,
                               environment: str, snapshot: dt.date,
                               retention_days: int = cal.RETENTION_DAYS, strict: bool = True) -> int:
    """The nightly item-list job: audit inputs, build, publish the day's
    snapshot into ``<database>.item_lists_<environment>`` (replacing a rerun),
    expire old snapshots and log the run as ``Completed:<rows>``."""
    from tallyrank.plans.audits import audit_inputs_frame
    t = Tables(spark, tables)
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    failed = audit_inputs_frame(t).filter(~F.col("passed") & ~F.col("check").isin(*REPORTED_CHECKS)).collect()
    if failed and strict:
        sinks.log_run(spark, log_path, "item_lists", environment, started, started, None,
                      "input audit failed: " + ", ".join(r["check"] for r in failed))
        raise RuntimeError(f"input audit failed: {failed}")
    wide = wide_item_lists(t).select(F.lit(environment).alias("environment"), "provider_id", "game_code",
                                     *TOP_COLS)
    target = f"{database}.item_lists_{environment}"
    n = sinks.publish_day(wide, target, snapshot)
    sinks.drop_old_partitions(spark, target, snapshot, retention_days)
    sinks.log_run(spark, log_path, "item_lists", environment,
                  dt.datetime.combine(snapshot, dt.time()), started, n)
    return n
