"""Lookups against the game catalog, providers and block lists.

The catalog, provider and block tables are dimensions: their size follows the
number of games, not the volume of play. Joins against them are written as
plain equi-joins and left to Spark's size-checked broadcast choice
(``autoBroadcastJoinThreshold`` on statistics, and adaptive execution on
runtime sizes), which falls back to a shuffle join when a side is large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.functions.keys import game_key

# Provider categories whose games are never recommended: lottery, live video, sports.
NEVER_RECOMMENDED_CATEGORIES = ("彩票", "視訊", "體育")


def blocked_provider_ids(blocked: DataFrame) -> DataFrame:
    """Distinct provider ids of the block list (a provider under two suppliers counts once)."""
    return blocked.select("provider_id").where(F.col("provider_id").isNotNull()).distinct()


def games_of_blocked_providers(catalog: DataFrame, blocked: DataFrame) -> DataFrame:
    return catalog.join(blocked_provider_ids(blocked), "provider_id", "left_semi").select("game_id")


def exclude_blocked_games(rows: DataFrame, catalog: DataFrame, blocked: DataFrame,
                          game_col: str = "game_id") -> DataFrame:
    """Rows whose game belongs to a blocked provider removed; unknown games kept."""
    bad = games_of_blocked_providers(catalog, blocked).withColumnRenamed("game_id", game_col)
    return rows.join(bad, game_col, "left_anti")


def games_in_categories(games: DataFrame, catalog: DataFrame, providers: DataFrame,
                        categories=NEVER_RECOMMENDED_CATEGORIES) -> DataFrame:
    """Games whose provider's category is one of ``categories`` (exact text).

    Games missing from the catalog, or whose provider is unknown, are skipped.
    """
    provs = providers.select("provider_id", "category").filter(F.col("category").isin(*categories))
    return (games.select("game_id").distinct()
                 .join(catalog.select("game_id", "provider_id"), "game_id", "inner")
                 .join(provs, "provider_id", "inner")
                 .select("game_id", "provider_id", "category"))


def eligible_games(catalog: DataFrame, blocked: DataFrame,
                   categories=NEVER_RECOMMENDED_CATEGORIES) -> DataFrame:
    """Catalog games that may be recommended: provider not blocked, and the
    game's own catalog category not among ``categories``."""
    return (catalog.filter(~F.col("category").isin(*categories))
                   .select("game_id", "provider_id")
                   .join(blocked_provider_ids(blocked), "provider_id", "left_anti")
                   .select("game_id"))


def map_to_catalog(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach ``game_id`` by (provider_id, game_code); unmapped rows and null codes drop out."""
    keys = catalog.select("provider_id", "game_code", "game_id")
    return rows.join(keys, ["provider_id", "game_code"], "inner")


def game_keys(catalog: DataFrame) -> DataFrame:
    """game_id with its published text key."""
    return catalog.select("game_id", "provider_id", "game_code", game_key().alias("game_key"))


def decode_neighbors(neighbors: DataFrame, catalog: DataFrame) -> DataFrame:
    """Neighbour rows keyed by provider and code: the source becomes
    (provider_id, game_code), the neighbour its text key. Rows whose source or
    neighbour is not in the catalog are dropped."""
    src = catalog.select("game_id", "provider_id", "game_code")
    dst = catalog.select(F.col("game_id").alias("neighbor_id"), game_key().alias("neighbor_key"))
    return (neighbors.join(src, "game_id", "inner").join(dst, "neighbor_id", "inner")
                     .select("provider_id", "game_code", "neighbor_key", "sim"))
