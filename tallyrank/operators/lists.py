"""Ranked lists: neighbour cuts, candidate scoring, backfill and reshaping.

Lists are long DataFrames with an explicit ``rank``; the wide slot form is
produced only at the end. Ties follow one rule everywhere: score rounded to
six places, descending, then the lower id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrank.functions.ordering import keep_top, score_desc

# Published order of personal list slots: slot s shows the game of rank USER_SLOT_RANKS[s - 1].
USER_SLOT_RANKS = (3, 1, 2, 4, 7, 5, 6, 8, 11, 9, 10, 12)


def top_neighbors(sim: DataFrame, n: int = 12, excluded_targets: DataFrame | None = None) -> DataFrame:
    """Top ``n`` neighbours per game without self; excluded games may be
    sources but never targets."""
    rows = sim.filter(F.col("game_id") != F.col("neighbor_id"))
    if excluded_targets is not None:
        rows = rows.join(excluded_targets.select(F.col("game_id").alias("neighbor_id")), "neighbor_id", "left_anti")
    return keep_top(rows, ["game_id"], [score_desc("sim"), "neighbor_id"], n).select(
        "game_id", F.col("rank").cast("int"), "neighbor_id", "sim")


def diverse_neighbors(sim: DataFrame, games: DataFrame, excluded: DataFrame, k: int = 10,
                      cutoff: float = 0.1) -> DataFrame:
    """Up to ``k`` neighbours above ``cutoff`` ordered by diversity tier.

    Tier 1 is another category, tier 2 the same category from another
    provider, tier 3 the same category and provider. ``games`` gives each
    game's category and provider; ``excluded`` lists games never shown.
    """
    if k < 0 or cutoff < 0:
        raise ValueError("k and cutoff must not be negative")
    k = int(k)
    src = games.select("game_id", F.col("category").alias("_cat_i"), F.col("provider_id").alias("_prov_i"))
    dst = games.select(F.col("game_id").alias("neighbor_id"), F.col("category").alias("_cat_j"),
                       F.col("provider_id").alias("_prov_j"))
    rows = (sim.filter((F.col("sim") > cutoff) & (F.col("game_id") != F.col("neighbor_id")))
               .join(excluded.select(F.col("game_id").alias("neighbor_id")), "neighbor_id", "left_anti")
               .join(src, "game_id").join(dst, "neighbor_id"))
    tier = (F.when(F.col("_cat_i") != F.col("_cat_j"), 1)
             .when(F.col("_prov_i") != F.col("_prov_j"), 2).otherwise(3))
    rows = rows.withColumn("tier", tier.cast("int"))
    return keep_top(rows, ["game_id"], ["tier", score_desc("sim"), "neighbor_id"], k).select(
        "game_id", F.col("rank").cast("int"), "neighbor_id", "tier", "sim")


def ordered_array(df: DataFrame, key_cols, rank_col: str, item_col: str, name: str) -> DataFrame:
    """Each key's items as an array in rank order (lists are short, at most k)."""
    arr = F.sort_array(F.collect_list(F.struct(F.col(rank_col).alias("r"), F.col(item_col).alias("x"))))
    return df.groupBy(*key_cols).agg(F.transform(arr, lambda s: s["x"]).alias(name))


def hot_array(hot: DataFrame, rank_col: str = "rank", item_col: str = "game_id") -> Column:
    """The hot list as one array literal, evaluated once as a scalar subquery.

    The hot list is a top-k result (or the ranked eligible catalog), so its
    size is bounded by the catalog, never by activity volume.
    """
    arr = F.sort_array(F.collect_list(F.struct(F.col(rank_col).alias("r"), F.col(item_col).alias("x"))))
    return hot.select(F.transform(arr, lambda s: s["x"])).scalar()


def explode_ranked(df: DataFrame, key_cols, array_col: str, n_listed: str, item_col: str,
                   rank_col: str = "rank") -> DataFrame:
    """Array rows to ranked rows, tagged 'similar' for the list and 'hot' for fill."""
    rows = df.select(*key_cols, n_listed, F.posexplode(array_col).alias("_pos", item_col))
    return rows.select(*key_cols, (F.col("_pos") + 1).cast("int").alias(rank_col), item_col,
                       F.when(F.col("_pos") < F.col(n_listed), "similar").otherwise("hot").alias("source"))


def backfill(lists: DataFrame, keys: DataFrame, key_cols, hot: Column, k: int,
             exclude_col: str | None = None, self_col: str | None = None) -> DataFrame:
    """Complete each key's list to ``k`` with hot items in hot order.

    ``lists`` has ``key_cols`` and an ordered ``listed`` array; ``keys`` has
    every key that must get a list, optionally with an ``exclude_col`` array
    of items never to add (e.g. played games). Only a prefix of the hot list
    long enough to survive the exclusions is scanned, so the work per key is
    proportional to its own list and exclusions.
    """
    rows = keys.join(lists, list(key_cols), "left").withColumn(
        "listed", F.coalesce(F.col("listed"), F.array().cast("array<int>")))
    banned = F.col("listed")
    if exclude_col:
        banned = F.concat(banned, F.coalesce(F.col(exclude_col), F.array().cast("array<int>")))
    if self_col:
        banned = F.concat(banned, F.array(F.col(self_col)))
    prefix = F.slice(hot, 1, F.size(banned) + F.lit(k))
    fill = F.array_except(prefix, banned)
    n_listed = F.least(F.size("listed"), F.lit(k))
    full = F.slice(F.concat(F.col("listed"), fill), 1, k)
    return rows.select(*key_cols, full.alias("_items"), n_listed.alias("_n_listed"))


def to_slots(lists: DataFrame, key_cols, rank_col: str, item_col: str, slot_ranks, prefix: str) -> DataFrame:
    """One wide row per key: slot s holds the item of rank ``slot_ranks[s-1]``."""
    aggs = [F.max(F.when(F.col(rank_col) == r, F.col(item_col))).alias(f"{prefix}{s}")
            for s, r in enumerate(slot_ranks, start=1)]
    return lists.groupBy(*key_cols).agg(*aggs)


def to_long(wide: DataFrame, id_cols, slot_prefix: str, n_slots: int, slot_col: str = "slot",
            item_col: str = "item") -> DataFrame:
    """Wide slot columns to one row per key and slot, null slots included."""
    cols = [f"{slot_prefix}{i}" for i in range(1, n_slots + 1)]
    pairs = F.array(*[F.struct(F.lit(i).alias("s"), F.col(c).alias("v")) for i, c in enumerate(cols, start=1)])
    return wide.select(*id_cols, F.inline(pairs)).select(
        *id_cols, F.col("s").cast("int").alias(slot_col), F.col("v").alias(item_col))


def candidate_scores(history: DataFrame, neighbors: DataFrame, user_cols, agg: str = "max") -> DataFrame:
    """Score each neighbour of a user's played games by its best similarity.

    ``history`` is (user..., game_id); ``neighbors`` is (game_id, neighbor_id,
    sim). ``agg="min"`` takes the smallest value instead, for distances. The
    neighbour table has a bounded number of rows per game, so a game played
    by very many users only multiplies its own few neighbour rows; adaptive
    skew handling splits that key if the join is not broadcast.
    """
    fn = F.max if agg == "max" else F.min
    return (history.select(*user_cols, "game_id").join(neighbors.select("game_id", "neighbor_id", "sim"), "game_id")
                   .groupBy(*user_cols, "neighbor_id").agg(fn("sim").alias("score"))
                   .withColumnRenamed("neighbor_id", "game_id"))


def rank_candidates(cands: DataFrame, user_cols, k: int, ascending: bool = False) -> DataFrame:
    """Best ``k`` candidates per user: rounded score, then game id."""
    order = F.round("score", 6).asc() if ascending else score_desc("score")
    return keep_top(cands, list(user_cols), [order, "game_id"], k).select(
        *user_cols, F.col("rank").cast("int"), "game_id", "score")


def rerank_by_value(cands: DataFrame, values: DataFrame, user_cols, value_col: str, k: int,
                    out_col: str = "own") -> DataFrame:
    """Candidates reordered by a per-user value (0 when absent), then by their
    incoming rank; ``k`` kept."""
    rows = cands.join(values.select(*user_cols, "game_id", value_col), list(user_cols) + ["game_id"], "left")
    zero = F.lit(0).cast(values.schema[value_col].dataType)
    rows = rows.withColumn(out_col, F.coalesce(F.col(value_col), zero))
    return keep_top(rows.withColumnRenamed("rank", "_in_rank"), list(user_cols),
                    [F.col(out_col).desc(), "_in_rank", "game_id"], k).select(
        *user_cols, F.col("rank").cast("int"), "game_id", out_col)


def vote(lists_: list[DataFrame], user_cols, k: int) -> DataFrame:
    """Games named by most lists per user; ties by best rank in any list, then id."""
    rows = None
    for df in lists_:
        part = df.select(*user_cols, "game_id", "rank")
        rows = part if rows is None else rows.unionByName(part)
    votes = rows.groupBy(*user_cols, "game_id").agg(F.count(F.lit(1)).cast("int").alias("votes"),
                                                    F.min("rank").alias("best_rank"))
    return keep_top(votes, list(user_cols), [F.col("votes").desc(), "best_rank", "game_id"], k).drop("rank")


def positional_backfill(lists_long: DataFrame, user_cols, hot: Column, k: int) -> DataFrame:
    """Lists of length m followed by hot ranks m+1..k at their own rank.

    Hot games are not checked against the list or the history; users with an
    empty list get nothing.
    """
    arrs = ordered_array(lists_long, user_cols, "rank", "game_id", "listed")
    m = F.size("listed")
    tail = F.slice(hot, m + 1, F.greatest(F.lit(k) - m, F.lit(0)))
    rows = arrs.select(*user_cols, F.concat("listed", F.when(m < k, tail).otherwise(
        F.array().cast("array<int>"))).alias("_items"), m.alias("_n_listed"))
    return explode_ranked(rows, user_cols, "_items", "_n_listed", "game_id")


def array_slots(lists: DataFrame, key_cols, array_col: str, slot_ranks, prefix: str) -> DataFrame:
    """As ``to_slots``, read by position from one ordered array per key.

    No shuffle is needed, and a key whose array is empty keeps its row of nulls.
    """
    return lists.select(*key_cols, *[F.get(array_col, F.lit(r - 1)).alias(f"{prefix}{s}") for s, r in enumerate(slot_ranks, start=1)])
