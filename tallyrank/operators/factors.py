"""Biased latent-factor model, its predictions and latent similarities.

The model is ``r_ui ~ mean + b_u + b_i + p_u . q_i``. Biases come from two
grouped averages (users, then items on what the users leave); the factors
are Spark ML's ALS fitted on the residuals. The games dimension is bounded by
the catalog, while users grow with the data; both stay distributed.

Scoring every game for a set of query rows (users or games) is an exact
top-k over a dot product. Game vectors lie in tiles; each task scores its
query rows against a tile with numpy and keeps k per row, and the tiles'
candidates are merged by a final top-k. Nothing proportional to users x games
is ever materialised or shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tallyrank.functions.ordering import keep_top
from tallyrank.operators.indexing import dense_index
from tallyrank.session import ensure_checkpoint_dir

# Targets that a task holds at once, and query rows that it scores together.
TILE_ROWS, QUERY_ROWS = 200_000, 512
# Scores are compared after rounding, so that the order of summation doesn't decide ties.
SCORE_PLACES = 9


@dataclass
class FactorModel:
    """Fitted model: global mean, and per user and per game a bias and factors."""
    mean: float
    users: DataFrame   # user cols..., user_idx, bias, factors array<double>
    games: DataFrame   # game_id, bias, factors array<double>
    user_cols: tuple
    item_col: str
    rank: int


def bias_terms(rows: DataFrame, user_cols, item_col: str, bias: bool = True, bias_reg: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """Damped average ``_bu`` of the centred ratings ``_r`` per user, and ``_bi`` per item of what the users leave.

    Without ``bias`` both are 0.
    """
    if not bias:
        return (rows.select(*user_cols, F.lit(0.0).alias("_bu")).distinct(), rows.select(item_col, F.lit(0.0).alias("_bi")).distinct())
    ub = rows.groupBy(*user_cols).agg((F.sum("_r") / (F.count(F.lit(1)) + bias_reg)).alias("_bu"))
    ib = rows.join(ub, list(user_cols)).groupBy(item_col).agg(
        (F.sum(F.col("_r") - F.col("_bu")) / (F.count(F.lit(1)) + bias_reg)).alias("_bi"))
    return ub, ib


def residual_als(spark: SparkSession, rank: int, max_iter: int, reg: float, seed: int):
    """Spark ML's ALS for residuals ``_res`` of ``user_idx`` and ``_item``.

    It writes reliable checkpoints every few iterations, so a lost executor
    never replays the whole iteration lineage.
    """
    from pyspark.ml.recommendation import ALS
    ensure_checkpoint_dir(spark)
    # Users grow with the data and are spread over one block per core; games
    # are bounded by the catalog and need few blocks.
    cores = spark.sparkContext.defaultParallelism
    return ALS(rank=rank, maxIter=max_iter, regParam=reg, seed=seed, userCol="user_idx", itemCol="_item",
               ratingCol="_res", nonnegative=False, implicitPrefs=False, coldStartStrategy="drop",
               checkpointInterval=5, numUserBlocks=max(1, cores), numItemBlocks=max(1, min(cores, 16)))


def fit_biased_factors(ratings: DataFrame, user_cols, item_col: str = "game_id", rating_col: str = "score",
                       rank: int = 20, max_iter: int = 20, reg: float = 0.2, bias: bool = True,
                       bias_reg: float = 1.0, seed: int = 1234) -> FactorModel:
    """Fit biases by damped averages, then ALS factors on the residuals.

    ``bias=False`` fits the factors on ``rating - mean`` only. The residuals are
    scaled to unit spread for the fit, so that ``reg`` means the same for any
    range of ratings and doesn't outweigh narrow ones.
    """
    user_cols = tuple(user_cols)
    r = ratings.select(*user_cols, item_col, F.col(rating_col).cast("double").alias("_r"))
    mean = r.select(F.avg("_r")).first()[0] or 0.0
    r = r.withColumn("_r", F.col("_r") - mean)
    ub, ib = bias_terms(r, user_cols, item_col, bias, bias_reg)
    idx = dense_index(r, user_cols, "user_idx")
    train = (r.join(ub, list(user_cols)).join(ib, item_col).join(idx, list(user_cols))
              .select("user_idx", F.col(item_col).cast("int").alias("_item"), (F.col("_r") - F.col("_bu") - F.col("_bi")).alias("_res")))
    spread = train.select(F.stddev_pop("_res")).first()[0] or 1.0
    fitted = residual_als(ratings.sparkSession, rank, max_iter, reg, seed).fit(train.withColumn("_res", F.col("_res") / spread))
    uf = fitted.userFactors.select(F.col("id").alias("user_idx"), F.transform(F.col("features").cast("array<double>"), lambda x: x * spread).alias("factors"))
    gf = fitted.itemFactors.select(F.col("id").alias(item_col), F.col("features").cast("array<double>").alias("factors"))
    users = (idx.join(uf, "user_idx").join(ub, list(user_cols))
                .select(*user_cols, "user_idx", F.col("_bu").alias("bias"), "factors"))
    games = gf.join(ib, item_col).select(item_col, F.col("_bi").alias("bias"), "factors")
    return FactorModel(float(mean), users, games, user_cols, item_col, rank)


def dot(a, b):
    """Dot product of two equal-length array columns, evaluated in the JVM."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def predict(model: FactorModel, pairs: DataFrame) -> DataFrame:
    """``pairs`` with ``prediction``; pairs of unknown users or games get null."""
    u = model.users.select(*model.user_cols, F.col("bias").alias("_bu"), F.col("factors").alias("_pu"))
    g = model.games.select(model.item_col, F.col("bias").alias("_bi"), F.col("factors").alias("_qi"))
    rows = pairs.join(u, list(model.user_cols), "left").join(g, model.item_col, "left")
    pred = F.lit(model.mean) + F.col("_bu") + F.col("_bi") + dot(F.col("_pu"), F.col("_qi"))
    return rows.withColumn("prediction", pred).drop("_bu", "_pu", "_bi", "_qi")


# ---- exact top-k of a dot product, tile by tile ---------------------------------

class Tile:
    """Some targets, longest vectors first, and the best of them for query vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, add: np.ndarray, k: int | None, cosine: bool):
        norms = np.linalg.norm(vectors, axis=1)
        if cosine:
            ids, vectors, add, norms = (x[norms > 0] for x in (ids, vectors, add, norms))
            vectors, norms = vectors / norms[:, None], np.ones(len(norms))
        order = np.argsort(-norms, kind="stable")
        self.ids, self.vectors, self.add, self.norms = ids[order], vectors[order], add[order], norms[order]
        # the most that a target from here on can add to its product
        self.most = np.maximum.accumulate(self.add[::-1])[::-1]
        self.k, self.cosine = k, cosine

    def best(self, queries: np.ndarray, own: np.ndarray, slice_rows: int = 4096) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, target id and score, the ``k`` best of each query by rounded score and id.

        Targets are read slice by slice. A query is done as soon as the norms
        of what is left can't beat its k-th best score. ``own`` is the target
        that each query must leave out.
        """
        length = np.linalg.norm(queries, axis=1)
        if self.cosine:
            live = np.flatnonzero(length > 0)
            queries = queries / np.where(length > 0, length, 1)[:, None]
            length = np.ones(len(length))
        else:
            live = np.arange(len(queries))
        found = (np.empty(0, int), np.empty(0, np.int64), np.empty(0))
        for at in range(0, len(self.ids), slice_rows):
            part = slice(at, at + slice_rows)
            scores = np.round(queries[live] @ self.vectors[part].T + self.add[part], SCORE_PLACES)
            scores[own[live][:, None] == self.ids[part]] = -np.inf
            least = np.full(len(live), -np.inf)
            if self.k and self.k < scores.shape[1]:
                least = np.partition(scores, -self.k, axis=1)[:, -self.k]
            q, t = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
            found = tuple(map(np.concatenate, zip(found, (live[q], self.ids[part][t], scores[q, t]), strict=True)))
            if self.k:
                order = np.lexsort((found[1], -found[2], found[0]))
                found = tuple(f[order] for f in found)
                place = np.arange(len(order)) - np.searchsorted(found[0], found[0])
                last = np.full(len(queries), -np.inf)
                last[found[0][place == self.k - 1]] = found[2][place == self.k - 1]
                found = tuple(f[place < self.k] for f in found)
                if at + slice_rows < len(self.ids):
                    most = length[live] * self.norms[at + slice_rows] + self.most[at + slice_rows]
                    live = live[most + 10.0 ** -SCORE_PLACES >= last[live]]
        return found


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(float).reshape(len(column), -1)


def _tile_join(schema: pa.Schema, n_keys: int, k: int | None, cosine: bool):
    """A function for ``mapInArrow`` over tiles, each with its targets first and then the queries that visit it."""

    def run(batches):
        current, targets, tile = None, [], None
        for batch in batches:
            where = np.stack([batch.column(c).to_numpy() for c in ("_tile", "_group", "_query")])
            edges = [0, *(np.flatnonzero(np.any(np.diff(where) != 0, axis=0)) + 1).tolist(), batch.num_rows]
            for a, b in zip(edges, edges[1:]):
                if a == b:
                    continue
                part = batch.slice(a, b - a)
                if tuple(where[:2, a]) != current:
                    current, targets, tile = tuple(where[:2, a]), [], None
                if not where[2, a]:
                    targets.append((part.column("_id").to_numpy(), _vectors(part.column("_vector")), part.column("_add").to_numpy()))
                elif targets or tile:
                    if tile is None:
                        tile, targets = Tile(*map(np.concatenate, zip(*targets)), k, cosine), []
                    for i in range(0, part.num_rows, QUERY_ROWS):
                        some = part.slice(i, QUERY_ROWS)
                        query, ids, scores = tile.best(_vectors(some.column("_vector")), some.column("_id").to_numpy())
                        keys = [c.take(pa.array(query)) for c in some.columns[:n_keys]]
                        yield pa.RecordBatch.from_arrays([*keys, pa.array(ids), pa.array(scores)], schema=schema)

    return run


def top_k_by_dot(queries: DataFrame, key_cols, vec_col: str, targets: DataFrame, target_id: str,
                 target_vec: str, k: int | None, out_col: str | None = None, target_add: str | None = None,
                 skip_self_col: str | None = None, cosine: bool = False, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Best ``k`` targets per query row by ``q . t (+ add_t)``, or by cosine.

    Targets are dealt into tiles of about ``tile_rows``, and every query row
    visits each tile once; neither side passes through the driver. A tile is
    copied for groups of queries, so that all tasks have work. With several
    tiles, their candidates are merged by one more top-k. Scores are rounded to
    nine places and ties go to the lower id, so the tile size doesn't change the
    answer. ``k=None`` keeps every target. Returns ``key_cols, <out_col>,
    score``, where ``out_col`` defaults to ``target_id``.
    """
    key_cols = list(key_cols)
    n_tiles = max(1, -(-targets.count() // tile_rows))
    n_groups = max(1, int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions")) // n_tiles)
    own = F.col(skip_self_col).cast("long") if skip_self_col else F.lit(-1).cast("long")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    q = queries.select(*key_cols, F.pmod(F.xxhash64(*key_cols), F.lit(n_groups)).cast("int").alias("_group"), F.lit(1).alias("_query"),
                       F.coalesce(own, F.lit(-1)).alias("_id"), F.col(vec_col).cast("array<double>").alias("_vector"), F.lit(0.0).alias("_add"), each(n_tiles).alias("_tile"))
    add = F.col(target_add).cast("double") if target_add else F.lit(0.0)
    t = targets.select(*[F.lit(None).cast(queries.schema[c].dataType).alias(c) for c in key_cols], F.lit(0).alias("_query"), F.col(target_id).cast("long").alias("_id"),
                       F.col(target_vec).cast("array<double>").alias("_vector"), add.alias("_add"),
                       F.pmod(F.xxhash64(target_id), F.lit(n_tiles)).cast("int").alias("_tile"), each(n_groups).alias("_group"))
    met = t.unionByName(q).select(*key_cols, "_tile", "_group", "_query", "_id", "_vector", "_add")
    met = met.repartition("_tile", "_group").sortWithinPartitions("_tile", "_group", "_query")
    schema = T.StructType([T.StructField(c, queries.schema[c].dataType) for c in key_cols]
                          + [T.StructField("_target", T.LongType()), T.StructField("score", T.DoubleType())])
    scored = met.mapInArrow(_tile_join(to_arrow_schema(schema), len(key_cols), k, cosine), schema)
    if k is not None and n_tiles > 1:
        scored = keep_top(scored, key_cols, [F.desc("score"), "_target"], k).drop("rank")
    return scored.select(*key_cols, F.col("_target").cast("int").alias(out_col or target_id), "score")


# ---- latent similarity --------------------------------------------------------

def _partial_gram(dim: int):
    def run(batches):
        g = np.zeros((dim, dim))
        for pdf in batches:
            if len(pdf):
                p = np.stack(pdf["factors"].to_numpy()).astype(np.float64)
                g += p.T @ p
        yield pd.DataFrame({"_g": [g.ravel()]})
    return run


def user_gram(model: FactorModel) -> np.ndarray:
    """``PᵀP`` over all users: per-task partial sums of rank x rank, then one
    element-wise sum. Only rank² numbers reach the driver."""
    dim = model.rank
    parts = model.users.select("factors").mapInPandas(_partial_gram(dim), "_g array<double>")
    summed = (parts.select(F.posexplode("_g").alias("_p", "_x"))
                   .groupBy("_p").agg(F.sum("_x").alias("_x")).orderBy("_p").collect())
    g = np.zeros(dim * dim)
    for row in summed:
        g[row["_p"]] = row["_x"]
    return g.reshape(dim, dim)


def latent_game_vectors(model: FactorModel) -> DataFrame:
    """Game vectors ``z_i = G^½ q_i`` with ``G = PᵀP``.

    Column i of the predicted matrix ``P Qᵀ`` is ``P q_i``, so the cosine of
    two columns is ``q_iᵀ G q_j / (|G^½ q_i| |G^½ q_j|)``: the cosine of the
    z vectors. Biases are left out.
    """
    g = user_gram(model)
    vals, vecs = np.linalg.eigh(g)
    root = (vecs * np.sqrt(np.clip(vals, 0.0, None))) @ vecs.T
    rows = [F.lit(float(x)) for x in root.ravel()]
    mat = F.array(*rows)
    d = model.rank
    z = F.array(*[dot(F.slice(mat, i * d + 1, d), F.col("factors")) for i in range(d)])
    return model.games.select(model.item_col, z.alias("z"))


def latent_item_cosine(model: FactorModel, n: int | None = None) -> DataFrame:
    """Cosine between games' columns of ``P Qᵀ``, self excluded.

    ``n=None`` returns every pair (both orders); otherwise the ``n`` most
    similar games per game. Games whose column is all zero get no rows.
    """
    z = latent_game_vectors(model)
    item = model.item_col
    out = top_k_by_dot(z, [item], "z", z, item, "z", n, out_col="neighbor_id", skip_self_col=item, cosine=True)
    return out.select(item, "neighbor_id", F.col("score").alias("sim"))


def latent_top_k(model: FactorModel, k: int = 12) -> DataFrame:
    """Each user's ``k`` games of highest predicted score; played games allowed.

    The user-constant part of the score (mean + b_u) does not change the
    order, so the kernel ranks by ``b_i + p_u . q_i`` and adds it back.
    """
    top = top_k_by_dot(model.users, list(model.user_cols), "factors", model.games, model.item_col, "factors", k,
                       target_add="bias")
    u = model.users.select(*model.user_cols, "bias")
    return (top.join(u, list(model.user_cols))
               .select(*model.user_cols, model.item_col,
                       (F.col("score") + F.col("bias") + F.lit(model.mean)).alias("prediction")))
