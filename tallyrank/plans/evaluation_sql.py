"""Reference SQL for the offline evaluation jobs.

Each constant states what the job of the same name returns; tests compare the
Spark jobs with them.
"""

from tallyrank.plans.training_sql import (FACTS, MULTI_GAME_USERS_SQL, POSITIVE_STATS_SQL, TEST_PAIRS,
                                          TEST_WINDOW, TRAIN_DAY_MULTI_GAME)


def _top_by_amount(stats: str) -> str:
    return f"""
SELECT site_id, account, CAST(r AS INTEGER) AS rank, game_id FROM (
  SELECT *, row_number() OVER (PARTITION BY site_id, account ORDER BY amount DESC, game_id) AS r FROM ({stats}))
WHERE r <= 12
"""


def _hot_for(users: str, stats: str) -> str:
    """The 12 games of ``stats`` with the largest summed amount, for each user."""
    return f"""
SELECT u.site_id, u.account, CAST(h.r AS INTEGER) AS rank, h.game_id
FROM (SELECT DISTINCT site_id, account FROM ({users})) u
CROSS JOIN (SELECT game_id, row_number() OVER (ORDER BY sum(amount) DESC, game_id) AS r
            FROM ({stats}) GROUP BY game_id QUALIFY r <= 12) h
"""


def _labelled(lists: str) -> str:
    """Listed rows of users with a test pair, with the hit flag."""
    return f"""
SELECT l.site_id, l.account, l.rank, l.game_id, t.game_id IS NOT NULL AS hit
FROM ({lists}) l
LEFT JOIN ({TEST_PAIRS}) t ON t.site_id = l.site_id AND t.account = l.account AND t.game_id = l.game_id
WHERE EXISTS (SELECT 1 FROM ({TEST_PAIRS}) u WHERE u.site_id = l.site_id AND u.account = l.account)
"""


def _auc(lists: str) -> str:
    """Per user: sum over misses of the hits ranked above, over hits x misses."""
    return f"""
WITH h AS (SELECT *, sum(CASE WHEN hit THEN 1 ELSE 0 END) OVER (PARTITION BY site_id, account ORDER BY rank
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS above
           FROM ({_labelled(lists)}))
SELECT site_id, account, CAST(count(*) FILTER (WHERE hit) AS INTEGER) AS n_hits,
       CAST(count(*) FILTER (WHERE NOT hit) AS INTEGER) AS n_misses,
       CASE WHEN count(*) FILTER (WHERE hit) = 0 THEN 0.0
            WHEN count(*) FILTER (WHERE NOT hit) = 0 THEN 1.0
            ELSE CAST(sum(above) FILTER (WHERE NOT hit) AS DOUBLE)
                 / (count(*) FILTER (WHERE hit) * count(*) FILTER (WHERE NOT hit)) END AS auc
FROM h GROUP BY site_id, account
"""


# Graded relevance of test pairs: equal blend of min-max scaled amount and days.
TEST_RELEVANCE = f"""
SELECT site_id, account, game_id,
       0.5 * CASE WHEN max(amount) OVER () = min(amount) OVER () THEN 0.0
                  ELSE CAST(amount - min(amount) OVER () AS DOUBLE) / CAST(max(amount) OVER () - min(amount) OVER () AS DOUBLE) END
     + 0.5 * CASE WHEN max(active_days) OVER () = min(active_days) OVER () THEN 0.0
                  ELSE CAST(active_days - min(active_days) OVER () AS DOUBLE)
                       / CAST(max(active_days) OVER () - min(active_days) OVER () AS DOUBLE) END AS rel
FROM ({TEST_PAIRS})
"""


def _ndcg(lists: str) -> str:
    return f"""
WITH l AS (SELECT l.*, coalesce(r.rel, 0.0) AS rel FROM ({lists}) l
           LEFT JOIN ({TEST_RELEVANCE}) r ON r.site_id = l.site_id AND r.account = l.account AND r.game_id = l.game_id
           WHERE EXISTS (SELECT 1 FROM ({TEST_PAIRS}) u WHERE u.site_id = l.site_id AND u.account = l.account)),
g AS (SELECT *, row_number() OVER (PARTITION BY site_id, account ORDER BY rel DESC) AS ideal FROM l)
SELECT site_id, account, sum((pow(2, rel) - 1) / log2(rank + 1)) AS dcg,
       sum((pow(2, rel) - 1) / log2(ideal + 1)) AS idcg,
       CASE WHEN sum((pow(2, rel) - 1) / log2(ideal + 1)) = 0 THEN 0.0
            ELSE sum((pow(2, rel) - 1) / log2(rank + 1)) / sum((pow(2, rel) - 1) / log2(ideal + 1)) END AS ndcg
FROM g GROUP BY site_id, account
"""


def _precision(lists: str) -> str:
    return f"""
SELECT count(*) AS n_rows, count(t.game_id) AS n_hits, CAST(count(t.game_id) AS DOUBLE) / count(*) AS precision
FROM ({lists}) l
LEFT JOIN ({TEST_PAIRS}) t ON t.site_id = l.site_id AND t.account = l.account AND t.game_id = l.game_id
"""


def _recall(lists: str) -> str:
    return f"""
SELECT t.site_id, t.account, CAST(count(*) AS INTEGER) AS n_test, CAST(count(l.game_id) AS INTEGER) AS n_hit,
       CAST(count(l.game_id) AS DOUBLE) / count(*) AS recall
FROM ({TEST_PAIRS}) t
LEFT JOIN ({lists}) l ON l.site_id = t.site_id AND l.account = t.account AND l.game_id = t.game_id
WHERE EXISTS (SELECT 1 FROM ({lists}) u WHERE u.site_id = t.site_id AND u.account = t.account)
GROUP BY t.site_id, t.account
"""


HISTORY_LISTS_SQL = _top_by_amount(POSITIVE_STATS_SQL)

LABEL_HITS_SQL = f"""
SELECT site_id, account, rank, game_id, hit,
       CAST(count(*) FILTER (WHERE hit) OVER (PARTITION BY site_id, account) AS INTEGER) AS n_hits,
       CAST(count(*) FILTER (WHERE NOT hit) OVER (PARTITION BY site_id, account) AS INTEGER) AS n_misses
FROM ({_labelled(HISTORY_LISTS_SQL)})
"""

NDCG_AT_12_SQL = _ndcg(HISTORY_LISTS_SQL)
AUC_WARM_SQL = _auc(HISTORY_LISTS_SQL)
PRECISION_AT_12_SQL = _precision(HISTORY_LISTS_SQL)
RECALL_AT_12_SQL = _recall(HISTORY_LISTS_SQL)

COLD_USERS_SQL = f"""
SELECT DISTINCT site_id, account FROM ({TEST_PAIRS}) t
WHERE NOT EXISTS (SELECT 1 FROM ({TRAIN_DAY_MULTI_GAME}) d WHERE d.site_id = t.site_id AND d.account = t.account)
"""

COLD_START_LISTS_SQL = _hot_for(COLD_USERS_SQL, TRAIN_DAY_MULTI_GAME)
AUC_COLD_SQL = _auc(COLD_START_LISTS_SQL)

AUC_OVERALL_SQL = f"""
WITH warm AS ({_auc(_top_by_amount(TRAIN_DAY_MULTI_GAME))}),
cold AS ({AUC_COLD_SQL})
SELECT (SELECT count(*) FROM warm) AS n_warm, (SELECT count(*) FROM cold) AS n_cold,
       (SELECT avg(auc) FROM (SELECT auc FROM warm UNION ALL SELECT auc FROM cold)) AS auc
"""

RANK_RELEVANCE_SQL = f"""
WITH s AS (SELECT site_id, account, game_id, sum(stake_sum) AS amount FROM ({FACTS}) WHERE {TEST_WINDOW}
           GROUP BY site_id, account, game_id),
p AS (SELECT *, row_number() OVER (PARTITION BY site_id, account ORDER BY amount DESC, game_id) AS pos FROM s
      QUALIFY pos <= 12)
SELECT site_id, account, game_id, amount, avg(pos) OVER (PARTITION BY site_id, account, amount) AS grade FROM p
"""

MODEL_SUMMARY_SQL = f"""
WITH hot AS ({_hot_for(HISTORY_LISTS_SQL, POSITIVE_STATS_SQL)})
SELECT 'history' AS model, 'auc' AS metric, (SELECT avg(auc) FROM ({AUC_WARM_SQL})) AS value
UNION ALL SELECT 'history', 'ndcg', (SELECT avg(ndcg) FROM ({NDCG_AT_12_SQL}))
UNION ALL SELECT 'history', 'precision', (SELECT precision FROM ({PRECISION_AT_12_SQL}))
UNION ALL SELECT 'history', 'recall', (SELECT avg(recall) FROM ({RECALL_AT_12_SQL}))
UNION ALL SELECT 'hot', 'auc', (SELECT avg(auc) FROM ({_auc('SELECT * FROM hot')}))
UNION ALL SELECT 'hot', 'ndcg', (SELECT avg(ndcg) FROM ({_ndcg('SELECT * FROM hot')}))
UNION ALL SELECT 'hot', 'precision', (SELECT precision FROM ({_precision('SELECT * FROM hot')}))
UNION ALL SELECT 'hot', 'recall', (SELECT avg(recall) FROM ({_recall('SELECT * FROM hot')}))
"""

RESTRICT_TO_VOCABULARY_SQL = f"""
SELECT t.site_id, t.account, t.game_id, t.amount, CAST(g.game_idx AS INTEGER) AS game_idx
FROM ({TEST_PAIRS}) t
JOIN (SELECT game_id, dense_rank() OVER (ORDER BY game_id) - 1 AS game_idx
      FROM (SELECT DISTINCT game_id FROM ({MULTI_GAME_USERS_SQL}))) g ON g.game_id = t.game_id
"""

CURATED_LISTS_SQL = """
SELECT feature_date, CAST(row_number() OVER (PARTITION BY feature_date ORDER BY game_id) AS INTEGER) AS rank,
       game_id, CAST(count(*) OVER (PARTITION BY feature_date) AS INTEGER) AS n_listed
FROM (SELECT DISTINCT feature_date, game_id FROM featured_games)
"""

CURATED_LIST_NDCG_SQL = f"""
WITH grades AS ({RANK_RELEVANCE_SQL}),
users AS (SELECT DISTINCT site_id, account FROM ({FACTS}) WHERE {TEST_WINDOW}),
l AS (SELECT c.feature_date, c.rank, u.site_id, u.account, coalesce(g.grade, 0.0) AS rel
      FROM ({CURATED_LISTS_SQL}) c CROSS JOIN users u
      LEFT JOIN grades g ON g.site_id = u.site_id AND g.account = u.account AND g.game_id = c.game_id),
i AS (SELECT *, row_number() OVER (PARTITION BY feature_date, site_id, account ORDER BY rel DESC) AS ideal FROM l),
per_user AS (SELECT feature_date, site_id, account,
                    sum((pow(2, rel) - 1) / log2(rank + 1)) AS dcg, sum((pow(2, rel) - 1) / log2(ideal + 1)) AS idcg
             FROM i GROUP BY feature_date, site_id, account)
SELECT feature_date, count(*) AS n_users, avg(CASE WHEN idcg = 0 THEN 0.0 ELSE dcg / idcg END) AS mean_ndcg
FROM per_user GROUP BY feature_date
"""

_HOLDOUT_MATRIX = """
SELECT p.site_code, p.member_id, c.game_id, sum(p.play_count) AS value
FROM play_counts p JOIN game_catalog c ON c.provider_id = p.provider_id AND c.game_code = p.game_code
WHERE p.snapshot = DATE '2024-03-19' AND p.play_count > 0
GROUP BY p.site_code, p.member_id, c.game_id
QUALIFY count(*) OVER (PARTITION BY p.site_code, p.member_id) >= 2
"""

COOCCURRENCE_PR_CURVE_SQL = f"""
WITH rows AS (SELECT l.*, c.game_id FROM list_snapshots l
              JOIN game_catalog c ON c.provider_id = l.provider_id AND c.game_code = l.game_code
              WHERE l.environment = 'production' AND l.snapshot = DATE '2024-03-18'),
keys AS (SELECT CAST(provider_id AS VARCHAR) || ',' || game_code AS item, game_id FROM game_catalog),
listed AS (SELECT DISTINCT r.game_id, k.game_id AS neighbor_id FROM (
             {" UNION ALL ".join(f"SELECT game_id, top_{i} AS item FROM rows" for i in range(1, 11))}) r
           JOIN keys k ON k.item = r.item),
m AS ({_HOLDOUT_MATRIX}),
cooc AS (SELECT a.game_id, b.game_id AS neighbor_id, sum(a.value * b.value) AS cooc
         FROM m a JOIN m b ON a.site_code = b.site_code AND a.member_id = b.member_id AND a.game_id <> b.game_id
         GROUP BY a.game_id, b.game_id),
truth AS (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY cooc DESC, neighbor_id) AS t_rank
          FROM cooc WHERE cooc > 0 AND game_id IN (SELECT game_id FROM rows)),
truth10 AS (SELECT * FROM truth WHERE t_rank <= 10),
n AS (SELECT count(DISTINCT game_id) AS n_sources FROM truth10),
js AS (SELECT CAST(range AS INTEGER) AS j FROM range(1, 11)),
per_j AS (SELECT js.j,
                 count(*) FILTER (WHERE EXISTS (SELECT 1 FROM listed l WHERE l.game_id = t.game_id
                                                AND l.neighbor_id = t.neighbor_id)) AS hits,
                 count(*) AS truth_rows
          FROM js JOIN truth10 t ON t.t_rank <= js.j GROUP BY js.j)
SELECT js.j, n.n_sources, coalesce(p.hits, 0) AS hits,
       CAST(coalesce(p.hits, 0) AS DOUBLE) / (n.n_sources * 10) AS precision,
       CAST(coalesce(p.hits, 0) AS DOUBLE) / p.truth_rows AS recall
FROM js CROSS JOIN n LEFT JOIN per_j p ON p.j = js.j
"""
