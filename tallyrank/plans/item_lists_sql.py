"""Reference SQL for the item-to-item list jobs over play-count snapshots.

Each constant states what the job of the same name returns; tests compare the
Spark jobs with them. The singular-value jobs have no SQL statement and are
checked against a dense decomposition instead.
"""

# Play-count rows of the newest snapshot mapped to catalog games on
# (provider_id, game_code); unmapped rows and null codes drop out in the join.
MAPPED_SNAPSHOT = """
SELECT p.row_id, p.snapshot, p.site_code, p.member_id, p.provider_id, p.game_code, p.play_count, c.game_id
FROM play_counts p
JOIN game_catalog c ON c.provider_id = p.provider_id AND c.game_code = p.game_code
WHERE p.snapshot = (SELECT max(snapshot) FROM play_counts)
"""

SNAPSHOT_INTERACTIONS_SQL = f"""
SELECT CAST(dense_rank() OVER (ORDER BY site_code, member_id) AS INTEGER) AS user_idx,
       site_code, member_id, game_id, sum(play_count) AS play_count
FROM ({MAPPED_SNAPSHOT}) GROUP BY site_code, member_id, game_id
"""

MODELLED_GAME_CATALOG_SQL = f"""
SELECT game_id, provider_id, game_code, category,
       provider_id IN (SELECT provider_id FROM blocked_providers) AS excluded
FROM game_catalog WHERE game_id IN (SELECT game_id FROM ({MAPPED_SNAPSHOT}))
"""

INTERACTION_MATRIX_SQL = f"""
SELECT site_code, member_id, game_id, sum(play_count) AS value
FROM ({MAPPED_SNAPSHOT}) WHERE play_count > 0
GROUP BY site_code, member_id, game_id
QUALIFY count(*) OVER (PARTITION BY site_code, member_id) >= 2
"""

# Products of two games' cells over their common users.
_PAIRS = f"""
WITH m AS ({INTERACTION_MATRIX_SQL})
SELECT a.game_id, b.game_id AS neighbor_id, CAST(a.value AS DOUBLE) * b.value AS prod, a.value * b.value AS iprod
FROM m a JOIN m b ON a.site_code = b.site_code AND a.member_id = b.member_id AND a.game_id <> b.game_id
"""

_NORMS = f"""
SELECT game_id, sqrt(sum(CAST(value AS DOUBLE) * value)) AS norm FROM ({INTERACTION_MATRIX_SQL}) GROUP BY game_id
"""

ITEM_COSINE_SQL = f"""
SELECT p.game_id, p.neighbor_id, sum(p.prod) / (any_value(a.norm) * any_value(b.norm)) AS sim
FROM ({_PAIRS}) p JOIN ({_NORMS}) a ON a.game_id = p.game_id JOIN ({_NORMS}) b ON b.game_id = p.neighbor_id
GROUP BY p.game_id, p.neighbor_id
"""

ITEM_COOCCURRENCE_SQL = f"""
SELECT game_id, neighbor_id, CAST(sum(iprod) AS BIGINT) AS cooc, count(*) AS n_users
FROM ({_PAIRS}) GROUP BY game_id, neighbor_id
"""

# Dense form: every pair of matrix games over every matrix user, missing cells 0.
ITEM_DISTANCE_SQL = f"""
WITH m AS ({INTERACTION_MATRIX_SQL}),
users AS (SELECT DISTINCT site_code, member_id FROM m),
games AS (SELECT DISTINCT game_id FROM m),
cells AS (SELECT u.site_code, u.member_id, g.game_id, CAST(coalesce(m.value, 0) AS DOUBLE) AS x
          FROM users u CROSS JOIN games g
          LEFT JOIN m ON m.site_code = u.site_code AND m.member_id = u.member_id AND m.game_id = g.game_id)
SELECT a.game_id, b.game_id AS other_id,
       sqrt(sum((a.x - b.x) * (a.x - b.x))) AS euclidean,
       sum(abs(a.x - b.x)) AS manhattan,
       1 - sum(a.x * b.x) / (sqrt(sum(a.x * a.x)) * sqrt(sum(b.x * b.x))) AS cosine_distance
FROM cells a JOIN cells b ON a.site_code = b.site_code AND a.member_id = b.member_id AND a.game_id < b.game_id
GROUP BY a.game_id, b.game_id
"""

HOT_GAMES_BY_REACH_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, game_id) AS INTEGER) AS rank, game_id, provider_id, game_code, n_rows
FROM (SELECT game_id, provider_id, game_code, count(*) AS n_rows FROM ({MAPPED_SNAPSHOT})
      WHERE provider_id NOT IN (SELECT provider_id FROM blocked_providers)
      GROUP BY game_id, provider_id, game_code)
QUALIFY rank <= 10
"""

# Categories whose games are never recommended: lottery, live video, sports.
BLOCKED_CATEGORIES = "('彩票', '視訊', '體育')"

TOP_NEIGHBORS_SQL = f"""
SELECT game_id, CAST(r AS INTEGER) AS rank, neighbor_id, sim FROM (
  SELECT s.*, row_number() OVER (PARTITION BY game_id ORDER BY round(sim, 6) DESC, neighbor_id) AS r
  FROM ({ITEM_COSINE_SQL}) s
  WHERE neighbor_id NOT IN (SELECT c.game_id FROM game_catalog c JOIN providers p ON p.provider_id = c.provider_id
                            WHERE p.category IN {BLOCKED_CATEGORIES}))
WHERE r <= 12
"""

DIVERSE_NEIGHBORS_SQL = f"""
SELECT game_id, CAST(r AS INTEGER) AS rank, neighbor_id, tier, sim FROM (
  SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY tier, round(sim, 6) DESC, neighbor_id) AS r FROM (
    SELECT s.game_id, s.neighbor_id, s.sim,
           CASE WHEN ci.category <> cj.category THEN 1 WHEN ci.provider_id <> cj.provider_id THEN 2 ELSE 3 END AS tier
    FROM ({ITEM_COSINE_SQL}) s
    JOIN game_catalog ci ON ci.game_id = s.game_id
    JOIN game_catalog cj ON cj.game_id = s.neighbor_id
    WHERE s.sim > 0.1 AND cj.provider_id NOT IN (SELECT provider_id FROM blocked_providers)))
WHERE r <= 10
"""

BACKFILL_ITEM_LISTS_SQL = f"""
WITH src AS (SELECT DISTINCT game_id FROM ({INTERACTION_MATRIX_SQL})),
d AS ({DIVERSE_NEIGHBORS_SQL}),
hot AS ({HOT_GAMES_BY_REACH_SQL}),
m AS (SELECT src.game_id, count(d.rank) AS m FROM src LEFT JOIN d USING (game_id) GROUP BY src.game_id),
fill AS (
  SELECT src.game_id, h.game_id AS neighbor_id,
         m.m + row_number() OVER (PARTITION BY src.game_id ORDER BY h.rank) AS rank
  FROM src CROSS JOIN hot h JOIN m ON m.game_id = src.game_id
  WHERE h.game_id <> src.game_id
    AND NOT EXISTS (SELECT 1 FROM d WHERE d.game_id = src.game_id AND d.neighbor_id = h.game_id))
SELECT game_id, rank, neighbor_id, 'similar' AS source FROM d
UNION ALL
SELECT game_id, CAST(rank AS INTEGER), neighbor_id, 'hot' FROM fill WHERE rank <= 10
"""

SIMILAR_ITEM_LISTS_SQL = f"""
WITH b AS ({BACKFILL_ITEM_LISTS_SQL}),
k AS (SELECT b.game_id, b.rank, n.provider_id || ',' || n.game_code AS item
      FROM b JOIN game_catalog n ON n.game_id = b.neighbor_id)
SELECT c.provider_id, c.game_code,
       max(item) FILTER (WHERE rank = 1) AS top_1, max(item) FILTER (WHERE rank = 2) AS top_2,
       max(item) FILTER (WHERE rank = 3) AS top_3, max(item) FILTER (WHERE rank = 4) AS top_4,
       max(item) FILTER (WHERE rank = 5) AS top_5, max(item) FILTER (WHERE rank = 6) AS top_6,
       max(item) FILTER (WHERE rank = 7) AS top_7, max(item) FILTER (WHERE rank = 8) AS top_8,
       max(item) FILTER (WHERE rank = 9) AS top_9, max(item) FILTER (WHERE rank = 10) AS top_10
FROM (SELECT DISTINCT game_id FROM ({INTERACTION_MATRIX_SQL})) s
JOIN game_catalog c ON c.game_id = s.game_id
LEFT JOIN k ON k.game_id = s.game_id
GROUP BY c.provider_id, c.game_code
"""
