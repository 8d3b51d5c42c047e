"""Reference SQL for the personal-list jobs.

Each constant states what the job of the same name returns; tests compare the
Spark jobs with them.
"""

from tallyrank.plans.training_sql import BLOCKED_CATEGORIES, FACTS, TEST_WINDOW

# Days with a completed production similarity run; the newest neighbour
# snapshot on such a day is the one the list jobs read.
LATEST_SIMILARITY_SNAPSHOT_SQL = """
SELECT * FROM item_neighbors
WHERE snapshot_ts = (
  SELECT max(snapshot_ts) FROM item_neighbors
  WHERE CAST(snapshot_ts AS DATE) IN (
    SELECT CAST(snapshot_ts AS DATE) FROM run_log
    WHERE job = 'similarity' AND environment = 'production' AND status LIKE 'Completed%'))
"""

DECODE_ITEM_KEYS_SQL = f"""
SELECT cs.provider_id, cs.game_code, cn.provider_id || ',' || cn.game_code AS neighbor_key, n.sim
FROM ({LATEST_SIMILARITY_SNAPSHOT_SQL}) n
JOIN game_catalog cs ON cs.game_id = n.game_id
JOIN game_catalog cn ON cn.game_id = n.neighbor_id
"""

# Distinct (user, game) pairs of the 168 hours before the run.
HISTORY = f"SELECT DISTINCT site_id, account, game_id FROM ({FACTS}) WHERE {TEST_WINDOW}"

# Summed stake per user and game over the same hours.
OWN_STAKE = f"""
SELECT site_id, account, game_id, sum(stake_sum) AS own FROM ({FACTS}) WHERE {TEST_WINDOW}
GROUP BY site_id, account, game_id
"""

ALL_CANDIDATES = f"""
SELECT h.site_id, h.account, n.neighbor_id AS game_id, max(n.sim) AS score
FROM ({HISTORY}) h JOIN ({LATEST_SIMILARITY_SNAPSHOT_SQL}) n ON n.game_id = h.game_id
GROUP BY h.site_id, h.account, n.neighbor_id
"""

USER_CANDIDATES_SQL = f"""
SELECT site_id, account, CAST(r AS INTEGER) AS rank, game_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY site_id, account ORDER BY round(score, 6) DESC, game_id) AS r
  FROM ({ALL_CANDIDATES}))
WHERE r <= 30
"""

DROP_SEEN_SQL = f"""
SELECT c.* FROM ({USER_CANDIDATES_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM ({HISTORY}) h
                  WHERE h.site_id = c.site_id AND h.account = c.account AND h.game_id = c.game_id)
"""

TOP_K_PER_USER_SQL = f"""
SELECT site_id, account, CAST(r AS INTEGER) AS rank, game_id, score FROM (
  SELECT c.*, row_number() OVER (PARTITION BY site_id, account ORDER BY round(score, 6) DESC, game_id) AS r
  FROM ({ALL_CANDIDATES}) c
  WHERE NOT EXISTS (SELECT 1 FROM ({HISTORY}) h
                    WHERE h.site_id = c.site_id AND h.account = c.account AND h.game_id = c.game_id))
WHERE r <= 12
"""

RERANK_BY_HISTORY_SQL = f"""
SELECT site_id, account, CAST(r AS INTEGER) AS rank, game_id, own FROM (
  SELECT c.site_id, c.account, c.game_id, CAST(coalesce(o.own, 0) AS DECIMAL(28,2)) AS own,
         row_number() OVER (PARTITION BY c.site_id, c.account ORDER BY coalesce(o.own, 0) DESC, c.rank) AS r
  FROM ({USER_CANDIDATES_SQL}) c
  LEFT JOIN ({OWN_STAKE}) o ON o.site_id = c.site_id AND o.account = c.account AND o.game_id = c.game_id)
WHERE r <= 12
"""

# Every game by summed stake of the window, best first.
HOT_BY_STAKE = f"""
SELECT game_id, row_number() OVER (ORDER BY sum(stake_sum) DESC, game_id) AS hot_rank
FROM ({FACTS}) WHERE {TEST_WINDOW} GROUP BY game_id
"""

VOTE_ENSEMBLE_SQL = f"""
WITH users AS (SELECT DISTINCT site_id, account FROM ({USER_CANDIDATES_SQL})),
own AS ({OWN_STAKE}),
by_stake AS (
  SELECT u.site_id, u.account, h.game_id, h.hot_rank AS rank
  FROM users u CROSS JOIN ({HOT_BY_STAKE}) h WHERE h.hot_rank <= 12),
named AS (
  SELECT site_id, account, game_id, rank FROM ({TOP_K_PER_USER_SQL})
  UNION ALL SELECT site_id, account, game_id, rank FROM ({RERANK_BY_HISTORY_SQL})
  UNION ALL SELECT site_id, account, game_id, rank FROM by_stake),
votes AS (
  SELECT site_id, account, game_id, CAST(count(*) AS INTEGER) AS votes, min(rank) AS best
  FROM named GROUP BY site_id, account, game_id
  QUALIFY row_number() OVER (PARTITION BY site_id, account ORDER BY count(*) DESC, min(rank), game_id) <= 12)
SELECT v.site_id, v.account,
       CAST(row_number() OVER (PARTITION BY v.site_id, v.account
                               ORDER BY coalesce(o.own, 0) DESC, v.votes DESC, v.game_id) AS INTEGER) AS rank,
       v.game_id, v.votes
FROM votes v LEFT JOIN own o ON o.site_id = v.site_id AND o.account = v.account AND o.game_id = v.game_id
"""

BACKFILL_USER_LISTS_SQL = f"""
WITH users AS (SELECT DISTINCT site_id, account FROM ({HISTORY})),
l AS ({TOP_K_PER_USER_SQL}),
m AS (SELECT u.site_id, u.account, count(l.rank) AS m FROM users u
      LEFT JOIN l ON l.site_id = u.site_id AND l.account = u.account GROUP BY u.site_id, u.account),
fill AS (
  SELECT u.site_id, u.account, h.game_id,
         m.m + row_number() OVER (PARTITION BY u.site_id, u.account ORDER BY h.hot_rank) AS rank
  FROM users u CROSS JOIN ({HOT_BY_STAKE}) h
  JOIN m ON m.site_id = u.site_id AND m.account = u.account
  WHERE NOT EXISTS (SELECT 1 FROM ({HISTORY}) p
                    WHERE p.site_id = u.site_id AND p.account = u.account AND p.game_id = h.game_id)
    AND NOT EXISTS (SELECT 1 FROM l WHERE l.site_id = u.site_id AND l.account = u.account AND l.game_id = h.game_id))
SELECT site_id, account, rank, game_id, 'similar' AS source FROM l
UNION ALL
SELECT site_id, account, CAST(rank AS INTEGER), game_id, 'hot' FROM fill WHERE rank <= 12
"""

BACKFILL_USER_LISTS_POSITIONAL_SQL = f"""
WITH l AS ({TOP_K_PER_USER_SQL}),
m AS (SELECT site_id, account, count(*) AS m FROM l GROUP BY site_id, account),
hot AS (SELECT * FROM ({HOT_BY_STAKE}) WHERE hot_rank <= 12)
SELECT site_id, account, rank, game_id, 'similar' AS source FROM l
UNION ALL
SELECT m.site_id, m.account, CAST(h.hot_rank AS INTEGER), h.game_id, 'hot' FROM m JOIN hot h ON h.hot_rank > m.m
"""


def _slots(lists: str) -> str:
    order = [3, 1, 2, 4, 7, 5, 6, 8, 11, 9, 10, 12]
    cols = ", ".join(f"max(game_id) FILTER (WHERE rank = {r}) AS slot_{i}" for i, r in enumerate(order, 1))
    return f"SELECT site_id, account, {cols} FROM ({lists}) GROUP BY site_id, account"


USER_SLOTS_SQL = _slots(BACKFILL_USER_LISTS_SQL)

# Games that may be recommended: known to the catalog, provider not blocked,
# category not lottery, live video or sports.
ELIGIBLE_GAMES = f"""
SELECT game_id FROM game_catalog
WHERE provider_id NOT IN (SELECT provider_id FROM blocked_providers) AND category NOT IN {BLOCKED_CATEGORIES}
"""

PERSONAL_LISTS_SQL = _slots(f"""
WITH users AS (SELECT DISTINCT site_id, account FROM ({HISTORY})),
cand AS (
  SELECT c.* FROM ({ALL_CANDIDATES}) c
  WHERE c.game_id IN (SELECT game_id FROM ({ELIGIBLE_GAMES}))
    AND NOT EXISTS (SELECT 1 FROM ({HISTORY}) h
                    WHERE h.site_id = c.site_id AND h.account = c.account AND h.game_id = c.game_id)),
l AS (SELECT site_id, account, game_id,
             row_number() OVER (PARTITION BY site_id, account ORDER BY round(score, 6) DESC, game_id) AS rank
      FROM cand QUALIFY rank <= 12),
hot AS (SELECT game_id, row_number() OVER (ORDER BY sum(stake_sum) DESC, game_id) AS hot_rank
        FROM ({FACTS}) WHERE {TEST_WINDOW} AND game_id IN (SELECT game_id FROM ({ELIGIBLE_GAMES}))
        GROUP BY game_id),
m AS (SELECT u.site_id, u.account, count(l.rank) AS m FROM users u
      LEFT JOIN l ON l.site_id = u.site_id AND l.account = u.account GROUP BY u.site_id, u.account),
fill AS (
  SELECT u.site_id, u.account, h.game_id,
         m.m + row_number() OVER (PARTITION BY u.site_id, u.account ORDER BY h.hot_rank) AS rank
  FROM users u CROSS JOIN hot h JOIN m ON m.site_id = u.site_id AND m.account = u.account
  WHERE NOT EXISTS (SELECT 1 FROM ({HISTORY}) p
                    WHERE p.site_id = u.site_id AND p.account = u.account AND p.game_id = h.game_id)
    AND NOT EXISTS (SELECT 1 FROM l WHERE l.site_id = u.site_id AND l.account = u.account AND l.game_id = h.game_id))
SELECT site_id, account, rank, game_id FROM l
UNION ALL SELECT site_id, account, rank, game_id FROM fill WHERE rank <= 12
UNION ALL SELECT site_id, account, NULL, NULL FROM users
""")
