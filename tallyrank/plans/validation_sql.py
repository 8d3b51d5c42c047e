"""Reference SQL for the jobs that replay lists on known outcomes.

Each constant states what the job of the same name returns; tests compare the
Spark jobs with them.
"""

from tallyrank.plans.item_lists_sql import HOT_GAMES_BY_REACH_SQL, INTERACTION_MATRIX_SQL
from tallyrank.plans.training_sql import FACTS
from tallyrank.plans.user_lists_sql import ELIGIBLE_GAMES

VALIDATE_ITEM_LISTS_SQL = f"""
WITH cells AS (SELECT *, CAST((('0x' || substr(sha256(site_code || '|' || member_id), 1, 16))::UBIGINT) % 100 AS INTEGER) AS b
               FROM ({INTERACTION_MATRIX_SQL})),
m AS (SELECT * FROM cells WHERE b >= 15),
norms AS (SELECT game_id, sqrt(sum(CAST(value AS DOUBLE) * value)) AS norm FROM m GROUP BY game_id),
sims AS (SELECT a.game_id, b.game_id AS neighbor_id, sum(CAST(a.value AS DOUBLE) * b.value) / (any_value(na.norm) * any_value(nb.norm)) AS sim
         FROM m a JOIN m b ON a.site_code = b.site_code AND a.member_id = b.member_id AND a.game_id <> b.game_id
         JOIN norms na ON na.game_id = a.game_id JOIN norms nb ON nb.game_id = b.game_id GROUP BY a.game_id, b.game_id),
tiers AS (SELECT s.*, CASE WHEN ci.category <> cj.category THEN 1 WHEN ci.provider_id <> cj.provider_id THEN 2 ELSE 3 END AS tier
          FROM sims s JOIN game_catalog ci ON ci.game_id = s.game_id JOIN game_catalog cj ON cj.game_id = s.neighbor_id
          WHERE s.sim > 0.1 AND cj.provider_id NOT IN (SELECT provider_id FROM blocked_providers)),
d AS (SELECT game_id, neighbor_id, row_number() OVER (PARTITION BY game_id ORDER BY tier, round(sim, 6) DESC, neighbor_id) AS rank FROM tiers QUALIFY rank <= 10),
src AS (SELECT DISTINCT game_id FROM m),
len AS (SELECT src.game_id, count(d.rank) AS n FROM src LEFT JOIN d USING (game_id) GROUP BY src.game_id),
fill AS (SELECT src.game_id, h.game_id AS neighbor_id, len.n + row_number() OVER (PARTITION BY src.game_id ORDER BY h.rank) AS rank
         FROM src CROSS JOIN ({HOT_GAMES_BY_REACH_SQL}) h JOIN len ON len.game_id = src.game_id
         WHERE h.game_id <> src.game_id AND NOT EXISTS (SELECT 1 FROM d WHERE d.game_id = src.game_id AND d.neighbor_id = h.game_id)),
listed AS (SELECT * FROM d UNION ALL SELECT * FROM fill WHERE rank <= 10),
splits AS (SELECT * FROM (VALUES ('validation', 0, 9), ('test', 10, 14)) v(split, a, z)),
cooc AS (SELECT s.split, x.game_id, y.game_id AS neighbor_id, sum(x.value * y.value) AS cooc
         FROM splits s JOIN cells x ON x.b BETWEEN s.a AND s.z
         JOIN cells y ON y.site_code = x.site_code AND y.member_id = x.member_id AND y.game_id <> x.game_id
         GROUP BY s.split, x.game_id, y.game_id),
truth AS (SELECT *, row_number() OVER (PARTITION BY split, game_id ORDER BY cooc DESC, neighbor_id) AS place FROM cooc
          WHERE game_id IN (SELECT game_id FROM src) QUALIFY place <= 10),
judged AS (SELECT t.*, EXISTS (SELECT 1 FROM listed l WHERE l.game_id = t.game_id AND l.neighbor_id = t.neighbor_id) AS hit FROM truth t),
js AS (SELECT split, CAST(unnest(range(1, 11)) AS INTEGER) AS j FROM splits)
SELECT js.split, js.j, (SELECT count(*) FROM src) AS n_sources,
       (SELECT count(DISTINCT neighbor_id) FROM listed WHERE rank <= js.j) / nullif((SELECT count(*) FROM src), 0) AS coverage,
       count(DISTINCT t.game_id) AS n_tested, count(*) FILTER (WHERE t.hit) AS hits,
       count(*) FILTER (WHERE t.hit) / nullif(10 * count(DISTINCT t.game_id), 0) AS precision,
       count(*) FILTER (WHERE t.hit) / nullif(count(t.game_id), 0) AS recall
FROM js LEFT JOIN judged t ON t.split = js.split AND t.place <= js.j GROUP BY js.split, js.j
"""

BACKTEST_PERSONAL_LISTS_SQL = f"""
WITH runs AS (SELECT unnest([TIMESTAMP '2024-03-17', TIMESTAMP '2024-03-18', TIMESTAMP '2024-03-19']) AS as_of),
facts AS (SELECT r.as_of, f.* FROM runs r JOIN ({FACTS}) f ON f.hour_end > r.as_of - INTERVAL 168 HOUR AND f.hour_end <= r.as_of),
history AS (SELECT DISTINCT as_of, site_id, account, game_id FROM facts),
eligible AS ({ELIGIBLE_GAMES}),
good AS (SELECT CAST(snapshot_ts AS DATE) AS day FROM run_log WHERE job = 'similarity' AND environment = 'production' AND status LIKE 'Completed%'),
chosen AS (SELECT r.as_of, max(n.snapshot_ts) AS snapshot_ts FROM runs r JOIN item_neighbors n ON n.snapshot_ts < r.as_of
           WHERE CAST(n.snapshot_ts AS DATE) IN (SELECT day FROM good) GROUP BY r.as_of),
cand AS (SELECT h.as_of, h.site_id, h.account, n.neighbor_id AS game_id, max(n.sim) AS score
         FROM history h JOIN chosen c ON c.as_of = h.as_of JOIN item_neighbors n ON n.snapshot_ts = c.snapshot_ts AND n.game_id = h.game_id
         WHERE n.neighbor_id IN (SELECT game_id FROM eligible) GROUP BY ALL),
l AS (SELECT c.as_of, c.site_id, c.account, c.game_id,
             row_number() OVER (PARTITION BY c.as_of, c.site_id, c.account ORDER BY round(c.score, 6) DESC, c.game_id) AS rank
      FROM cand c ANTI JOIN history h USING (as_of, site_id, account, game_id) QUALIFY rank <= 12),
hot AS (SELECT as_of, game_id, row_number() OVER (PARTITION BY as_of ORDER BY sum(stake_sum) DESC, game_id) AS place
        FROM facts WHERE game_id IN (SELECT game_id FROM eligible) GROUP BY as_of, game_id),
users AS (SELECT h.as_of, h.site_id, h.account, (SELECT count(*) FROM l WHERE l.as_of = h.as_of AND l.site_id = h.site_id AND l.account = h.account) AS n
          FROM (SELECT DISTINCT as_of, site_id, account FROM history) h),
free AS (SELECT u.as_of, u.site_id, u.account, u.n, hot.game_id, hot.place FROM users u JOIN hot ON hot.as_of = u.as_of),
fill AS (SELECT f.as_of, f.site_id, f.account, f.game_id, f.n + row_number() OVER (PARTITION BY f.as_of, f.site_id, f.account ORDER BY f.place) AS rank
         FROM (FROM free ANTI JOIN history USING (as_of, site_id, account, game_id)) f ANTI JOIN l USING (as_of, site_id, account, game_id) QUALIFY rank <= 12),
listed AS (SELECT as_of, site_id, account, game_id, 'similar' AS source FROM l UNION ALL SELECT as_of, site_id, account, game_id, 'hot' FROM fill),
new AS (SELECT n.* FROM (SELECT r.as_of, f.site_id, f.account, f.game_id FROM runs r JOIN ({FACTS}) f ON f.hour_end > r.as_of AND f.hour_end <= r.as_of + INTERVAL 24 HOUR
                         WHERE f.game_id IN (SELECT game_id FROM eligible) GROUP BY ALL HAVING sum(f.stake_sum) > 0) n
        SEMI JOIN users USING (as_of, site_id, account) ANTI JOIN history USING (as_of, site_id, account, game_id)),
frame AS (SELECT as_of, unnest(['similar', 'hot']) AS source FROM runs),
hits AS (SELECT l.as_of, l.source, count(*) AS n_listed, count(n.game_id) AS n_hits FROM listed l LEFT JOIN new n USING (as_of, site_id, account, game_id) GROUP BY ALL),
plays AS (SELECT as_of, count(*) AS n_new FROM new GROUP BY as_of)
SELECT f.as_of, f.source, coalesce(h.n_listed, 0) AS n_listed, coalesce(h.n_hits, 0) AS n_hits, coalesce(p.n_new, 0) AS n_new,
       h.n_hits / nullif(h.n_listed, 0) AS precision, coalesce(h.n_hits, 0) / nullif(p.n_new, 0) AS recall
FROM frame f LEFT JOIN hits h ON h.as_of = f.as_of AND h.source = f.source LEFT JOIN plays p ON p.as_of = f.as_of
"""
