"""Reference SQL for what wagers tell about games and players.

Each constant states what the job of the same name returns; tests compare the
Spark jobs with them.
"""

EARNING_RATIOS_SQL = """
WITH f AS (SELECT * FROM wagers QUALIFY row_number() OVER (PARTITION BY wager_id ORDER BY loaded_at, game_id NULLS FIRST, stake NULLS FIRST, payout NULLS FIRST) = 1),
g AS (SELECT game_id, count(*) FILTER (WHERE stake IS NOT NULL AND payout IS NOT NULL) AS n, count(*) AS n_all,
             sum(stake) FILTER (WHERE payout IS NOT NULL) AS stake, sum(payout) FILTER (WHERE stake IS NOT NULL) AS payout FROM f GROUP BY game_id)
SELECT c.game_id, coalesce(g.n, 0) AS n_wagers, coalesce(g.n_all - g.n, 0) AS n_open,
       CAST(coalesce(g.stake, 0) AS DECIMAL(28,2)) AS stake, CAST(coalesce(g.payout, 0) AS DECIMAL(28,2)) AS payout,
       CASE WHEN g.stake > 0 THEN CAST(g.stake - g.payout AS DOUBLE) / CAST(g.stake AS DOUBLE) END AS measured_ratio, c.earning_ratio AS catalog_ratio
FROM game_catalog c LEFT JOIN g ON g.game_id = c.game_id
"""

ONLINE_TIME_SQL = """
WITH f AS (SELECT * FROM wagers QUALIFY row_number() OVER (PARTITION BY wager_id ORDER BY loaded_at, provider_id, site_id, account, bet_time) = 1),
u AS (SELECT f.site_id, lower(rtrim(f.account)) AS account, f.bet_time - to_hours(p.utc_offset_hours) AS bet FROM f JOIN providers p ON p.provider_id = f.provider_id),
b AS (SELECT *, coalesce(bet - lag(bet) OVER (PARTITION BY site_id, account ORDER BY bet) > INTERVAL 30 MINUTE, true) AS begins FROM u),
n AS (SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY site_id, account ORDER BY bet) AS session FROM b),
s AS (SELECT site_id, account, session, min(bet) AS first, max(bet) AS last, count(*) AS n FROM n GROUP BY ALL)
SELECT site_id, CAST(first AS DATE) AS start_date, count(DISTINCT account) AS n_users, count(*) AS n_sessions, sum(n) AS n_wagers,
       avg(epoch_us(last) - epoch_us(first)) / 60000000 AS mean_minutes
FROM s GROUP BY 1, 2
"""
