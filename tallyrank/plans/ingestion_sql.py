"""Reference SQL for the ingestion jobs over delivered wagers and hourly facts.

Each constant states what the job of the same name returns; tests compare the
Spark jobs with them.
"""

# Wagers with the provider's UTC bet time; wagers of unknown providers drop out.
_UTC = """
SELECT w.*, w.bet_time - to_hours(p.utc_offset_hours) AS bet_time_utc
FROM wagers w JOIN providers p ON p.provider_id = w.provider_id
"""

# The earliest delivery of each wager; equal arrival times are ordered by the
# remaining columns, nulls first.
FIRST_DELIVERY = """
SELECT * EXCLUDE (r, n_deliveries), n_deliveries FROM (
  SELECT *, row_number() OVER (PARTITION BY wager_id ORDER BY loaded_at, provider_id NULLS FIRST,
                               site_id NULLS FIRST, account NULLS FIRST, game_id NULLS FIRST, bet_time NULLS FIRST,
                               stake NULLS FIRST, payout NULLS FIRST) AS r,
         count(*) OVER (PARTITION BY wager_id) AS n_deliveries
  FROM wagers)
WHERE r = 1
"""

WAGERS_IN_WINDOW_SQL = f"""
SELECT wager_id, provider_id, site_id, account, game_id, bet_time, stake, payout, loaded_at, bet_time_utc
FROM ({_UTC})
WHERE bet_time_utc >= TIMESTAMP '2024-03-06 00:00:00' AND bet_time_utc < TIMESTAMP '2024-03-13 00:00:00'
"""

UTC_BET_TIMES_SQL = f"""
SELECT f.wager_id, f.provider_id, f.bet_time - to_hours(p.utc_offset_hours) AS bet_time_utc,
       CAST(f.bet_time - to_hours(p.utc_offset_hours) AS DATE) AS utc_date,
       CAST(f.bet_time - to_hours(p.utc_offset_hours) AS DATE) <> CAST(f.bet_time AS DATE) AS crosses_day
FROM ({FIRST_DELIVERY}) f
JOIN providers p ON p.provider_id = f.provider_id
"""

# First failed rule of each wager's earliest delivery, or null when it passes.
_JUDGED = f"""
SELECT f.*, CASE WHEN f.provider_id NOT IN (SELECT provider_id FROM providers) THEN 'unknown_provider'
                 WHEN f.game_id IS NULL THEN 'null_game'
                 WHEN f.game_id NOT IN (SELECT game_id FROM game_catalog) THEN 'unknown_game'
                 WHEN f.stake IS NULL THEN 'null_stake' END AS reason
FROM ({FIRST_DELIVERY}) f
"""

QUARANTINE_WAGERS_SQL = f"SELECT wager_id, reason, n_deliveries FROM ({_JUDGED}) WHERE reason IS NOT NULL"

INGEST_WAGERS_SQL = f"""
SELECT j.wager_id, j.provider_id, j.site_id, lower(rtrim(j.account)) AS account, j.game_id,
       j.bet_time - to_hours(p.utc_offset_hours) AS bet_time_utc, j.stake, j.payout, j.loaded_at
FROM ({_JUDGED}) j JOIN providers p ON p.provider_id = j.provider_id
WHERE j.reason IS NULL
"""

HOURLY_ROLLUP_SQL = f"""
SELECT date_trunc('hour', bet_time_utc) + INTERVAL 1 HOUR AS hour_end, site_id, lower(rtrim(account)) AS account,
       game_id, CAST(sum(coalesce(stake, 0)) AS DECIMAL(18,2)) AS stake_sum, count(*) AS bet_count
FROM (SELECT f.*, f.bet_time - to_hours(p.utc_offset_hours) AS bet_time_utc
      FROM ({FIRST_DELIVERY}) f JOIN providers p ON p.provider_id = f.provider_id)
WHERE game_id IS NOT NULL
GROUP BY 1, site_id, 3, game_id
HAVING sum(coalesce(stake, 0)) > 0
"""

LOAD_HOURLY_FACTS_SQL = f"""
WITH sums AS (
  SELECT provider_id, date_trunc('hour', bet_time_utc) AS load_hour, sum(coalesce(stake, 0)) AS stake, count(*) AS n
  FROM (SELECT f.*, f.bet_time - to_hours(p.utc_offset_hours) AS bet_time_utc
        FROM ({FIRST_DELIVERY}) f JOIN providers p ON p.provider_id = f.provider_id)
  WHERE game_id IS NOT NULL
  GROUP BY provider_id, 2, site_id, lower(rtrim(account)), game_id),
hours AS (
  SELECT provider_id, date_trunc('hour', load_hour) AS load_hour FROM load_status
  WHERE load_hour IS NOT NULL AND provider_id IN (SELECT provider_id FROM providers)
  UNION SELECT provider_id, load_hour FROM sums)
SELECT h.provider_id, h.load_hour, CASE WHEN count(s.n) > 0 THEN 'Success' ELSE 'Empty' END AS status,
       count(s.n) AS n_facts, coalesce(sum(s.n), 0) AS n_wagers, CAST(coalesce(sum(s.stake), 0) AS DECIMAL(28,2)) AS stake_sum
FROM hours h LEFT JOIN sums s ON s.provider_id = h.provider_id AND s.load_hour = h.load_hour AND s.stake > 0
GROUP BY h.provider_id, h.load_hour
"""

MERGE_SHARD_ROLLUPS_SQL = """
SELECT hour_end, site_id, account, game_id, CAST(sum(stake_sum) AS DECIMAL(18,2)) AS stake_sum,
       sum(bet_count) AS bet_count, CAST(count(DISTINCT source_shard) AS INTEGER) AS n_shards
FROM (SELECT hour_end, site_id, lower(rtrim(account)) AS account, game_id, stake_sum, bet_count, source_shard
      FROM (SELECT DISTINCT * FROM hourly_activity))
GROUP BY hour_end, site_id, account, game_id
HAVING sum(stake_sum) > 0
"""

READ_SHARDS_SQL = """
SELECT * FROM (
  SELECT h.*, CAST(regexp_extract(h.source_shard, '^bet([0-9]+)_', 1) AS INTEGER) AS provider_id,
         CASE WHEN h.source_shard LIKE '%\\_all' ESCAPE '\\' THEN NULL
              ELSE regexp_extract(h.source_shard, '_([0-9]{4})$', 1) END AS shard_month
  FROM hourly_activity h
  WHERE h.hour_end > TIMESTAMP '2024-02-28 00:00:00' AND h.hour_end <= TIMESTAMP '2024-03-03 00:00:00')
WHERE provider_id IN (SELECT provider_id FROM providers)
  AND provider_id NOT IN (SELECT provider_id FROM blocked_providers)
"""

RELOAD_LATE_HOURS_SQL = f"""
WITH good AS (SELECT provider_id, load_hour, max(updated_at) AS last_load FROM load_status
              WHERE lower(trim(status)) IN ('success', 'empty') GROUP BY provider_id, load_hour),
w AS (SELECT f.provider_id, date_trunc('hour', f.bet_time - to_hours(p.utc_offset_hours)) AS load_hour, f.loaded_at, coalesce(f.stake, 0) AS stake
      FROM ({FIRST_DELIVERY}) f JOIN providers p ON p.provider_id = f.provider_id WHERE f.game_id IS NOT NULL)
SELECT w.provider_id, w.load_hour, g.last_load, count(*) AS n_wagers,
       count(*) FILTER (WHERE g.last_load IS NULL OR w.loaded_at > g.last_load) AS n_missed,
       CAST(sum(w.stake) FILTER (WHERE g.last_load IS NULL OR w.loaded_at > g.last_load) AS DECIMAL(28,2)) AS missed_stake
FROM w LEFT JOIN good g ON g.provider_id = w.provider_id AND g.load_hour = w.load_hour
GROUP BY ALL HAVING n_missed > 0
"""
