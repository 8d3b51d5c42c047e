"""Reference SQL for the audit and publishing jobs.

Each constant states what the job of the same name returns; tests compare the
Spark jobs with them.
"""

from tallyrank.plans.item_lists_sql import (HOT_GAMES_BY_REACH_SQL, INTERACTION_MATRIX_SQL,
                                            MODELLED_GAME_CATALOG_SQL)

_SLOTS = range(1, 11)
_LIST_COLS = ("environment, snapshot, provider_id, game_code, "
              + ", ".join(f"top_{i}" for i in _SLOTS))

AUDIT_INPUTS_SQL = f"""
WITH mg AS (SELECT DISTINCT game_id FROM ({INTERACTION_MATRIX_SQL})),
cat AS ({MODELLED_GAME_CATALOG_SQL}),
hot AS ({HOT_GAMES_BY_REACH_SQL}),
checks AS (
  SELECT 'many_games' AS "check", CASE WHEN (SELECT count(*) FROM mg) <= 1 THEN 1 ELSE 0 END AS n_bad
  UNION ALL SELECT 'many_categories', CASE WHEN (SELECT count(DISTINCT category) FROM cat) <= 1 THEN 1 ELSE 0 END
  UNION ALL SELECT 'matrix_not_in_catalog', (SELECT count(*) FROM mg WHERE game_id NOT IN (SELECT game_id FROM cat))
  UNION ALL SELECT 'catalog_not_in_matrix', (SELECT count(*) FROM cat WHERE game_id NOT IN (SELECT game_id FROM mg))
  UNION ALL SELECT 'hot_not_in_catalog', (SELECT count(*) FROM hot WHERE game_id NOT IN (SELECT game_id FROM cat)))
SELECT "check", CAST(n_bad AS BIGINT) AS n_bad, n_bad = 0 AS passed FROM checks
"""

DUPLICATE_KEYS_SQL = """
SELECT snapshot, site_code, member_id, provider_id, game_code, count(*) AS n_rows, sum(play_count) AS total_count
FROM play_counts GROUP BY snapshot, site_code, member_id, provider_id, game_code HAVING count(*) > 1
"""

ORPHAN_KEYS_SQL = """
SELECT 'play_counts' AS source, p.provider_id, p.game_code, CAST(NULL AS INTEGER) AS game_id, count(*) AS n_rows
FROM play_counts p
WHERE p.game_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM game_catalog c WHERE c.provider_id = p.provider_id AND c.game_code = p.game_code)
GROUP BY p.provider_id, p.game_code
UNION ALL
SELECT 'wagers', CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), w.game_id, count(*)
FROM wagers w
WHERE w.game_id IS NOT NULL AND w.game_id NOT IN (SELECT game_id FROM game_catalog)
GROUP BY w.game_id
"""

FRESHNESS_SQL = """
WITH d AS (SELECT (SELECT max(snapshot) FROM play_counts) AS source_date,
                  (SELECT max(snapshot) FROM list_snapshots WHERE environment = 'production') AS output_date),
a AS (SELECT *, CAST(DATE '2024-03-20' - source_date AS INTEGER) AS source_age_days,
                CAST(DATE '2024-03-20' - output_date AS INTEGER) AS output_age_days FROM d)
SELECT *, coalesce(source_age_days BETWEEN 1 AND 4 AND output_age_days BETWEEN 1 AND 4
                   AND source_date = output_date, false) AS passed
FROM a
"""

# A slot value is decoded when it reads '<digits>,<code>' with no further comma.
AUDIT_LISTS_SQL = f"""
WITH long AS ({" UNION ALL ".join(
    f"SELECT environment, snapshot, provider_id, {i} AS slot, top_{i} AS item FROM list_snapshots" for i in _SLOTS)})
SELECT environment, snapshot, slot, count(*) AS n_rows,
       count(*) FILTER (WHERE item IS NULL) AS n_null,
       count(*) FILTER (WHERE item = 'NA') AS n_na,
       count(*) FILTER (WHERE item IS NOT NULL AND item <> 'NA' AND NOT regexp_full_match(item, '[0-9]+,[^,]+'))
         AS n_undecoded,
       count(*) FILTER (WHERE provider_id = 0) AS n_placeholder
FROM long GROUP BY environment, snapshot, slot
"""

RECONCILE_RUN_SQL = """
WITH latest AS (
  SELECT run_id, status FROM run_log WHERE job = 'item_lists' AND environment = 'production'
  ORDER BY started_at DESC, run_id DESC LIMIT 1),
pub AS (SELECT count(*) AS published_rows FROM list_snapshots
        WHERE environment = 'production'
          AND snapshot = (SELECT max(snapshot) FROM list_snapshots WHERE environment = 'production'))
SELECT run_id, status,
       CASE WHEN regexp_full_match(status, 'Completed:\\s*[0-9]+\\s*')
            THEN CAST(trim(regexp_extract(status, 'Completed:\\s*([0-9]+)', 1)) AS BIGINT) END AS claimed_rows,
       published_rows,
       coalesce(CASE WHEN regexp_full_match(status, 'Completed:\\s*[0-9]+\\s*')
                     THEN CAST(trim(regexp_extract(status, 'Completed:\\s*([0-9]+)', 1)) AS BIGINT) END
                = published_rows, false) AS passed
FROM latest, pub
"""

_EQ = " , ".join(
    f"avg(CASE WHEN p.game_code IS NOT NULL AND s.game_code IS NOT NULL "
    f"AND p.top_{i} IS NOT DISTINCT FROM s.top_{i} THEN 1.0 ELSE 0.0 END) AS share_{i}" for i in _SLOTS)

SNAPSHOT_AGREEMENT_SQL = f"""
WITH p AS (SELECT * FROM list_snapshots WHERE environment = 'production' AND snapshot = DATE '2024-03-19'),
s AS (SELECT * FROM list_snapshots WHERE environment = 'staging' AND snapshot = DATE '2024-03-19'),
shares AS (SELECT {_EQ} FROM p FULL OUTER JOIN s ON p.provider_id = s.provider_id AND p.game_code = s.game_code),
r AS (SELECT (SELECT count(*) FROM p) AS n_production, (SELECT count(*) FROM s) AS n_staging,
             least({", ".join(f"share_{i}" for i in _SLOTS)}) AS min_share,
             {" * ".join(f"share_{i}" for i in _SLOTS)} AS product
      FROM shares)
SELECT *, n_production = n_staging AND product >= 0.2 AS passed FROM r
"""

PENDING_LOADS_SQL = """
SELECT provider_id, load_hour, status, load_id FROM (
  SELECT *, row_number() OVER (PARTITION BY provider_id, load_hour ORDER BY updated_at DESC, load_id DESC) AS r
  FROM load_status
  WHERE load_hour >= TIMESTAMP '2024-03-12 00:00:00' AND load_hour < TIMESTAMP '2024-03-19 00:00:00')
WHERE r = 1 AND (status IS NULL OR lower(trim(status)) NOT IN ('success', 'empty'))
"""

PUBLISH_ITEM_LISTS_SQL = f"""
SELECT {_LIST_COLS} FROM list_snapshots WHERE environment = 'production' AND snapshot <> DATE '2024-03-19'
UNION ALL
SELECT 'production', snapshot, provider_id, game_code, {", ".join(f"top_{i}" for i in _SLOTS)}
FROM list_snapshots WHERE environment = 'staging' AND snapshot = DATE '2024-03-19'
"""

EXPIRE_SNAPSHOTS_SQL = f"SELECT {_LIST_COLS} FROM list_snapshots WHERE snapshot > DATE '2024-03-18'"

LISTS_TO_LONG_SQL = " UNION ALL ".join(
    f"SELECT environment, snapshot, provider_id, game_code, {i} AS slot, top_{i} AS item FROM list_snapshots"
    for i in _SLOTS)

COVERAGE_CURVE_SQL = f"""
WITH rows AS (SELECT * FROM list_snapshots WHERE environment = 'production' AND snapshot = DATE '2024-03-19'),
long AS ({" UNION ALL ".join(f"SELECT {i} AS slot, top_{i} AS item FROM rows" for i in _SLOTS)}),
counting AS (SELECT slot, item FROM long
             WHERE item IN (SELECT CAST(provider_id AS VARCHAR) || ',' || game_code FROM game_catalog)),
js AS (SELECT CAST(range AS INTEGER) AS j FROM range(1, 11))
SELECT j, (SELECT count(DISTINCT item) FROM counting WHERE slot <= j) AS n_items,
       (SELECT count(*) FROM rows) AS n_sources,
       CAST((SELECT count(DISTINCT item) FROM counting WHERE slot <= j) AS DOUBLE) / (SELECT count(*) FROM rows)
         AS coverage
FROM js
"""

LIST_DIVERSITY_SQL = """
WITH known AS (SELECT provider_id, game_code, min(game_id) AS game_id, arg_min(category, game_id) AS category FROM game_catalog
               WHERE game_code IS NOT NULL GROUP BY provider_id, game_code),
hot AS (SELECT p.snapshot, c.game_id FROM play_counts p JOIN game_catalog c ON c.provider_id = p.provider_id AND c.game_code = p.game_code
        WHERE p.provider_id NOT IN (SELECT provider_id FROM blocked_providers WHERE provider_id IS NOT NULL) GROUP BY p.snapshot, c.game_id
        QUALIFY row_number() OVER (PARTITION BY p.snapshot ORDER BY count(*) DESC, c.game_id) <= 10),
slots AS (SELECT environment, snapshot, provider_id, game_code,
                 unnest([top_1, top_2, top_3, top_4, top_5, top_6, top_7, top_8, top_9, top_10]) AS item FROM list_snapshots),
l AS (SELECT s.environment, s.snapshot, a.category = b.category AS c, s.provider_id = b.provider_id AS p,
             EXISTS (SELECT 1 FROM hot h WHERE h.snapshot = s.snapshot AND h.game_id = b.game_id) AS h
      FROM slots s JOIN known a ON a.provider_id = s.provider_id AND a.game_code = s.game_code JOIN known b ON b.provider_id || ',' || b.game_code = s.item)
SELECT e.environment, e.snapshot, count(l.p) AS n_listed, avg(CAST(l.c AS INTEGER)) AS same_category, avg(CAST(l.p AS INTEGER)) AS same_provider, avg(CAST(l.h AS INTEGER)) AS hot
FROM (SELECT DISTINCT environment, snapshot FROM list_snapshots) e LEFT JOIN l ON l.environment = e.environment AND l.snapshot = e.snapshot
GROUP BY e.environment, e.snapshot
"""
