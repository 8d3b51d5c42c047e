"""Reference SQL for the training-set jobs, as plain statements over the tables.

Each constant states what the job of the same name returns, in SQL that an
engine such as DuckDB runs over the Parquet tables registered as views under
their table names. Tests compare the Spark jobs with these statements.
"""

# Distinct hourly fact rows with the user's account normalised (trailing
# blanks removed, lower-cased).
FACTS = """
SELECT hour_end, site_id, lower(rtrim(account)) AS account, game_id, stake_sum, bet_count, source_shard
FROM (SELECT DISTINCT * FROM hourly_activity)
"""

TRAIN_WINDOW = "hour_end > TIMESTAMP '2024-03-06 00:00:00' AND hour_end <= TIMESTAMP '2024-03-13 00:00:00'"
TEST_WINDOW = "hour_end > TIMESTAMP '2024-03-13 00:00:00' AND hour_end <= TIMESTAMP '2024-03-20 00:00:00'"
TRAIN_DAY_WINDOW = "hour_end > TIMESTAMP '2024-03-12 00:00:00' AND hour_end <= TIMESTAMP '2024-03-13 00:00:00'"

# Categories whose games are never recommended: lottery, live video, sports.
BLOCKED_CATEGORIES = "('彩票', '視訊', '體育')"


def _stats(window: str) -> str:
    return f"""
SELECT site_id, account, game_id, sum(stake_sum) AS amount,
       count(DISTINCT CAST(hour_end AS DATE)) AS active_days, sum(bet_count) AS n_bets
FROM ({FACTS}) WHERE {window}
GROUP BY site_id, account, game_id
"""


def _positive(window: str) -> str:
    return f"SELECT * FROM ({_stats(window)}) WHERE amount > 0 AND active_days > 0"


def _multi_game(window: str) -> str:
    return f"""
SELECT * FROM ({_positive(window)})
QUALIFY count(*) OVER (PARTITION BY site_id, account) >= 2
"""


USER_GAME_STATS_SQL = _stats(TRAIN_WINDOW)
POSITIVE_STATS_SQL = _positive(TRAIN_WINDOW)
MULTI_GAME_USERS_SQL = _multi_game(TRAIN_WINDOW)
TRAIN_DAY_MULTI_GAME = _multi_game(TRAIN_DAY_WINDOW)
TEST_PAIRS = f"SELECT * FROM ({_stats(TEST_WINDOW)}) WHERE amount > 0"

EXCLUDE_BLOCKED_GAMES_SQL = f"""
SELECT s.* FROM ({POSITIVE_STATS_SQL}) s
LEFT JOIN game_catalog c USING (game_id)
WHERE c.provider_id IS NULL OR c.provider_id NOT IN (SELECT provider_id FROM blocked_providers)
"""

EXPECTED_EARNING_SQL = f"""
SELECT s.site_id, s.account, s.game_id,
       CAST(s.amount AS DOUBLE) * c.earning_ratio AS earning,
       CAST(s.amount AS DOUBLE) * c.earning_ratio / s.active_days AS earning_per_day
FROM ({POSITIVE_STATS_SQL}) s LEFT JOIN game_catalog c USING (game_id)
"""


def _minmax(col: str) -> str:
    return (f"CASE WHEN max({col}) OVER () = min({col}) OVER () THEN 0.0 ELSE "
            f"CAST({col} - min({col}) OVER () AS DOUBLE) / CAST(max({col}) OVER () - min({col}) OVER () AS DOUBLE) END")


def _zscore(col: str) -> str:
    sd = f"stddev_samp(CAST({col} AS DOUBLE)) OVER ()"
    return (f"CASE WHEN {sd} IS NULL OR {sd} = 0 THEN 0.0 ELSE "
            f"(CAST({col} AS DOUBLE) - avg(CAST({col} AS DOUBLE)) OVER ()) / {sd} END")


def _mean_range(col: str) -> str:
    return (f"CASE WHEN max({col}) OVER () = min({col}) OVER () THEN 0.0 ELSE "
            f"(CAST({col} AS DOUBLE) - avg(CAST({col} AS DOUBLE)) OVER ()) / "
            f"CAST(max({col}) OVER () - min({col}) OVER () AS DOUBLE) END")


MINMAX_SCORES_SQL = f"""
SELECT site_id, account, game_id, {_minmax('amount')} AS amount_scaled, {_minmax('active_days')} AS days_scaled
FROM ({POSITIVE_STATS_SQL})
"""

ZSCORE_SCORES_SQL = f"""
SELECT site_id, account, game_id, {_zscore('amount')} AS amount_z, {_zscore('active_days')} AS days_z
FROM ({POSITIVE_STATS_SQL})
"""

MEAN_SCALED_SCORES_SQL = f"""
SELECT site_id, account, game_id, {_mean_range('amount')} AS amount_centred,
       {_mean_range('active_days')} AS days_centred
FROM ({POSITIVE_STATS_SQL})
"""

BLENDED_SCORES_SQL = f"""
SELECT site_id, account, game_id, 0.5 * {_minmax('amount')} + 0.5 * {_minmax('active_days')} AS score
FROM ({MULTI_GAME_USERS_SQL})
"""

ENCODE_IDS_SQL = f"""
WITH m AS ({MULTI_GAME_USERS_SQL})
SELECT site_id, account, game_id,
       CAST(dense_rank() OVER (ORDER BY site_id, account) - 1 AS INTEGER) AS user_idx,
       CAST(dense_rank() OVER (ORDER BY game_id) - 1 AS INTEGER) AS game_idx
FROM m
"""

SPLIT_BY_TIME_SQL = f"""
SELECT CASE WHEN hour_end <= TIMESTAMP '2024-03-13 00:00:00' THEN 'train' ELSE 'test' END AS split,
       site_id, account, game_id, sum(stake_sum) AS amount,
       count(DISTINCT CAST(hour_end AS DATE)) AS active_days
FROM ({FACTS})
WHERE hour_end > TIMESTAMP '2024-03-06 00:00:00' AND hour_end <= TIMESTAMP '2024-03-20 00:00:00'
GROUP BY 1, site_id, account, game_id
"""

# Bucket: the first 8 bytes of SHA-256 of '<site_id>|<account>' as an unsigned
# big-endian integer, modulo 20.
USER_BUCKETS_SQL = f"""
SELECT site_id, account,
       CAST((('0x' || substr(sha256(CAST(site_id AS VARCHAR) || '|' || account), 1, 16))::UBIGINT) % 20 AS INTEGER) AS bucket
FROM (SELECT DISTINCT site_id, account FROM ({FACTS}) WHERE {TEST_WINDOW})
"""

RECENT_USER_HISTORY_SQL = f"""
SELECT DISTINCT site_id, account, game_id, TIMESTAMP '2024-03-20 00:00:00' AS as_of
FROM ({FACTS}) WHERE {TEST_WINDOW}
"""

USER_GAME_LISTS_SQL = f"""
SELECT site_id, account, list_sort(list(DISTINCT game_id)) AS games, CAST(count(DISTINCT game_id) AS INTEGER) AS n_games
FROM ({POSITIVE_STATS_SQL}) GROUP BY site_id, account
"""

HOT_GAMES_SQL = f"""
WITH m AS ({MULTI_GAME_USERS_SQL}),
per_game AS (SELECT game_id, CAST(sum(amount) AS DECIMAL(38,2)) AS amount, CAST(count(*) AS DECIMAL(38,2)) AS users
             FROM m GROUP BY game_id),
ranked AS (
  SELECT 'amount' AS measure, game_id, amount AS value,
         row_number() OVER (ORDER BY amount DESC, game_id) AS rank FROM per_game
  UNION ALL
  SELECT 'users', game_id, users, row_number() OVER (ORDER BY users DESC, game_id) FROM per_game)
SELECT measure, CAST(rank AS INTEGER) AS rank, game_id, value FROM ranked WHERE rank <= 12
"""

ITEMS_PER_USER_PROFILE_SQL = f"""
WITH per_user AS (SELECT site_id, account, CAST(count(DISTINCT game_id) AS INTEGER) AS n_games
                  FROM ({POSITIVE_STATS_SQL}) GROUP BY site_id, account),
dist AS (SELECT n_games, count(*) AS n_users FROM per_user GROUP BY n_games),
cum AS (SELECT n_games, n_users,
               CAST(sum(n_users) OVER (ORDER BY n_games) AS DOUBLE) / (SELECT count(*) FROM per_user) AS cum_share
        FROM dist)
SELECT n_games, n_users, cum_share,
       n_games = (SELECT min(n_games) FROM cum WHERE cum_share >= 0.95) AS is_p95
FROM cum
"""

REVISIT_GAP_SQL = f"""
WITH hours AS (SELECT DISTINCT site_id, account, hour_end FROM ({FACTS})),
gaps AS (SELECT site_id,
                date_diff('hour', lag(hour_end) OVER (PARTITION BY site_id, account ORDER BY hour_end), hour_end) AS gap
         FROM hours)
SELECT site_id, count(gap) AS n_gaps, avg(gap) AS mean_hours, CAST(trunc(avg(gap)) AS BIGINT) AS mean_hours_int
FROM gaps WHERE gap IS NOT NULL GROUP BY site_id
"""

BLOCKED_CATEGORY_GAMES_SQL = f"""
SELECT DISTINCT m.game_id, c.provider_id, p.category
FROM ({MULTI_GAME_USERS_SQL}) m
JOIN game_catalog c USING (game_id)
JOIN providers p ON p.provider_id = c.provider_id
WHERE p.category IN {BLOCKED_CATEGORIES}
"""
