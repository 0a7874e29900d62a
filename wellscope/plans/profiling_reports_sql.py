"""Reference SQL (DuckDB dialect) for the data-quality reports."""

_ITEMS = [f"phq{i}" for i in range(1, 10)]
_DISTINCT = ("(SELECT * FROM survey_responses "
             "QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY received_at) = 1)")

RECORDS_PER_USER_SQL = f"""
WITH u AS (SELECT user_id, count(*) AS n FROM {_DISTINCT} GROUP BY user_id)
SELECT sum(n)::BIGINT AS rows, count(*) AS users, sum(n) / count(*) AS mean_rows_per_user,
       max(n)::BIGINT AS max_rows_per_user FROM u
"""

USER_SCORE_STABILITY_SQL = f"""
WITH t AS (SELECT user_id, {" + ".join(f"coalesce(CASE WHEN isnan({c}) THEN NULL ELSE {c} END, 0)" for c in _ITEMS)} AS total
           FROM {_DISTINCT})
SELECT user_id, count(*) AS rows, list_sort(list_distinct(list(total))) AS totals,
       count(DISTINCT total) > 1 AS changed
FROM t GROUP BY user_id HAVING count(*) >= 2
"""

COLUMN_DOMAIN_SQL = """
WITH d AS (SELECT CASE WHEN isnan(phq_day) THEN NULL ELSE phq_day END AS phq_day, period_name
           FROM survey_responses)
SELECT min(phq_day) AS day_min, max(phq_day) AS day_max, count(DISTINCT phq_day) AS day_distinct,
       (SELECT list_sort(list(DISTINCT period_name)) FROM d WHERE period_name IS NOT NULL) AS periods
FROM d
"""

_FIRST_COLS = _ITEMS + ["phq_day"]
FIRST_RECORD_PROFILE_SQL = f"""
WITH f AS (
  SELECT * FROM survey_responses
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY received_at, response_id) = 1),
v AS (SELECT user_id, list_filter([{", ".join(_FIRST_COLS)}], lambda x: x IS NOT NULL AND NOT isnan(x)) AS vals FROM f)
SELECT user_id, CAST(len(vals) AS INTEGER) AS value_count,
       CAST(len(list_distinct(vals)) AS INTEGER) AS distinct_count,
       list_min(vals) AS min_value, list_max(vals) AS max_value,
       len(list_distinct(vals)) > 1 AS changed, vals[1:10] AS first_values
FROM v
"""

VARIATION_SUMMARY_SQL = FIRST_RECORD_PROFILE_SQL.replace(
    "SELECT user_id, CAST(len(vals)", ", p AS (SELECT user_id, CAST(len(vals)", 1).rstrip() + """)
SELECT count(*) AS users, avg(distinct_count) AS mean_distinct,
       100.0 * count(*) FILTER (WHERE changed) / count(*) AS pct_changed FROM p
"""

CATEGORY_VALUE_COUNTS_SQL = f"""
WITH c AS (
  SELECT 'class' AS source, class AS value, count(*) AS rows FROM posts
  WHERE class IS NOT NULL GROUP BY class
  UNION ALL
  SELECT 'sex', sex, count(*) FROM {_DISTINCT} WHERE sex IS NOT NULL GROUP BY sex)
SELECT source, value, rows, rows / sum(rows) OVER (PARTITION BY source) AS share,
       CAST(row_number() OVER (PARTITION BY source ORDER BY rows DESC, value) AS INTEGER) AS rank
FROM c
"""

LATE_ARRIVAL_SQL = """
WITH r AS (SELECT response_id, any_value(received_at) AS received_at, any_value(event_time) AS event_time,
                  count(*) AS copies FROM survey_responses GROUP BY response_id)
SELECT CAST(received_at AS DATE) AS received_date, count(*) AS rows,
       count(*) FILTER (WHERE received_at > event_time + INTERVAL 24 HOUR) AS late_rows,
       max(epoch_us(received_at) - epoch_us(event_time)) / 3600000000.0 AS max_lag_hours,
       sum(copies - 1)::BIGINT AS redeliveries
FROM r GROUP BY 1
"""
