"""Reference SQL (DuckDB dialect) for the follow-up reports."""

from wellscope.plans.survey_reports_sql import PREPARED_SURVEY_CTE

CURRENT_SUBMISSIONS_CTE = PREPARED_SURVEY_CTE + """
, v AS (SELECT response_id FROM survey_responses
        QUALIFY row_number() OVER (PARTITION BY user_id, event_time ORDER BY received_at DESC, response_id DESC) = 1),
c AS (SELECT * FROM p WHERE response_id IN (SELECT response_id FROM v))
"""

RESPONDENT_TABLE_SQL = CURRENT_SUBMISSIONS_CTE + """
SELECT user_id, count(*) AS submissions, min(event_time) AS first_time, max(event_time) AS last_time,
       arg_min(phq9_total, event_time) AS first_total, arg_max(phq9_total, event_time) AS last_total,
       avg(phq9_total) AS mean_total, max(phq9_total) AS highest_total,
       arg_max(depression_severity, event_time) AS last_severity,
       round(regr_slope(phq9_total, epoch_us(event_time - TIMESTAMP '2026-01-01') / 86400e6), 6) AS slope_per_day
FROM c GROUP BY user_id
"""

STUDY_RETENTION_SQL = """
WITH f AS (SELECT user_id, min(event_time) AS first_time FROM survey_responses GROUP BY user_id),
w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', first_time) AS DATE) AS cohort_week,
             CAST(epoch_us(event_time - first_time) // 604800000000 AS INTEGER) AS week_no
      FROM survey_responses JOIN f USING (user_id)),
n AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM w GROUP BY cohort_week)
SELECT cohort_week, week_no, cohort_users, count(*) AS active_users, count(*) / cohort_users AS retention
FROM w JOIN n USING (cohort_week) GROUP BY cohort_week, week_no, cohort_users
"""

SYMPTOM_COMBINATIONS_SQL = PREPARED_SURVEY_CTE + f"""
, s AS (SELECT concat_ws('+', {", ".join(f"CASE WHEN phq{i} > 0 THEN 'phq{i}' END" for i in range(1, 10))}) AS symptoms,
               symptom_count, phq9_total FROM p)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, symptoms) AS INTEGER) AS rank, symptoms,
       CAST(symptom_count AS INTEGER) AS symptom_count, count(*) AS rows,
       count(*) / sum(count(*)) OVER () AS share, avg(phq9_total) AS mean_total
FROM s GROUP BY symptoms, symptom_count
"""

# The rows that are forecast, with the total before each; the forecast itself is tested by its error.
FORECAST_ROWS_SQL = CURRENT_SUBMISSIONS_CTE + """
SELECT response_id, user_id, phq9_total AS actual, lag(phq9_total) OVER u AS last_total FROM c
WINDOW u AS (PARTITION BY user_id ORDER BY event_time)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC) = 1 AND last_total IS NOT NULL
"""
