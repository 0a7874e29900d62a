"""Reference SQL (DuckDB dialect) for the questionnaire reports.

Each constant states what one report returns, over views named after the
stored tables. The test suite runs them in DuckDB and compares with the Spark
jobs in ``survey_reports``.
"""

_ITEMS = [f"phq{i}" for i in range(1, 10)]
_SUM = " + ".join(_ITEMS)

# Distinct submissions with NaN items as NULL, group means by exact sex string,
# the filled items, the first broken rule, then the kept rows with their scores.
PREPARED_SURVEY_CTE = f"""
WITH d AS (
  SELECT * FROM survey_responses
  QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY received_at) = 1),
n AS (
  SELECT * REPLACE ({", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in _ITEMS)})
  FROM d),
m AS (
  SELECT sex, {", ".join(f"avg({c}) AS m_{c}" for c in _ITEMS)}
  FROM n WHERE sex IS NOT NULL GROUP BY sex),
f AS (
  SELECT n.* REPLACE ({", ".join(f"coalesce(n.{c}, m.m_{c}, 0) AS {c}" for c in _ITEMS)}),
         ({" + ".join(f"CAST(n.{c} IS NULL AS INTEGER)" for c in _ITEMS)}) AS missing_count
  FROM n LEFT JOIN m ON n.sex = m.sex),
r AS (
  SELECT *, CASE WHEN missing_count >= 3 THEN 'sparse'
                 WHEN greatest({", ".join(_ITEMS)}) > 3 THEN 'item_range'
                 WHEN {_SUM} > 27 THEN 'total_range' END AS reason
  FROM f),
p AS (
  SELECT *, {_SUM} AS phq9_total,
         CASE WHEN {_SUM} < 5 THEN 'normal' WHEN {_SUM} < 10 THEN 'mild'
              WHEN {_SUM} < 15 THEN 'moderate' ELSE 'severe' END AS depression_severity,
         phq1 + phq2 + phq9 AS core_symptoms_score,
         {" + ".join(f"CAST({c} > 0 AS INTEGER)" for c in _ITEMS)} AS symptom_count
  FROM r WHERE reason IS NULL)
"""

SEVERITY_DISTRIBUTION_SQL = PREPARED_SURVEY_CTE + """
SELECT depression_severity,
       CASE depression_severity WHEN 'normal' THEN 1 WHEN 'mild' THEN 2
            WHEN 'moderate' THEN 3 ELSE 4 END AS band_order,
       count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM p GROUP BY depression_severity ORDER BY band_order
"""

SCORE_HISTOGRAM_SQL = PREPARED_SURVEY_CTE + """
, c AS (SELECT CAST(round(phq9_total, 9) AS INTEGER) AS score, count(*) AS rows
        FROM p WHERE round(phq9_total, 9) = floor(round(phq9_total, 9)) GROUP BY 1)
SELECT CAST(s.score AS INTEGER) AS score, coalesce(c.rows, 0) AS rows,
       CASE WHEN s.score <= 4 THEN 'minimal' WHEN s.score <= 9 THEN 'mild'
            WHEN s.score <= 14 THEN 'moderate' WHEN s.score <= 19 THEN 'moderately_severe'
            ELSE 'severe' END AS band
FROM range(0, 28) s(score) LEFT JOIN c ON c.score = s.score ORDER BY 1
"""

# The correlation oracle is written pair by pair: one aggregate per ordered pair.
ITEM_CORRELATION_SQL = PREPARED_SURVEY_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS item_a, '{b}' AS item_b, "
    f"CASE WHEN stddev_samp({a}) > 0 AND stddev_samp({b}) > 0 THEN corr({a}, {b}) END AS correlation FROM p"
    for a in _ITEMS for b in _ITEMS)

ITEM_COOCCURRENCE_SQL = PREPARED_SURVEY_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS item_a, '{b}' AS item_b, "
    f"avg(CAST({a} > 0 AND {b} > 0 AS DOUBLE)) AS share FROM p"
    for a in _ITEMS for b in _ITEMS)

DAILY_TREND_SQL = PREPARED_SURVEY_CTE + """
, g AS (SELECT phq_day, count(*) AS rows, avg(phq9_total) AS mean_total
        FROM p WHERE phq_day IS NOT NULL GROUP BY phq_day)
SELECT phq_day, rows, mean_total,
       avg(mean_total) OVER (ORDER BY phq_day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS moving_avg
FROM g ORDER BY phq_day
"""

USER_TREND_SQL = PREPARED_SURVEY_CTE + """
SELECT response_id, user_id, phq_day, phq9_total,
       avg(phq9_total) OVER (PARTITION BY user_id ORDER BY phq_day, event_time, response_id
                             ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS moving_avg
FROM p WHERE phq_day IS NOT NULL
"""

GROUP_MEAN_BY_SEX_SQL = PREPARED_SURVEY_CTE + """
SELECT sex, count(*) AS rows, avg(phq9_total) AS mean_total FROM p
WHERE sex IS NOT NULL GROUP BY sex
"""

HAPPINESS_TOTAL_PAIRS_SQL = PREPARED_SURVEY_CTE + """
SELECT happiness_score, phq9_total, count(*) AS rows FROM p
WHERE happiness_score IS NOT NULL GROUP BY ALL
"""

SURVEY_MISSING_FLAGS_SQL = PREPARED_SURVEY_CTE + """
SELECT response_id, missing_count > 0 AS missing_flag, missing_count FROM f
"""

SURVEY_MISSING_RATE_SQL = PREPARED_SURVEY_CTE + """
SELECT count(*) AS rows, count(*) FILTER (WHERE missing_count > 0) AS rows_with_missing,
       100.0 * count(*) FILTER (WHERE missing_count > 0) / count(*) AS missing_rate_pct FROM f
"""

IMPUTE_ITEMS_BY_SEX_SQL = PREPARED_SURVEY_CTE + """
SELECT response_id, phq1, phq2, phq3, phq4, phq5, phq6, phq7, phq8, phq9,
       missing_count AS imputed_count FROM f
"""

QUARANTINE_SQL = PREPARED_SURVEY_CTE + f"""
SELECT response_id, user_id, reason, greatest({", ".join(_ITEMS)}) AS max_item
FROM r WHERE reason IS NOT NULL
"""

PREPARED_SURVEY_SQL = PREPARED_SURVEY_CTE + f"""
, s AS (SELECT {", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in _ITEMS + ["phq9_total", "core_symptoms_score"])} FROM p)
SELECT response_id, user_id, missing_count, {", ".join(_ITEMS)}, phq9_total, depression_severity,
       core_symptoms_score, symptom_count,
       {", ".join(f"CASE WHEN s_{c} = 0 THEN 0 ELSE ({c} - m_{c}) / s_{c} END AS {c}_scaled" for c in _ITEMS + ["phq9_total", "core_symptoms_score"])}
FROM p, s
"""

SURVEY_CLUSTER_PROFILE_SQL = PREPARED_SURVEY_CTE + """
SELECT CAST(CASE WHEN phq9_total < 10 THEN 0 WHEN phq9_total < 20 THEN 1 ELSE 2 END AS INTEGER) AS cluster,
       count(*) AS size, avg(phq9_total) AS phq9_mean, avg(core_symptoms_score) AS core_symptoms_mean,
       avg(symptom_count) AS symptom_count_mean
FROM p GROUP BY 1 ORDER BY 1
"""

PERIOD_MEAN_TOTAL_SQL = PREPARED_SURVEY_CTE + """
SELECT period_name, count(*) AS rows, avg(phq9_total) AS mean_total FROM p
WHERE period_name IS NOT NULL GROUP BY period_name
"""

USER_SEVERITY_TRANSITIONS_SQL = PREPARED_SURVEY_CTE + """
, o AS (SELECT user_id, depression_severity AS to_severity,
               lag(depression_severity) OVER (PARTITION BY user_id ORDER BY phq_day, event_time, response_id)
                 AS from_severity
        FROM p WHERE phq_day IS NOT NULL)
SELECT user_id, from_severity, to_severity, count(*) AS transitions FROM o
WHERE from_severity IS NOT NULL GROUP BY ALL
"""

SEVERITY_BY_STUDY_WEEK_SQL = PREPARED_SURVEY_CTE + """
SELECT CAST(floor(phq_day / 7) AS INTEGER) AS study_week, depression_severity, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY CAST(floor(phq_day / 7) AS INTEGER)) AS share
FROM p WHERE phq_day IS NOT NULL GROUP BY 1, 2
"""
