"""Reference SQL (DuckDB dialect) for the questionnaire statistics."""

from wellscope.plans.follow_up_sql import CURRENT_SUBMISSIONS_CTE
from wellscope.plans.survey_reports_sql import PREPARED_SURVEY_CTE

_ITEMS = [f"phq{i}" for i in range(1, 10)]


def _alpha(items: list[str]) -> str:
    k = len(items)
    return f"{k} / {k - 1} * (1 - ({' + '.join(f'var_samp({c})' for c in items)}) / nullif(var_samp({' + '.join(items)}), 0))"


def _reliability(item: str) -> str:
    others = [c for c in _ITEMS if c != item]
    rest = " + ".join(others)
    return (f"SELECT '{item}' AS item, {_alpha(_ITEMS)} AS alpha, {_alpha(others)} AS alpha_without, "
            f"CASE WHEN var_samp({item}) > 0 AND var_samp({rest}) > 0 THEN corr({item}, {rest}) END AS rest_correlation FROM p")


RELIABILITY_SQL = PREPARED_SURVEY_CTE + " UNION ALL ".join(_reliability(c) for c in _ITEMS)

REMISSION_CURVE_SQL = CURRENT_SUBMISSIONS_CTE + """
, entries AS (SELECT user_id, min(event_time) AS entry FROM c WHERE depression_severity IN ('moderate', 'severe') GROUP BY user_id),
exits AS (SELECT user_id, any_value(entry) AS entry, max(event_time) AS last,
             min(event_time) FILTER (WHERE depression_severity = 'normal') AS normal
      FROM c JOIN entries USING (user_id) WHERE event_time >= entry GROUP BY user_id),
days AS (SELECT CAST(epoch_us(coalesce(normal, last) - entry) // 86400000000 AS INTEGER) AS day,
             count(normal) AS remitted, count(*) - count(normal) AS lost FROM exits GROUP BY 1),
risk AS (SELECT *, CAST(sum(remitted + lost) OVER (ORDER BY day DESC) AS BIGINT) AS at_risk FROM days)
SELECT day, at_risk, remitted, lost, product(1 - remitted / at_risk) OVER (ORDER BY day) AS still_depressed FROM risk
"""

# What the regression of totals on risk factors is computed from.
RISK_FACTOR_ROWS_SQL = PREPARED_SURVEY_CTE + """
SELECT user_id, phq9_total AS total, 1.0 AS intercept, age, happiness_score, phq_day,
       CAST(sex = 'male' AS DOUBLE) AS male, CAST(sex = 'transgender' AS DOUBLE) AS transgender
FROM p WHERE age <= 120 AND NOT isnan(age) AND happiness_score IS NOT NULL AND NOT isnan(happiness_score)
  AND phq_day IS NOT NULL AND sex IN ('female', 'male', 'transgender')
"""

# Current submissions in the order in which each respondent gave them.
ORDERED_SUBMISSIONS_SQL = CURRENT_SUBMISSIONS_CTE + f"SELECT user_id, {', '.join(_ITEMS)} FROM c ORDER BY user_id, event_time"
