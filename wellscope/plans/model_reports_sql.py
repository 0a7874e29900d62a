"""Reference SQL (DuckDB dialect) for the model-output reports.

AUC is written as the brute-force pair comparison (every positive against
every negative), an independent statement of the rank-based Spark version.
"""

_SCORES = """
s AS (SELECT * FROM post_scores QUALIFY row_number() OVER (PARTITION BY score_id) = 1),
hp AS (SELECT model, count(prob) > 0 AS has_prob FROM s GROUP BY model),
sc AS (SELECT s.*, CASE WHEN hp.has_prob THEN prob ELSE CAST(prediction AS DOUBLE) END AS score
       FROM s JOIN hp USING (model))"""


def _metrics(where: str, by: str) -> str:
    return f"""
WITH {_SCORES},
x AS (SELECT * FROM sc WHERE {where}),
c AS (SELECT {by}, count(*) AS rows,
             count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
             count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
             count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
             count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn
      FROM x GROUP BY {by}),
a AS (SELECT {", ".join(f"p.{k}" for k in by.split(", "))},
             avg(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS auc
      FROM x p JOIN x n ON {" AND ".join(f"p.{k} = n.{k}" for k in by.split(", "))}
      WHERE p.label = 1 AND n.label = 0 AND p.score IS NOT NULL AND n.score IS NOT NULL
      GROUP BY {", ".join(f"p.{k}" for k in by.split(", "))})
SELECT c.*, coalesce((tp + tn) / nullif(rows, 0), 0) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1, a.auc
FROM c LEFT JOIN a USING ({by})
"""


HOLDOUT_CLASSIFICATION_SQL = _metrics("fold IS NULL", "model")
CV_CLASSIFICATION_FOLDS_SQL = _metrics("fold IS NOT NULL", "model, fold")

CONFUSION_MATRIX_SQL = f"""
WITH {_SCORES},
g AS (SELECT m.model, l.label, p.prediction FROM (SELECT DISTINCT model FROM s WHERE fold IS NULL) m,
      (VALUES (0), (1)) l(label), (VALUES (0), (1)) p(prediction))
SELECT g.model, CAST(g.label AS INTEGER) AS label, CAST(g.prediction AS INTEGER) AS prediction,
       count(s.score_id) AS rows
FROM g LEFT JOIN s ON s.model = g.model AND s.label = g.label AND s.prediction = g.prediction
     AND s.fold IS NULL
GROUP BY ALL
"""

CV_CLASSIFICATION_SUMMARY_SQL = f"""
WITH f AS ({CV_CLASSIFICATION_FOLDS_SQL})
SELECT model, avg(f1) AS f1_mean, stddev_pop(f1) AS f1_std,
       printf('%.4f ± %.4f', round(avg(f1), 4), round(stddev_pop(f1), 4)) AS f1_mean_std,
       avg(auc) AS auc_mean, stddev_pop(auc) AS auc_std,
       printf('%.4f ± %.4f', round(avg(auc), 4), round(stddev_pop(auc), 4)) AS auc_mean_std
FROM f GROUP BY model
"""

BEST_CLASSIFIER_SQL = f"""
WITH cv AS ({CV_CLASSIFICATION_SUMMARY_SQL}), ho AS ({HOLDOUT_CLASSIFICATION_SQL}),
c AS (SELECT model, f1_mean AS f1, 'cv' AS source, 0 AS p FROM cv
      UNION ALL SELECT model, f1, 'holdout', 1 FROM ho)
SELECT model, f1, source FROM c WHERE model <> 'random_baseline'
ORDER BY p, f1 DESC, model LIMIT 1
"""


def _regression(where: str, by: str) -> str:
    return f"""
SELECT {by}, count(*) AS rows, avg(abs(actual - predicted)) AS mae,
       sqrt(avg((actual - predicted) ^ 2)) AS rmse,
       CASE WHEN var_pop(actual) > 0
            THEN 1 - sum((actual - predicted) ^ 2) / (var_pop(actual) * count(*)) END AS r2
FROM survey_predictions WHERE {where} GROUP BY {by}
"""


HOLDOUT_REGRESSION_SQL = _regression("fold IS NULL", "model")
CV_REGRESSION_FOLDS_SQL = _regression("fold IS NOT NULL", "model, fold")

CV_REGRESSION_SUMMARY_SQL = f"""
WITH f AS ({CV_REGRESSION_FOLDS_SQL})
SELECT model, {", ".join(f"avg({m}) AS {m}_mean, stddev_pop({m}) AS {m}_std" for m in ["mae", "rmse", "r2"])},
       {", ".join(f"printf('%.4f ± %.4f', round(avg({m}), 4), round(stddev_pop({m}), 4)) AS {m}_mean_std" for m in ["mae", "rmse", "r2"])}
FROM f GROUP BY model
"""

REGRESSION_RESIDUALS_SQL = """
SELECT pred_id, response_id, model, actual, predicted, actual - predicted AS residual,
       abs(actual - predicted) AS abs_residual
FROM survey_predictions WHERE fold IS NULL
"""

RESIDUAL_STATS_SQL = f"""
WITH r AS ({REGRESSION_RESIDUALS_SQL})
SELECT model, avg(residual) AS mean_residual, stddev_samp(residual) AS std_residual,
       min(residual) AS min_residual, max(residual) AS max_residual,
       avg(abs_residual) AS mean_abs_residual
FROM r GROUP BY model
"""

RESIDUAL_HISTOGRAM_SQL = f"""
WITH r AS ({REGRESSION_RESIDUALS_SQL}),
g AS (SELECT model, min(residual) AS lo, max(residual) AS hi, (max(residual) - min(residual)) / 20 AS w
      FROM r GROUP BY model),
b AS (SELECT g.model, CAST(s.bin AS INTEGER) AS bin, lo + s.bin * w AS bin_low,
             lo + (s.bin + 1) * w AS bin_high, lo, w FROM g, range(0, 20) s(bin))
SELECT b.model, b.bin, b.bin_low, b.bin_high,
       count(r.residual) AS rows
FROM b LEFT JOIN r ON r.model = b.model AND (
     (b.w = 0 AND b.bin = 0)
  OR (b.w > 0 AND r.residual >= b.bin_low AND (r.residual < b.bin_high OR (b.bin = 19 AND r.residual >= b.bin_low))))
GROUP BY ALL
"""

BEST_REGRESSOR_SQL = f"""
WITH m AS ({HOLDOUT_REGRESSION_SQL}),
b AS (SELECT model, rmse FROM m ORDER BY rmse, model LIMIT 1),
g AS (SELECT model, r2 FROM m WHERE model <> 'mean_baseline' AND r2 IS NOT NULL ORDER BY r2 DESC, model LIMIT 1)
SELECT b.model AS best_model, b.rmse, g.model AS r2_model, g.r2,
       CASE WHEN g.r2 >= 0.7 THEN 'good' WHEN g.r2 >= 0.4 THEN 'moderate' WHEN g.r2 IS NOT NULL THEN 'weak' END AS grade
FROM b LEFT JOIN g ON true
"""

FEATURE_IMPORTANCE_RANKING_SQL = """
SELECT model, feature, importance,
       CAST(row_number() OVER (PARTITION BY model ORDER BY importance DESC, feature) AS INTEGER) AS rank,
       importance / sum(importance) OVER (PARTITION BY model) AS share
FROM feature_weights
"""

TOP_FEATURES_DISPLAY_SQL = f"""
SELECT model, rank, feature, regexp_replace(feature, '^tfidf_', '') AS display_name, importance
FROM ({FEATURE_IMPORTANCE_RANKING_SQL}) WHERE rank <= 20
"""

IMPORTANCE_BY_CATEGORY_SQL = """
WITH cats AS (
  SELECT lower(term) AS word, min(CASE lexicon WHEN 'cat_death' THEN 1 WHEN 'cat_negation' THEN 2
                                  WHEN 'cat_first_person' THEN 3 ELSE 4 END) AS pr
  FROM lexicon_terms WHERE lexicon IN ('cat_death', 'cat_negation', 'cat_first_person', 'cat_emotion')
  GROUP BY 1),
stat AS (SELECT term FROM lexicon_terms WHERE lexicon = 'cat_statistical'),
w AS (SELECT f.model, f.feature, f.importance, u.word, u.pos
      FROM feature_weights f,
           LATERAL (SELECT unnest(regexp_split_to_array(regexp_replace(f.feature, '^tfidf_', ''), '[_ ]')) AS word,
                           generate_subscripts(regexp_split_to_array(regexp_replace(f.feature, '^tfidf_', ''), '[_ ]'), 1) AS pos) u),
hit AS (SELECT model, feature, arg_min(pr, pos) AS pr
        FROM w JOIN cats ON cats.word = lower(w.word) GROUP BY model, feature),
lab AS (SELECT f.model, f.importance,
               CASE WHEN f.feature IN (SELECT term FROM stat) THEN 'statistical'
                    WHEN h.pr = 1 THEN 'death' WHEN h.pr = 2 THEN 'negation'
                    WHEN h.pr = 3 THEN 'first_person' WHEN h.pr = 4 THEN 'emotion' ELSE 'other' END AS category
        FROM feature_weights f LEFT JOIN hit h USING (model, feature))
SELECT model, category, round(sum(importance), 6) AS importance FROM lab
GROUP BY model, category HAVING sum(importance) > 0
"""


CLASSIFIER_DRIFT_SQL = f"""
WITH {_SCORES}
SELECT model, CAST(date_trunc('week', posted_at) AS DATE) AS week_start, count(*) AS scores,
       avg(CAST(label = 1 AS INTEGER)) AS label_share, avg(CAST(prediction = 1 AS INTEGER)) AS predicted_share,
       avg(prob) FILTER (WHERE NOT isnan(prob)) AS mean_prob,
       coalesce(2 * count(*) FILTER (WHERE label = 1 AND prediction = 1)
                / nullif(count(*) FILTER (WHERE label = 1) + count(*) FILTER (WHERE prediction = 1), 0), 0) AS f1
FROM s JOIN post_times USING (post_id) WHERE posted_at IS NOT NULL GROUP BY 1, 2
"""

# Each threshold is compared with every score of its model.
THRESHOLD_CURVE_SQL = f"""
WITH {_SCORES},
h AS (SELECT model, label, prob FROM s WHERE fold IS NULL AND prob IS NOT NULL AND NOT isnan(prob)),
t AS (SELECT DISTINCT model, prob AS threshold FROM h)
SELECT model, threshold, count(*) FILTER (WHERE prob >= threshold) AS flagged,
       count(*) FILTER (WHERE prob >= threshold AND label = 1) / count(*) FILTER (WHERE prob >= threshold) AS precision,
       count(*) FILTER (WHERE prob >= threshold AND label = 1) / nullif(count(*) FILTER (WHERE label = 1), 0) AS recall,
       count(*) FILTER (WHERE prob >= threshold AND label = 0) / nullif(count(*) FILTER (WHERE label = 0), 0) AS false_positive_rate
FROM t JOIN h USING (model) GROUP BY model, threshold
"""

LABEL_ERRORS_SQL = """
WITH s AS (SELECT DISTINCT ON (score_id) * FROM post_scores),
r AS (SELECT model, post_id, CAST(label AS INTEGER) AS label, CASE WHEN label = 1 THEN 1 - prob ELSE prob END AS contrary
      FROM s WHERE fold IS NOT NULL AND label IN (0, 1) AND NOT isnan(prob)),
b AS (SELECT model, label, avg(1 - contrary) AS bar FROM r GROUP BY ALL),
d AS (SELECT r.*, coalesce(round(contrary, 6) > round(1 - contrary, 6) AND round(contrary, 6) >= round(bar, 6), false) AS doubted
      FROM r LEFT JOIN b ON r.model = b.model AND r.label = 1 - b.label),
f AS (SELECT post_id, label, count(*) AS scores, count_if(doubted) AS doubts, avg(contrary) AS contrary_prob
      FROM d GROUP BY ALL HAVING count_if(doubted) > 0)
SELECT f.*, text FROM f LEFT JOIN (SELECT DISTINCT ON (post_id) post_id, text FROM posts) USING (post_id)
"""
