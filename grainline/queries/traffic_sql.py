"""DuckDB SQL equivalents of the exact (non-approximate) endpoint log reports."""

from grainline.queries.feature_store_sql import RECORDS_AND_LABELS_CTES

WITH_CALLS = """
WITH calls AS (
    SELECT DISTINCT *, called_at AT TIME ZONE 'UTC' AS utc_time, if(isfinite(latency_ms), latency_ms, NULL) AS latency,
           CASE WHEN pred IN ('1', 'tumor', 'yes', 'True') THEN 'tumor'
                WHEN pred IN ('0', 'no_tumor', 'no', 'False') THEN 'no_tumor' ELSE pred END AS prediction
    FROM endpoint_log
),
labelled AS (FROM calls WHERE truth IS NOT NULL),
classes AS (
    SELECT *, (row_number() OVER (PARTITION BY deployment ORDER BY name) - 1)::INT AS number
    FROM (SELECT deployment, truth AS name FROM labelled UNION SELECT deployment, pred FROM labelled)
)"""

_LATENCY_AGGREGATES = (
    "avg(latency) AS avg_latency_ms, quantile_cont(latency, 0.95) AS p95_latency_ms"
)

RESPONSE_LABELS = (
    f"{WITH_CALLS} SELECT call_id, prediction, prediction = truth AS correct FROM calls"
)

RUN_SUMMARIES = f"""{WITH_CALLS}
SELECT run_id, count(*) AS num_samples, count(truth) AS num_labelled,
       coalesce(avg((pred = truth)::INT), 0) AS accuracy, {_LATENCY_AGGREGATES}
FROM calls GROUP BY run_id
"""

DAILY_SUMMARIES = f"""{WITH_CALLS}
SELECT deployment, coalesce(day, 'all') AS period, count(*) AS num_calls,
       count(*) FILTER (pred = 'unknown') AS num_failed,
       coalesce(avg((prediction = truth)::INT), 0) AS accuracy, {_LATENCY_AGGREGATES}
FROM (SELECT *, strftime(utc_time, '%Y-%m-%d') AS day FROM calls)
GROUP BY deployment, ROLLUP (day)
"""

CONFUSION_MATRICES = f"""{WITH_CALLS}
SELECT t.deployment, t.name AS truth, p.name AS pred, t.number AS truth_no, p.number AS pred_no,
       count(call_id) AS num_calls
FROM classes t JOIN classes p USING (deployment)
LEFT JOIN labelled c ON c.deployment = t.deployment AND c.truth = t.name AND c.pred = p.name
GROUP BY ALL
"""

CLASS_REPORTS = f"""{WITH_CALLS},
rates AS (
    SELECT deployment, name, coalesce(avg((truth = name)::INT) FILTER (pred = name), 0) AS p,
           coalesce(avg((pred = name)::INT) FILTER (truth = name), 0) AS r,
           count(*) FILTER (truth = name) AS n, avg((pred = truth)::INT) AS accuracy
    FROM classes JOIN labelled USING (deployment) GROUP BY ALL
),
lines AS (SELECT *, if(p + r = 0, 0, 2 * p * r / (p + r)) AS f FROM rates)
SELECT deployment, 'class' AS row_type, name AS class_name, p AS precision_score, r AS recall_score,
       f AS f1_score, n AS support, accuracy
FROM lines
UNION ALL
SELECT deployment, 'macro avg', '', avg(p), avg(r), avg(f), sum(n)::BIGINT, max(accuracy)
FROM lines GROUP BY deployment
UNION ALL
SELECT deployment, 'weighted avg', '', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n),
       sum(n)::BIGINT, max(accuracy)
FROM lines GROUP BY deployment
"""

ACCURACY_BY_CURRENT_LABELS = rf"""{WITH_CALLS}, {RECORDS_AND_LABELS_CTES}
SELECT deployment, count(*) AS num_calls, count(label) AS num_labelled,
       count(*) FILTER (label = 1 AND prediction = 'tumor' OR label = 0 AND prediction = 'no_tumor') AS num_correct,
       num_correct / greatest(num_labelled, 1) AS accuracy
FROM calls LEFT JOIN current_labels ON image_id = regexp_replace(image_name, '(?s)^(.+)\.[^.]+$', '\1')
GROUP BY deployment
"""
