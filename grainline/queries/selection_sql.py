"""DuckDB SQL versions of the feature statistics and feature mask queries."""

from grainline.features import SILVER_FEATURES, STORE_FEATURES
from grainline.queries.feature_store_sql import STORE_VECTOR

SILVER_VECTOR = f"[{', '.join(SILVER_FEATURES)}]"

_WITH_VALUES = f"""
WITH silver AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, image_id, label, {SILVER_VECTOR} AS features,
           ('0x' || md5(image_id)[:8])::BIGINT % 3 AS fold
    FROM silver_features
),
silver_values AS (
    SELECT row_no, label, fold, feature_name, if(isfinite(stored), stored, NULL) AS value
    FROM (SELECT *, unnest({SILVER_FEATURES}) AS feature_name, unnest(features) AS stored FROM silver)
),
masks AS (
    SELECT mask_id, list_filter({SILVER_FEATURES}, lambda name, k: flags[k]) AS selected_features,
           len(selected_features)::INT AS num_features
    FROM feature_masks
),
chosen AS (SELECT mask_id, unnest(selected_features) AS feature_name FROM masks)"""

FEATURE_VARIANCES = f"""{_WITH_VALUES}
SELECT source_table, feature_name, count(value) AS num_values, var_pop(value) AS variance,
       max(value) - min(value) AS value_range, count(DISTINCT value) > 1 AS keep
FROM (
    SELECT 'silver_features' AS source_table, feature_name, value FROM silver_values
    UNION ALL
    SELECT 'feature_source', feature_name, if(isfinite(stored), stored::DOUBLE, NULL)
    FROM (SELECT unnest({STORE_FEATURES}) AS feature_name, unnest({STORE_VECTOR}) AS stored FROM feature_source)
) GROUP BY ALL
"""

CLASS_STATISTICS = f"""{_WITH_VALUES}
SELECT feature_name, label, count(value) AS num_values, count(*) - count(value) AS num_gaps,
       avg(value) AS feature_mean, stddev_pop(value) AS feature_std,
       min(value) AS feature_min, max(value) AS feature_max
FROM silver_values GROUP BY ALL
"""

MASK_COVERAGE = f"""{_WITH_VALUES}
SELECT masks.*,
       (SELECT count(*) FROM silver)
       - (SELECT count(DISTINCT row_no) FROM silver_values JOIN chosen USING (feature_name)
          WHERE value IS NULL AND chosen.mask_id = masks.mask_id) AS complete_rows
FROM masks
"""

DESIGN_MATRIX = f"""{_WITH_VALUES},
model AS (
    SELECT [list_position({SILVER_FEATURES}, name) FOR name IN selected_features] AS positions
    FROM model_versions WHERE len(positions) > 0 AND list_count(positions) = len(positions)
    ORDER BY model_version DESC LIMIT 1
)
SELECT image_id, label, list_select(features, positions) AS features FROM silver, model
"""

BAYES_FITNESS = f"""{_WITH_VALUES},
folds AS (SELECT fold, count(*) AS num_rows FROM silver GROUP BY ALL),
class_models AS (
    SELECT *, n / sum(n) OVER feature AS share, bool_and(m IS NOT NULL) OVER feature AS usable
    FROM (SELECT f.fold, s.label AS candidate, feature_name, count(*) AS n, avg(value) AS m, var_pop(value) + 1e-9 AS v
          FROM folds f JOIN silver_values s ON s.fold <> f.fold GROUP BY ALL)
    WINDOW feature AS (PARTITION BY fold, feature_name)
),
scores AS (
    SELECT mask_id, fold, row_no, label, candidate,
           ln(any_value(share)) - coalesce(sum((ln(v) + pow(value - m, 2) / v) / 2) FILTER (usable), 0) AS score
    FROM silver_values JOIN class_models USING (fold, feature_name) JOIN chosen USING (feature_name)
    GROUP BY ALL
),
hits AS (
    SELECT mask_id, fold FROM scores
    QUALIFY row_number() OVER (PARTITION BY mask_id, row_no ORDER BY score DESC, candidate) = 1 AND candidate = label
)
SELECT mask_id, num_features, count(num_rows) AS num_correct,
       coalesce(sum(1 / num_rows) / (SELECT count(*) FROM folds), 0) AS fitness
FROM masks LEFT JOIN (FROM hits JOIN folds USING (fold)) USING (mask_id)
GROUP BY mask_id, num_features
"""
