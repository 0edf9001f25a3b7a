"""DuckDB SQL versions of the model queries that need no image decoding. Trees are traversed with a recursive CTE."""

from grainline.features import SERVING_FEATURES, SILVER_FEATURES, STORE_FEATURES
from grainline.queries.feature_store_sql import RECORDS_AND_LABELS_CTES
from grainline.queries.selection_sql import SILVER_VECTOR


def _prediction_ctes(names: list[str]) -> str:
    """Build CTEs that score ``inputs`` with every compatible model, exposing the predictions as ``verdicts``.

    ``names`` lists the features in the ``inputs.features`` vector, in order.
    """
    return f"""
models AS (
    SELECT *, [list_position({names}, name) FOR name IN selected_features] AS positions
    FROM model_versions WHERE len(positions) > 0 AND list_count(positions) = len(positions)
),
tree_nodes AS MATERIALIZED (
    SELECT * EXCLUDE (positions), positions[feature_no + 1] AS position
    FROM (SELECT model_version, positions, unnest(nodes, recursive := true) FROM models)
),
input_values AS MATERIALIZED (
    SELECT row_no, unnest(range(1, {len(names)} + 1)) AS position, unnest(features)::DOUBLE AS value FROM inputs
),
walk AS (
    SELECT row_no, model_version, tree_no, node_no FROM inputs, tree_nodes WHERE node_no = 0
    UNION ALL
    SELECT row_no, model_version, tree_no, if(value <= threshold, low_node, high_node)
    FROM walk JOIN tree_nodes USING (model_version, tree_no, node_no) JOIN input_values USING (row_no, position)
),
shares AS (
    SELECT row_no, model_version, list_sum(list(leaf_share ORDER BY tree_no)) / count(*) AS share
    FROM walk JOIN tree_nodes USING (model_version, tree_no, node_no) WHERE leaf_share IS NOT NULL GROUP BY ALL
),
verdicts AS (
    SELECT inputs.* EXCLUDE (features), model_version,
           if(len([v FOR v IN list_select(features, positions) IF isfinite(v)]) = len(positions), share, NULL) AS s,
           (s > 0.5)::INT AS prediction, if(s > 0.5, s, 1 - s) AS probability
    FROM inputs JOIN shares USING (row_no) JOIN models USING (model_version)
),
newest AS (FROM verdicts WHERE model_version = (SELECT max(model_version) FROM models))"""


_WITH_SILVER_PREDICTIONS = f"""
WITH RECURSIVE inputs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, image_id, label, {SILVER_VECTOR} AS features FROM silver_features
), {_prediction_ctes(SILVER_FEATURES)}"""

SILVER_PREDICTIONS = f"""{_WITH_SILVER_PREDICTIONS}
SELECT image_id, label, model_version, prediction, probability FROM newest
"""

STORE_PREDICTIONS = f"""
WITH RECURSIVE {RECORDS_AND_LABELS_CTES},
inputs AS MATERIALIZED (SELECT *, record_id AS row_no FROM latest), {_prediction_ctes(STORE_FEATURES)}
SELECT image_id, record_id, model_version, prediction, probability FROM newest
"""

MODEL_COMPARISONS = f"""{_WITH_SILVER_PREDICTIONS},
pairs AS (
    SELECT a.model_version AS old_version, b.model_version AS new_version, o.prediction = n.prediction AS agree,
           o.prediction = o.label AND agree IS NOT NULL AS old_right,
           n.prediction = n.label AND agree IS NOT NULL AS new_right
    FROM models a JOIN models b ON a.model_version < b.model_version
    LEFT JOIN verdicts o ON o.model_version = a.model_version
    LEFT JOIN verdicts n ON n.model_version = b.model_version AND n.row_no = o.row_no
)
SELECT old_version, new_version, count(agree) AS num_rows, count(*) FILTER (agree) AS num_agree,
       count(*) FILTER (new_right AND NOT old_right) AS num_fixed,
       count(*) FILTER (old_right AND NOT new_right) AS num_broken,
       count(*) FILTER (old_right) / greatest(count(agree), 1) AS old_accuracy,
       count(*) FILTER (new_right) / greatest(count(agree), 1) AS new_accuracy
FROM pairs GROUP BY old_version, new_version
"""

MODEL_METRICS = f"""{_WITH_SILVER_PREDICTIONS},
scored AS (FROM newest WHERE prediction IS NOT NULL),
classes AS (SELECT label AS name FROM scored UNION SELECT prediction FROM scored),
cells AS (
    SELECT t.name AS truth, p.name AS pred,
           (SELECT count(*) FROM scored WHERE label = t.name AND prediction = p.name) AS n
    FROM classes t, classes p
),
lines AS (
    SELECT truth, list(n ORDER BY pred) AS counts, sum(n) AS support, sum(n) FILTER (pred = truth) AS correct,
           2 * sum(n) FILTER (pred = truth) / (sum(n) + (SELECT sum(n) FROM cells c WHERE c.pred = cells.truth)) AS f1
    FROM cells GROUP BY truth
)
SELECT model_version, set_version AS feature_set_version, selected_features,
       len(selected_features)::INT AS num_features, (SELECT count(*) FROM scored) AS num_samples,
       (SELECT count(*) - count(prediction) FROM newest) AS num_unscored, totals.*
FROM models, (
    SELECT coalesce(list(counts ORDER BY truth), []) AS confusion_matrix,
           coalesce(sum(correct) / sum(support), 0) AS accuracy, coalesce(avg(f1), 0) AS macro_f1,
           coalesce(sum(f1 * support) / sum(support), 0) AS weighted_f1
    FROM lines
) totals
WHERE model_version = (SELECT max(model_version) FROM models)
"""

PROFILE_COMPATIBILITY = f"""
WITH profiles(profile, offered) AS (
    VALUES ('silver', {SILVER_FEATURES}), ('store', {STORE_FEATURES}), ('serving', {SERVING_FEATURES})
),
needs AS (
    SELECT model_version, coalesce(selected_features, list_sort({SERVING_FEATURES})) AS needed FROM model_versions
)
SELECT model_version, profile, len(needed)::INT AS num_needed,
       [name FOR name IN needed IF NOT list_contains(offered, name)] AS missing_features,
       len([name FOR name IN offered IF NOT list_contains(needed, name)])::INT AS num_unused,
       len(missing_features) = 0 AS usable
FROM needs, profiles
"""

PARSED_REQUESTS = """
WITH bodies AS (SELECT DISTINCT request_id, if(json_valid(raw_body), raw_body, 'null') AS body FROM score_requests),
keyed AS (
    SELECT *, [k FOR k IN ['image_base64', 'image_bytes'] IF list_contains(json_keys(body), k)][1] AS used_key
    FROM bodies
),
judged AS (
    SELECT *, regexp_replace(json_extract_string(body, used_key), '[^A-Za-z0-9+/=]', '', 'g') AS encoded,
           CASE WHEN json_type(body) <> 'OBJECT' THEN 'bad_json'
                WHEN used_key IS NULL THEN 'missing_key'
                WHEN json_type(body, used_key) = 'VARCHAR' AND length(encoded) % 4 = 0
                     AND regexp_full_match(encoded, '[^=]*={0,2}') THEN 'ok'
                ELSE 'bad_base64' END AS status,
           from_base64(if(status = 'ok', encoded, NULL)) AS content
    FROM keyed
)
SELECT request_id, status, used_key, octet_length(content) AS num_bytes, md5(content) AS content_md5 FROM judged
"""
