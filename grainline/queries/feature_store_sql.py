"""DuckDB SQL equivalents of the feature store queries."""

from grainline.features import STORE_FEATURES

STORE_VECTOR = f"[{', '.join(STORE_FEATURES)}]"

RECORDS_AND_LABELS_CTES = f"""
records AS (
    SELECT image_id, event_ts, (event_ts AT TIME ZONE 'UTC')::DATE AS window_day, record_id,
           {STORE_VECTOR} AS features
    FROM feature_source WHERE image_id IS NOT NULL AND event_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY image_id, event_ts ORDER BY record_id DESC) = 1
),
latest AS (FROM records QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY event_ts DESC) = 1),
current_labels AS (
    FROM image_labels WHERE label IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY image_id ORDER BY labeled_at DESC, label_id DESC) = 1
)"""

_WITH_STORE = f"""
WITH {RECORDS_AND_LABELS_CTES},
settled AS (
    FROM records
    WHERE event_ts >= TIMESTAMPTZ '2000-01-01 00:00:00+00' AND event_ts < TIMESTAMPTZ '2025-03-28 11:00:00+00'
),
statuses AS (
    SELECT feature_set, set_version, window_day, arg_max(data_status, entry_id) AS status
    FROM backfill_ledger GROUP BY ALL
),
versions AS (SELECT DISTINCT feature_set, set_version FROM feature_specs),
record_values AS (
    SELECT window_day, unnest({STORE_FEATURES}) AS feature_name, unnest(features)::DOUBLE AS value FROM records
),
source_columns AS (
    SELECT column_name AS field_name,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
                ELSE lower(column_type) END AS actual_type
    FROM (DESCRIBE feature_source)
)"""

CURRENT_RECORDS = f"{_WITH_STORE} FROM records"

BACKFILL_WINDOWS = f"""{_WITH_STORE},
days AS (SELECT window_day, count(*) AS num_records, count(DISTINCT image_id) AS num_images FROM settled GROUP BY ALL)
SELECT feature_set, set_version, window_day, coalesce(status, 'None') AS data_status,
       data_status IN ('None', 'Incomplete') AS due, num_records, num_images
FROM (FROM versions, days) LEFT JOIN statuses USING (feature_set, set_version, window_day)
"""

BACKFILLED_RECORDS = f"""{_WITH_STORE}
FROM settled
WHERE window_day NOT IN (
    SELECT window_day FROM statuses
    WHERE feature_set = 'texture' AND set_version = '1' AND status NOT IN ('None', 'Incomplete')
)
"""

MATERIALIZED_DAYS = f"""{_WITH_STORE},
valid AS (
    SELECT feature_set, set_version, list(field_name) FILTER (field_name <> 'image_id') AS names
    FROM feature_specs LEFT JOIN source_columns USING (field_name)
    GROUP BY ALL HAVING bool_and(field_type IS NOT DISTINCT FROM actual_type)
)
SELECT feature_set, set_version, window_day, count(*) // {len(STORE_FEATURES)} AS num_records,
       coalesce(len(names), 0)::INT AS num_features,
       count(*) FILTER (list_contains(names, feature_name) AND (value IS NULL OR isnan(value))) AS num_gaps
FROM valid, record_values GROUP BY ALL
"""

_NON_FEATURE_COLUMNS = ["record_id", "image_id", "event_ts", "arrived_at"]

SCHEMA_FINDINGS = f"""{_WITH_STORE},
cells AS (
    SELECT unnest({_NON_FEATURE_COLUMNS + STORE_FEATURES}) AS field_name,
           unnest([{", ".join(f"if({name} IS NULL, NULL, 0)" for name in _NON_FEATURE_COLUMNS)}] || {STORE_VECTOR}) AS value
    FROM feature_source
),
gaps AS (
    SELECT s.field_name, actual_type, count(c.field_name) - count(value) AS num_null,
           count(*) FILTER (isnan(value)) AS num_nan
    FROM source_columns s LEFT JOIN cells c ON c.field_name = s.field_name GROUP BY ALL
)
SELECT feature_set, set_version, field_name, field_type AS declared_type, actual_type,
       CASE WHEN actual_type IS NULL THEN 'missing' WHEN field_type IS NULL THEN 'extra'
            WHEN actual_type = field_type THEN 'ok' ELSE 'wrong_type' END AS finding,
       num_null, num_nan
FROM feature_specs
FULL JOIN (FROM versions, gaps) USING (feature_set, set_version, field_name)
"""

KEY_VIOLATIONS = """
SELECT record_id, image_id, event_ts, violation, num_copies, if(violation = 'superseded', newest, NULL) AS superseded_by
FROM (
    SELECT *, max(record_id) OVER (PARTITION BY image_id, event_ts) AS newest,
           CASE WHEN image_id IS NULL THEN 'null_key' WHEN event_ts IS NULL THEN 'null_time'
                WHEN newest > record_id THEN 'superseded' WHEN num_copies > 1 THEN 'repeated' END AS violation
    FROM (SELECT record_id, image_id, event_ts, count(*) AS num_copies FROM feature_source GROUP BY ALL)
) WHERE violation IS NOT NULL
"""

LATEST_FEATURES = f"""{_WITH_STORE}
SELECT image_id, record_id, event_ts, features
FROM (SELECT DISTINCT image_id FROM image_labels) LEFT JOIN latest USING (image_id)
"""

FEATURES_AT_READING_TIME = f"""{_WITH_STORE}
SELECT label_id, l.image_id, label, labeled_at, record_id, event_ts, features
FROM image_labels l ASOF LEFT JOIN records r ON l.image_id = r.image_id AND l.labeled_at >= r.event_ts
"""

LABELLED_RECORDS = f"""{_WITH_STORE}
SELECT image_id, event_ts, record_id, label, features FROM records JOIN current_labels USING (image_id)
"""

MONTHLY_STATISTICS = f"""{_WITH_STORE},
months AS (
    SELECT feature_name, date_trunc('month', window_day)::DATE AS month_start, count(kept) AS num_values,
           count(*) - count(kept) AS num_gaps, avg(kept) AS feature_mean, stddev_pop(kept) AS feature_std
    FROM (SELECT *, if(isfinite(value), value, NULL) AS kept FROM record_values) GROUP BY ALL
)
SELECT m.*, m.feature_mean - earlier.feature_mean AS mean_change
FROM months m LEFT JOIN months earlier
  ON earlier.feature_name = m.feature_name AND earlier.month_start + INTERVAL 1 MONTH = m.month_start
"""

DECLARED_SET_RECORDS = """
WITH records(feature_set, source_id, entity_key, event_ts, features) AS (
    SELECT 'calls', call_id, [deployment, image_name], called_at, [latency_ms, probability] FROM endpoint_log
    UNION ALL
    SELECT 'readings', label_id, [image_id], labeled_at, [label::DOUBLE] FROM image_labels
)
SELECT feature_set, source_id, entity_key, event_ts, timezone('UTC', event_ts)::DATE AS window_day, features
FROM records
WHERE list_count(entity_key) = len(entity_key)
  AND event_ts >= TIMESTAMPTZ '2000-01-01 00:00:00+00' AND event_ts < TIMESTAMPTZ '2025-03-28 11:00:00+00'
QUALIFY row_number() OVER (PARTITION BY feature_set, entity_key, event_ts ORDER BY source_id DESC) = 1
"""
