"""DuckDB SQL for the expected contents of the streaming output tables once all input is processed."""

from grainline.queries.feature_store_sql import RECORDS_AND_LABELS_CTES
from grainline.queries.traffic_sql import WITH_CALLS

LATEST_FEATURES_AND_LABELS = f"""
WITH {RECORDS_AND_LABELS_CTES}
SELECT image_id, label_id, label, record_id, event_ts, features FROM latest FULL JOIN current_labels USING (image_id)
"""

HOURLY_TRAFFIC = f"""{WITH_CALLS}
SELECT deployment, date_trunc('hour', utc_time) AT TIME ZONE 'UTC' AS hour_start, count(*) AS num_calls,
       count(*) FILTER (pred = 'unknown') AS num_failed, count(truth) AS num_labelled,
       count(*) FILTER (pred = truth) AS num_correct, avg(latency) AS avg_latency_ms, max(latency) AS max_latency_ms
FROM calls GROUP BY ALL
"""
