"""DuckDB SQL equivalents of the image file queries that do not require decoding."""

_WITH_IMAGES = r"""
WITH parts AS (SELECT *, string_split(file_path, '/') AS segments FROM image_files),
images AS (
    SELECT *, segments[3] AS file_name,
           regexp_extract(segments[3], '(?s)^(.+)\.([^.]+)$', 1) AS image_id,
           lower(regexp_extract(segments[3], '(?s)^(.+)\.([^.]+)$', 2)) AS suffix,
           (segments[2] = 'yes')::INT AS label,
           concat('tumor_images/', segments[2], '/', segments[3]) AS blob_path
    FROM parts
    WHERE len(segments) = 3 AND segments[2] IN ('yes', 'no')
      AND regexp_full_match(segments[3], '(?si).+\.(jpg|jpeg|png|bmp|tif|tiff)')
)"""

LABELLED_IMAGES = f"{_WITH_IMAGES} SELECT file_path, file_name, image_id, suffix, label, size_bytes FROM images"

INGEST_ACTIONS = f"""{_WITH_IMAGES}
SELECT file_path, blob_path,
       if(row_number() OVER (PARTITION BY blob_path ORDER BY modified_at, file_path) = 1
          AND blob_path NOT IN (SELECT blob_path FROM stored_blobs), 'uploaded', 'skipped') AS action,
       size_bytes
FROM images
"""

BLOB_STATES = f"""{_WITH_IMAGES}
SELECT blob_path,
       CASE WHEN count(b.size_bytes) = 0 THEN 'new'
            WHEN count(file_path) = 0 THEN 'store_only'
            WHEN bool_or(i.size_bytes <> b.size_bytes OR md5(file_bytes) <> content_md5) THEN 'changed'
            WHEN count(content_md5) = 0 THEN 'unverified'
            ELSE 'unchanged' END AS state,
       count(file_path) AS num_files, count(DISTINCT file_bytes) AS num_contents
FROM images i FULL JOIN stored_blobs b USING (blob_path)
GROUP BY ALL
"""

SHARED_IMAGE_IDS = f"""{_WITH_IMAGES}
SELECT image_id, count(*) AS num_files, count(DISTINCT (label, file_name)) AS num_names,
       count(DISTINCT file_bytes) AS num_contents, count(DISTINCT label) = 2 AS label_conflict,
       min(file_path) AS first_path
FROM images GROUP BY image_id HAVING count(*) > 1
"""
