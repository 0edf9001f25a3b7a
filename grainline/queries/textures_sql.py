"""DuckDB SQL versions of the texture queries, computed from full co-occurrence matrices."""

from grainline.features import (
    ANGLES,
    GLCM_PROPERTIES,
    SERVING_FEATURES,
    SILVER_PROFILE,
    STORE_FEATURES,
    STORE_IMAGES,
)
from grainline.queries import pixels_sql
from grainline.queries.pixels_sql import WITH_FILTER_IMAGES


def texture_ctes(levels_table: str) -> str:
    """Build the ``matrices``, ``properties`` and ``texture_values`` CTEs from a table of pixel gray levels."""
    return f"""
steps(angle, dy, dx) AS (VALUES (0, 0, 1), (45, 1, 1), (90, 1, 0), (135, 1, -1)),
stepped AS MATERIALIZED (SELECT *, y + dy AS at_y, x + dx AS at_x FROM {levels_table}, steps),
pairs AS (
    SELECT p.raster_id, p.filter_name, angle, unnest([p.level, q.level]) AS i, unnest([q.level, p.level]) AS j
    FROM stepped p JOIN {levels_table} q
      ON q.raster_id = p.raster_id AND q.filter_name = p.filter_name AND q.y = p.at_y AND q.x = p.at_x
),
matrices AS (
    SELECT *, n / sum(n) OVER matrix AS p, sum(n * i) OVER matrix / sum(n) OVER matrix AS m
    FROM (SELECT *, count(*) AS n FROM pairs GROUP BY ALL)
    WINDOW matrix AS (PARTITION BY raster_id, filter_name, angle)
),
properties AS (
    SELECT raster_id, filter_name, angle,
           coalesce(sum(p * (i - j) * (i - j)), 0) AS contrast,
           coalesce(sum(p * abs(i - j)), 0) AS dissimilarity,
           coalesce(sum(p / (1 + (i - j) * (i - j))), 0) AS homogeneity,
           coalesce(sum(p * p), 0) AS asm,
           coalesce(sqrt(sum(p * p)), 0) AS energy,
           if(min(i) < max(i), sum(p * (i - m) * (j - m)) / sum(p * (i - m) * (i - m)), 1) AS correlation
    FROM (SELECT DISTINCT raster_id, filter_name, angle FROM stepped)
    LEFT JOIN matrices USING (raster_id, filter_name, angle)
    GROUP BY ALL
),
texture_values AS (FROM properties UNPIVOT (feature_value FOR property IN ({", ".join(GLCM_PROPERTIES)})))"""


COOCCURRENCE_CELLS = f"""{WITH_FILTER_IMAGES}, {texture_ctes("gray_levels")}
SELECT raster_id, angle, i AS level_i, j AS level_j, n AS pair_count, p AS share FROM matrices
"""

COOCCURRENCE_PROPERTIES = f"""{WITH_FILTER_IMAGES}, {texture_ctes("gray_levels")}
SELECT * EXCLUDE (filter_name) FROM properties
"""

LONG_TEXTURES = f"""{WITH_FILTER_IMAGES}, {texture_ctes("bank_levels")}
SELECT raster_id, filter_name, property, angle, feature_value FROM texture_values
"""

FILTER_MOMENTS = f"""{WITH_FILTER_IMAGES}
SELECT raster_id, filter_name, avg(value) AS pixel_mean, stddev_pop(value) AS pixel_std
FROM ({pixels_sql.union_filters_sql("raw", "entropy", "gaussian", "sobel", "prewitt", "gabor", "hessian")})
GROUP BY ALL
"""


def _named_moments_sql(source: str, prefix_expr: str, value_expr: str) -> str:
    return f"""
    SELECT raster_id, prefix || unnest(['_mean', '_std']) AS name, unnest(moments) AS value
    FROM (SELECT raster_id, {prefix_expr} AS prefix, [avg({value_expr}), stddev_pop({value_expr})] AS moments
          FROM {source} GROUP BY ALL)"""


_UNSTRETCHED_LEVEL = "round_even(round(255 * gray, 6), 0)::INT"

SERVING_VECTORS = f"""
WITH {pixels_sql.VALID_RASTERS_CTE}, {pixels_sql.gray_pixels_cte(pixels_sql.OPAQUE_GRAY)},
plain_levels AS (SELECT *, 'gray' AS filter_name, {_UNSTRETCHED_LEVEL} AS level FROM pixels),
entropy AS ({pixels_sql.entropy_sql("plain_levels")}),
{pixels_sql.SMOOTHING_AND_EDGE_CTES},
gabor AS ({pixels_sql.gabor_sql(0.2, 9)}),
images AS ({pixels_sql.union_filters_sql("entropy", "gaussian", "sobel", "prewitt", "gabor")}),
{texture_ctes("plain_levels")},
named AS (
    {_named_moments_sql("images", "filter_name", "value")}
    UNION ALL SELECT raster_id, concat('gray_glcm_', property, '_', angle), feature_value FROM texture_values
)
SELECT raster_id, {", ".join(f"max(if(name = '{name}', value, NULL)) AS {name}" for name in SERVING_FEATURES)}
FROM named GROUP BY raster_id
"""

STORE_VECTORS = f"""{WITH_FILTER_IMAGES},
images AS MATERIALIZED ({pixels_sql.filter_levels_sql(*STORE_IMAGES)}),
{texture_ctes("images")},
named AS (
    {_named_moments_sql("images", "filter_name", "value")}
    UNION ALL {_named_moments_sql("texture_values", "filter_name || '_glcm_' || property", "feature_value")}
)
SELECT raster_id, list(value ORDER BY list_position({STORE_FEATURES}, name)) AS features
FROM named GROUP BY raster_id
"""

SERVING_SKEW = f"""{WITH_FILTER_IMAGES}, {pixels_sql.gray_pixels_cte(pixels_sql.OPAQUE_GRAY, "opaque")},
both_levels AS (FROM gray_levels UNION ALL SELECT *, 'serving', {_UNSTRETCHED_LEVEL} FROM opaque),
{texture_ctes("both_levels")}
SELECT property, angle, count(*) AS num_rasters,
       avg(t.feature_value) AS training_mean, avg(s.feature_value) AS serving_mean,
       avg(abs(t.feature_value - s.feature_value)) AS mean_abs_diff,
       max(abs(t.feature_value - s.feature_value)) AS max_abs_diff
FROM texture_values t JOIN texture_values s USING (raster_id, property, angle)
WHERE t.filter_name = 'gray' AND s.filter_name = 'serving'
GROUP BY ALL
"""

_ANGLE_LISTS = ", ".join(
    f"[{', '.join(f'{filter_name}_{prop}_{angle}' for angle in ANGLES)}]"
    for filter_name in SILVER_PROFILE.texture_images
    for prop in GLCM_PROPERTIES
)

ANGLE_AVERAGES = f"""
SELECT image_id, label, flatten([[list_avg(kept), list_stddev_pop(kept)] FOR kept IN finite_values]) AS features
FROM (SELECT *, [[v FOR v IN angles IF isfinite(v)] FOR angles IN [{_ANGLE_LISTS}]] AS finite_values
      FROM silver_features)
"""
