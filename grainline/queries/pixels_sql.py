"""DuckDB SQL versions of the pixel queries, with each filter written as a self-join over its kernel offsets."""

VALID_RASTERS_CTE = """
valid AS (
    SELECT * FROM rasters
    WHERE height >= 1 AND width >= 1 AND channels IN (1, 3, 4)
      AND len(samples) = height::HUGEINT * width * channels AND list_count(samples) = len(samples)
      AND list_min(samples) >= 0 AND list_max(samples) <= 255
)"""

_LUMINANCE = "0.2125::DOUBLE * ({0}) + 0.7154::DOUBLE * ({1}) + 0.0721::DOUBLE * ({2})"
OPAQUE_GRAY = f"if(channels = 1, c[1], {_LUMINANCE.format('c[1]', 'c[2]', 'c[3]')})"
_BLENDED_CHANNELS = [f"c[{channel}] * c[4] + 1 - c[4]" for channel in (1, 2, 3)]
BLENDED_GRAY = (
    f"if(channels = 4, {_LUMINANCE.format(*_BLENDED_CHANNELS)}, {OPAQUE_GRAY})"
)


def pixel_samples_sql(source: str, columns: str) -> str:
    """Build a query with one row per pixel index ``i`` and its channel values ``c``, scaled to [0, 1]."""
    return f"""
    SELECT {columns}, channels, k // channels AS i, list(stored / 255 ORDER BY k) AS c
    FROM (SELECT {columns}, channels, unnest(samples) AS stored, unnest(range(len(samples))) AS k FROM {source})
    GROUP BY ALL"""


def gray_pixels_cte(gray_expr: str, cte_name: str = "pixels") -> str:
    return f"""
{cte_name} AS MATERIALIZED (
    SELECT raster_id, height AS h, width AS w, (i // width)::INT AS y, (i % width)::INT AS x, {gray_expr} AS gray
    FROM ({pixel_samples_sql("valid", "raster_id, height, width")})
)"""


def stretched_level_sql(value_expr: str, partition_by: str) -> str:
    """Build an expression that min-max scales ``value_expr`` to 0-255 within each ``partition_by`` group."""
    min_expr, max_expr = (
        f"{agg}({value_expr}) OVER (PARTITION BY {partition_by})"
        for agg in ("min", "max")
    )
    normalized = f"if({max_expr} - {min_expr} < 1e-9, least(greatest({min_expr}, 0), 1), ({value_expr} - {min_expr}) / ({max_expr} - {min_expr}))"
    return f"round_even(round(255 * {normalized}, 6), 0)::INT"


_BORDER_MODES = {
    "replicate": "least(greatest({at}, 0), {size} - 1)",
    "mirror": "least(({at} + 20 * {size}) % (2 * {size}), 2 * {size} - 1 - ({at} + 20 * {size}) % (2 * {size}))",
    "zero": "{at}",
}


def _neighbour_join_sql(
    source: str, radius_y: int, radius_x: int, border_mode: str
) -> str:
    """Build a self-join of each pixel ``p`` with its neighbours ``q`` at offsets ``dy``, ``dx``."""
    y, x = (
        _BORDER_MODES[border_mode].format(at=f"{axis} + d{axis}", size=size)
        for axis, size in ("yh", "xw")
    )
    return f"""(
        SELECT *, {y} AS at_y, {x} AS at_x
        FROM (SELECT *, unnest(range(-{radius_x}, {radius_x} + 1)) AS dx
              FROM (SELECT *, unnest(range(-{radius_y}, {radius_y} + 1)) AS dy FROM {source}))
    ) p JOIN {source} q ON q.raster_id = p.raster_id AND q.y = p.at_y AND q.x = p.at_x"""


_PIXEL_KEY_COLUMNS = "p.raster_id, p.h, p.w, p.y, p.x"
_GAUSSIAN_WEIGHT = "exp(-(dy * dy + dx * dx) / 2) / pow(list_sum([exp(-k * k / 2) FOR k IN range(-4, 5)]), 2)"


def entropy_sql(levels_table: str) -> str:
    return f"""
    SELECT raster_id, h, w, y, x, -sum(share * log2(share)) AS value
    FROM (
        SELECT *, n / sum(n) OVER (PARTITION BY raster_id, y, x) AS share
        FROM (SELECT {_PIXEL_KEY_COLUMNS}, q.level, count(*) AS n FROM {_neighbour_join_sql(levels_table, 3, 3, "zero")}
              WHERE dy * dy + dx * dx <= 9 GROUP BY ALL)
    ) GROUP BY ALL"""


def _gaussian_sql(border_mode: str) -> str:
    return f"SELECT {_PIXEL_KEY_COLUMNS}, sum({_GAUSSIAN_WEIGHT} * q.gray) AS value FROM {_neighbour_join_sql('pixels', 4, 4, border_mode)} GROUP BY ALL"


def _edge_magnitude_sql(weight_template: str) -> str:
    gradient_x = f"sum(dx * {weight_template.format(k='dy')} * q.gray)"
    gradient_y = f"sum(dy * {weight_template.format(k='dx')} * q.gray)"
    return f"""
    SELECT {_PIXEL_KEY_COLUMNS}, sqrt((pow({gradient_x}, 2) + pow({gradient_y}, 2)) / 2) AS value
    FROM {_neighbour_join_sql("pixels", 1, 1, "replicate")} GROUP BY ALL"""


def gabor_sql(frequency: float, radius: int) -> str:
    variance = f"pow(3 * sqrt(ln(2) / 2) / (pi() * {frequency}), 2)"
    envelope = f"exp(-(dx * dx + dy * dy) / (2 * {variance})) / (2 * pi() * {variance})"
    real, imaginary = (
        f"sum({envelope} * {trig_func}(2 * pi() * {frequency} * -dx) * q.gray)"
        for trig_func in ("cos", "sin")
    )
    return f"""
    SELECT {_PIXEL_KEY_COLUMNS}, {real} AS re, {imaginary} AS im, sqrt(re * re + im * im) AS value
    FROM {_neighbour_join_sql("pixels", radius, radius, "mirror")} GROUP BY {_PIXEL_KEY_COLUMNS}"""


def _gradient_sql(value_expr: str, axis: str) -> str:
    window = (
        f"OVER (PARTITION BY raster_id, {'x' if axis == 'y' else 'y'} ORDER BY {axis})"
    )
    next_value = f"lead({value_expr}) {window}"
    prev_value = f"lag({value_expr}) {window}"
    return f"coalesce(({next_value} - {prev_value}) / 2, {next_value} - {value_expr}, {value_expr} - {prev_value})"


SMOOTHING_AND_EDGE_CTES = f"""
gaussian AS ({_gaussian_sql("replicate")}),
sobel AS ({_edge_magnitude_sql("if({k} = 0, 1 / 2, 1 / 4)")}),
prewitt AS ({_edge_magnitude_sql("(1 / 3)")})"""


def union_filters_sql(*names: str) -> str:
    """Build a UNION ALL of the named filter CTEs, tagging each row with its ``filter_name``."""
    return " UNION ALL ".join(
        f"SELECT raster_id, h, w, y, x, '{name}' AS filter_name, value FROM {name}"
        for name in names
    )


def filter_levels_sql(*names: str) -> str:
    level_expr = stretched_level_sql("value", "raster_id, filter_name")
    return f"SELECT *, {level_expr} AS level FROM ({union_filters_sql(*names)}) WHERE h >= 2 AND w >= 2"


FILTER_IMAGE_CTES = f"""
orig AS (SELECT *, gray AS value FROM pixels),
raw AS (FROM orig),
gray_levels AS (SELECT *, 'gray' AS filter_name, {stretched_level_sql("gray", "raster_id")} AS level FROM pixels),
entropy AS ({entropy_sql("gray_levels")}),
{SMOOTHING_AND_EDGE_CTES},
gabor AS ({gabor_sql(0.6, 3)}),
gabor_real AS (SELECT * REPLACE (re AS value) FROM gabor),
gabor_imag AS (SELECT * REPLACE (im AS value) FROM gabor),
slopes AS (
    SELECT *, {_gradient_sql("value", "y")} AS down, {_gradient_sql("value", "x")} AS across
    FROM ({_gaussian_sql("zero")}) WHERE h >= 2 AND w >= 2
),
hessian AS (
    SELECT raster_id, h, w, y, x, (a + c + sqrt(4 * b * b + pow(a - c, 2))) / 2 AS value
    FROM (SELECT *, {_gradient_sql("down", "y")} AS a, {_gradient_sql("down", "x")} AS b, {_gradient_sql("across", "x")} AS c
          FROM slopes)
),
bank_levels AS ({filter_levels_sql("orig", "entropy", "gaussian", "sobel", "gabor", "hessian", "prewitt")})"""

WITH_FILTER_IMAGES = (
    f"WITH {VALID_RASTERS_CTE}, {gray_pixels_cte(BLENDED_GRAY)}, {FILTER_IMAGE_CTES}"
)

GRAY_PIXELS = f"{WITH_FILTER_IMAGES} SELECT raster_id, y, x, gray FROM pixels"
LEVEL_PIXELS = (
    f"{WITH_FILTER_IMAGES} SELECT raster_id, y, x, level AS gray_level FROM gray_levels"
)
ENTROPY_PIXELS = (
    f"{WITH_FILTER_IMAGES} SELECT raster_id, y, x, value AS entropy FROM entropy"
)
GAUSSIAN_PIXELS = (
    f"{WITH_FILTER_IMAGES} SELECT raster_id, y, x, value AS gaussian FROM gaussian"
)
SOBEL_PIXELS = f"{WITH_FILTER_IMAGES} SELECT raster_id, y, x, value AS sobel FROM sobel"
PREWITT_PIXELS = (
    f"{WITH_FILTER_IMAGES} SELECT raster_id, y, x, value AS prewitt FROM prewitt"
)
HESSIAN_PIXELS = (
    f"{WITH_FILTER_IMAGES} SELECT raster_id, y, x, value AS hessian FROM hessian"
)

GABOR_PIXELS = f"""{WITH_FILTER_IMAGES}
SELECT raster_id, y, x, a.re AS real_06, a.im AS imag_06, a.value AS magnitude_06,
       b.re AS real_02, b.im AS imag_02, b.value AS magnitude_02
FROM gabor a JOIN ({gabor_sql(0.2, 9)}) b USING (raster_id, y, x)
"""


def _stencil_sql(border_mode: str) -> str:
    weight = "[0.5, 0.3, 0.2][dy + 2] * [0.1, 0.15, 0.2, 0.25, 0.3][dx + 3]"
    return f"(SELECT {_PIXEL_KEY_COLUMNS}, sum({weight} * q.gray) AS value FROM {_neighbour_join_sql('pixels', 1, 2, border_mode)} GROUP BY ALL)"


STENCIL_PIXELS = f"""{WITH_FILTER_IMAGES}
SELECT raster_id, y, x, a.value AS replicated, b.value AS mirrored, c.value AS zero_padded
FROM {_stencil_sql("replicate")} a
JOIN {_stencil_sql("mirror")} b USING (raster_id, y, x)
JOIN {_stencil_sql("zero")} c USING (raster_id, y, x)
"""

FILTER_BANK = f"""{WITH_FILTER_IMAGES}
SELECT raster_id, filter_name, h AS height, w AS width, list(level ORDER BY y, x) AS gray_levels
FROM bank_levels GROUP BY ALL
"""
