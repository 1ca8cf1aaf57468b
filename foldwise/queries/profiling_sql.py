"""DuckDB SQL equivalents of the queries in `foldwise.queries.profiling`."""

from foldwise.layout import FEATURES, ZERO_IS_MISSING
from foldwise.queries.inputs_sql import COLUMNS, cells, cleaned_sql, expand_template

_RAW_CELLS = cells("screenings", "screening_id, site_id")
_CLEANED_CELLS = cells(cleaned_sql("screenings"), "screening_id, site_id")
_STORED_COLUMNS = ("screening_id", "site_id", "taken_at", *COLUMNS)
STATISTICS = """
    count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
    max(value) AS max_value"""


def with_iqr_fences(relation: str) -> str:
    """Add per-column summary statistics, IQR fences and an outlier flag to a long-format relation."""
    return f"""(
        SELECT *, round(q1 - 1.5 * (q3 - q1), 9) AS fence_low, round(q3 + 1.5 * (q3 - q1), 9) AS fence_high,
               value < fence_low OR value > fence_high AS is_outlier
        FROM {relation} JOIN (SELECT column_name, {STATISTICS} FROM {relation} GROUP BY ALL) USING (column_name))"""


SENTINEL_TO_NULL = f"SELECT screening_id, {expand_template('#', COLUMNS)} FROM {cleaned_sql('screenings')}"

WRITE_CSV = SENTINEL_TO_NULL

LABELED_TABLE = f"{SENTINEL_TO_NULL} WHERE outcome IS NOT NULL"

DROP_MISSING = (
    f"{SENTINEL_TO_NULL} WHERE {expand_template('# IS NOT NULL', separator=' AND ')}"
)

SELECT_NUMERIC = "SELECT * EXCLUDE (taken_at) FROM screenings"

PREVIEW = "SELECT * FROM screenings ORDER BY screening_id LIMIT 5"

_COLUMN_OVERVIEW_TEMPLATE = f"""
    SELECT '#' AS column_name, list_position({list(_STORED_COLUMNS)}, '#') AS column_no,
           regexp_extract(lower(typeof(any_value(#))), '^(bigint|int|double|timestamp)') AS data_type,
           data_type != 'timestamp' AS is_numeric, count(*) AS n_rows, {len(_STORED_COLUMNS)} AS n_columns,
           count(*) FILTER (#::VARCHAR NOT LIKE '%nan') AS n_present, n_rows - n_present AS n_missing
    FROM screenings"""
COLUMN_OVERVIEW = expand_template(
    _COLUMN_OVERVIEW_TEMPLATE, _STORED_COLUMNS, " UNION ALL "
)

_MISSING = f"""
    column_name AS feature, count(*) AS n_rows, count(*) - count(value) AS n_absent,
    count(*) FILTER (value = 0 AND column_name IN {ZERO_IS_MISSING}) AS n_sentinel,
    n_absent + n_sentinel AS n_missing, n_missing / n_rows AS missing_share
    FROM {_RAW_CELLS} WHERE column_name IN {FEATURES}"""
MISSING_COUNTS = f"SELECT {_MISSING} GROUP BY column_name HAVING n_missing > 0"

MISSING_BY_SITE = f"SELECT site_id, {_MISSING} GROUP BY site_id, column_name"

DESCRIBE_COLUMNS = f"SELECT column_name, {STATISTICS} FROM {_RAW_CELLS} GROUP BY ALL"

DESCRIBE_BY_SITE = f"""
    SELECT site_id, column_name AS feature, {STATISTICS}
    FROM {_CLEANED_CELLS} WHERE column_name IN {FEATURES} GROUP BY ALL"""

CLASS_DISTRIBUTION = """
    WITH counted AS (SELECT site_id, outcome AS label FROM screenings WHERE outcome IN (0, 1)),
    classes(outcome) AS (VALUES (0), (1)),
    counts AS (
        SELECT 'site' AS scope, site_id, outcome, count(*) FILTER (label = outcome) AS n_rows
        FROM counted, classes GROUP BY site_id, outcome
        UNION ALL
        SELECT 'all', NULL, outcome, (SELECT count(*) FROM counted WHERE label = outcome) FROM classes)
    SELECT *, n_rows / nullif(sum(n_rows) OVER (PARTITION BY scope, site_id), 0) AS share FROM counts"""

CORRELATION_MATRIX = f"""
    WITH cell AS {_CLEANED_CELLS}
    SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.value + b.value) AS n,
           if(count(DISTINCT a.value + 0 * b.value) > 1 AND count(DISTINCT b.value + 0 * a.value) > 1,
              corr(a.value, b.value), NULL) AS r
    FROM cell a JOIN cell b USING (screening_id) GROUP BY ALL"""

HISTOGRAM_BINS = f"""
    WITH cell AS (SELECT * FROM {_CLEANED_CELLS} WHERE value IS NOT NULL),
    bins AS (
        SELECT column_name, if(min(value) = max(value), 0.5, 0) AS pad, min(value) - pad AS lo, max(value) + pad AS hi,
               unnest(range(30))::INT AS bin_no
        FROM cell GROUP BY column_name)
    SELECT column_name, bin_no, lo + bin_no * (hi - lo) / 30 AS bin_start,
           lo + (bin_no + 1) * (hi - lo) / 30 AS bin_end,
           count(*) FILTER (least(29, floor(30 * (value - lo) / (hi - lo) + 1e-9)) = bin_no) AS n
    FROM bins JOIN cell USING (column_name) GROUP BY column_name, bin_no, lo, hi"""

DENSITY_CURVES = f"""
    WITH cell AS (SELECT * FROM {_CLEANED_CELLS} WHERE value IS NOT NULL),
    columns AS (
        SELECT column_name, min(value) AS lo, max(value) AS hi, stddev_samp(value) * count(*) ** -0.2 AS bandwidth,
               unnest(range(200))::INT AS point_no
        FROM cell GROUP BY column_name HAVING lo < hi),
    points AS (SELECT column_name, point_no, lo + point_no * (hi - lo) / 199 AS x, bandwidth FROM columns),
    curves AS (
        SELECT points.*, avg(exp(-0.5 * pow((x - value) / bandwidth, 2)) / (bandwidth * sqrt(2 * pi()))) AS density
        FROM points JOIN cell USING (column_name) GROUP BY ALL)
    SELECT * REPLACE (if(density < 1e-12, 0, density) AS density) FROM curves"""

BOX_STATS = f"""
    SELECT column_name, n, q1, median, q3, fence_low, fence_high,
           min(value) FILTER (NOT is_outlier) AS whisker_low, max(value) FILTER (NOT is_outlier) AS whisker_high
    FROM {with_iqr_fences(_CLEANED_CELLS)} GROUP BY ALL"""

IQR_OUTLIERS = f"""
    SELECT column_name, screening_id, value, if(value < fence_low, 'low', 'high') AS side
    FROM {with_iqr_fences(_CLEANED_CELLS)} WHERE is_outlier"""

OUTLIER_COUNTS = f"""
    SELECT stage, column_name, n, count(*) FILTER (is_outlier) AS n_outliers
    FROM (SELECT 'raw' AS stage, * FROM {with_iqr_fences(_RAW_CELLS)}
          UNION ALL SELECT 'cleaned', * FROM {with_iqr_fences(_CLEANED_CELLS)})
    GROUP BY ALL"""
