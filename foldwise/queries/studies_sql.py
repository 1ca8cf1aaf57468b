"""DuckDB SQL equivalents of the `foldwise.queries.studies` results that do not depend on random shuffling."""

from foldwise.queries.inputs_sql import cells, cleaned_sql
from foldwise.queries.profiling_sql import with_iqr_fences

PROFILE_AND_CLEAN = f"""
    SELECT column_name, n_zero, count(*) - count(value) AS n_missing, n, mean, std, min_value, q1, median, q3,
           max_value, count(*) FILTER (is_outlier) AS n_outliers
    FROM {with_iqr_fences(cells(cleaned_sql("cohort")))}
    JOIN (SELECT column_name, count(*) FILTER (value = 0) AS n_zero FROM {cells("cohort")} GROUP BY ALL)
        USING (column_name)
    GROUP BY ALL"""

WRITE_HOLDOUT_FILES = """
    WITH sizes AS (
        SELECT count(*) AS n, count(*) FILTER (outcome = 1) AS n1, (n + 4) // 5 AS t,
               coalesce((2 * t * n1 + n) // nullif(2 * n, 0), 0) AS t1
        FROM screenings WHERE outcome IN (0, 1))
    SELECT split, outcome, n_rows, n_rows / nullif(sum(n_rows) OVER (PARTITION BY split), 0) AS share
    FROM sizes, LATERAL (VALUES ('all', 0, n - n1), ('all', 1, n1), ('test', 0, t - t1), ('test', 1, t1),
                                ('train', 0, n - n1 - t + t1), ('train', 1, n1 - t1)) parts(split, outcome, n_rows)"""
