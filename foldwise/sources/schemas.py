"""Explicit schemas for the tables that can be read as streams."""

from foldwise.operators.summaries import SUMMARY_STAT_COLUMNS

SCREENINGS = (
    "screening_id bigint, site_id bigint, taken_at timestamp, pregnancies int, glucose int, blood_pressure int, "
    "skin_thickness int, insulin int, bmi double, pedigree double, age int, outcome int"
)
EXPORT_LINES = "file_id bigint, line_no bigint, exported_at timestamp, line string"
FOLD_SCORES = (
    "run_id bigint, fold int, screening_id bigint, label int, score double, margin double, prediction int, "
    "logged_at timestamp"
)
METRIC_SUMMARIES = (
    "summary_id bigint, study_id bigint, model string, written_at timestamp, "
    + ", ".join(f"{column} double" for column in SUMMARY_STAT_COLUMNS)
)
