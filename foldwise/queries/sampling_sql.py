"""DuckDB SQL equivalents of the queries in `foldwise.queries.sampling` that use no random sampling."""

from foldwise.queries.inputs_sql import COLUMNS, expand_template, ordered_folds_sql

ORDERED_KFOLD = f"SELECT screening_id, outcome, fold FROM {ordered_folds_sql('screenings', 'screening_id')}"

FOLD_ROWS = f"""
    SELECT if(fold = 1, 'test', 'train') AS part, screening_id, {expand_template("#", COLUMNS)}
    FROM {ordered_folds_sql("screenings", "screening_id")}"""

BALANCED_WEIGHTS = """
    SELECT screening_id, outcome, count(*) OVER () / (2 * count(*) OVER (PARTITION BY outcome)) AS weight,
           count(*) OVER (PARTITION BY site_id) / (2 * count(*) OVER (PARTITION BY site_id, outcome)) AS site_weight
    FROM screenings WHERE outcome IN (0, 1)"""
