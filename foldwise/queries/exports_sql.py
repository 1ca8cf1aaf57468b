"""DuckDB SQL equivalents of the queries in `foldwise.queries.exports`."""

from foldwise.layout import FEATURES, ZERO_IS_MISSING
from foldwise.queries.inputs_sql import COLUMNS

_NUMBER = r"'-?[0-9]+(\.[0-9]+)?'"
_LOWER = "translate(f, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_LINES = f"""
    WITH split AS (
        SELECT DISTINCT file_id, line_no,
               [trim(f, ' ' || chr(13) || chr(65279)) FOR f IN string_split(line, ',')] AS fields
        FROM export_lines),
    headers AS (
        SELECT file_id, fields AS names, [{_LOWER} FOR f IN fields] AS lowered
        FROM split WHERE line_no = 1 AND fields != ['']),
    data AS (
        SELECT *, CASE
            WHEN len(fields) != 9 THEN 'bad_width'
            WHEN len([f FOR f IN fields[1:8] IF f NOT IN ('', 'NaN') AND NOT regexp_full_match(f, {_NUMBER})]) > 0
                THEN 'bad_number'
            WHEN fields[9] NOT IN ('0', '1') THEN 'bad_label'
            ELSE 'good' END AS verdict
        FROM split WHERE line_no != 1 AND fields != [''])"""
_VALUES = ", ".join(
    f"nullif(nullif(nullif(fields[{field_no}], ''), 'NaN')::DOUBLE, {0 if name in ZERO_IS_MISSING else 'NULL'}) AS {name}"
    for field_no, name in enumerate(FEATURES, start=1)
)

ACCEPTED_LINES = f"""{_LINES}
    SELECT file_id, line_no, {_VALUES}, fields[9]::INT AS outcome FROM data WHERE verdict = 'good'"""

CLEAN_EXPORT = f"{ACCEPTED_LINES} AND file_id IN (SELECT file_id FROM headers WHERE lowered = {list(COLUMNS)})"

VALIDATE_EXPORT_FILES = f"""{_LINES}
    SELECT file_id, coalesce(lowered = {list(COLUMNS)}, false) AS header_ok,
           coalesce(list_contains(lowered, 'outcome'), false) AS has_label, count(verdict) AS n_lines,
           count(*) FILTER (verdict = 'bad_width') AS n_bad_width,
           count(*) FILTER (verdict = 'bad_number') AS n_bad_number,
           count(*) FILTER (verdict = 'bad_label') AS n_bad_label,
           count(*) FILTER (verdict = 'good') AS n_good
    FROM (SELECT DISTINCT file_id FROM export_lines) LEFT JOIN headers USING (file_id) LEFT JOIN data USING (file_id)
    GROUP BY ALL"""

INFER_EXPORT_SCHEMA = f"""{_LINES},
    named AS (
        SELECT file_id, len(names) AS width, unnest(range(len(names)))::INT + 1 AS field_no,
               unnest(names) AS column_name
        FROM headers),
    texts AS (
        SELECT named.*, fields[field_no] AS text, text IN ('', 'NaN') AS is_missing
        FROM named LEFT JOIN data ON named.file_id = data.file_id AND len(fields) = width)
    SELECT file_id, field_no, column_name,
           CASE WHEN bool_or(NOT is_missing AND NOT regexp_full_match(text, {_NUMBER})) THEN 'string'
                WHEN bool_and(NOT is_missing AND text NOT LIKE '%.%') THEN 'integer'
                ELSE 'double' END AS data_type,
           count(*) FILTER (NOT is_missing) AS n_present, count(*) FILTER (is_missing) AS n_missing
    FROM texts GROUP BY file_id, field_no, column_name"""
