"""Deduplicate runs of lines across a corpus using sliding windows of consecutive lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from foldwise.llm.joins import lookup_join
from foldwise.llm.spans import runs_sql
from foldwise.llm.texts import DOC_RANK_SQL, TEXT_HASH_SQL

_LINES_SQL = r"split(coalesce(string(text), ''), '\n')"
_WHITESPACE_SQL = r"' \t\r\n'"


def dedup_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove from each row's ``text`` the lines covered by any occurrence of a window after the first.

    A window is ``window`` consecutive lines, each compared with surrounding whitespace trimmed. Blank lines are
    skipped and never removed, and a text with fewer lines has no window. Occurrences are ordered by ``doc_id`` and
    line number, so repeats within a document are removed too. Rows with the same id and text count as one document
    and get the same result. Different texts with the same id are ordered by their hash.

    Also returns ``n_lines``, ``n_removed`` and the ``removed`` runs of zero-based line numbers.
    """
    deduped = _remove_covered_lines(docs, col("doc_id"), window)
    return deduped.selectExpr(
        "doc_id",
        "text",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(covered)) AS n_removed",
        f"{runs_sql('covered')} AS removed",
    )


def drop_repeated_lines(
    docs: DataFrame, window: int = 3, copy_share: float = 1.0
) -> DataFrame:
    """Return the input rows with ``text`` deduplicated as in ``dedup_lines``.

    A row that loses at least ``copy_share`` of its lines' characters (by default, all) is dropped as a duplicate.
    """
    deduped = _remove_covered_lines(
        docs, struct("*").withField("text", lit("")).alias("row"), window
    )
    removed_chars_sql, total_chars_sql = (
        f"aggregate({lines_sql}, 0L, (n_chars, line) -> n_chars + length(btrim(line, {_WHITESPACE_SQL})))"
        for lines_sql in ("transform(covered, no -> lines[no])", "lines")
    )
    updated_row = col("row").withField("text", col("text"))
    retained = deduped.filter(
        f"if(size(covered) = 0, true, {removed_chars_sql} < {float(copy_share)} * {total_chars_sql})"
    )
    return retained.select(updated_row.alias("row")).select("row.*")


def _remove_covered_lines(
    docs: DataFrame, passthrough_col: Column, window: int
) -> DataFrame:
    """Return ``passthrough_col``, the original ``lines``, those ``covered`` by duplicate windows, and the new text."""
    if window < 1:
        raise ValueError("a window needs at least one line")
    keyed_docs = docs.select(
        passthrough_col,
        "text",
        expr(f"{DOC_RANK_SQL} AS rank"),
        expr(f"{TEXT_HASH_SQL} AS variant"),
    )
    remaining_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), covered), no -> lines[no])"
    return (
        keyed_docs.join(
            _find_covered_lines(keyed_docs, window), ["rank", "variant"], "left"
        )
        .withColumns(
            {"lines": expr(_LINES_SQL), "covered": expr("nvl(covered, array())")}
        )
        .withColumn("text", expr(rf"array_join({remaining_lines_sql}, '\n')"))
    )


def _find_covered_lines(keyed_docs: DataFrame, window: int) -> DataFrame:
    """Return the sorted line numbers to remove, for each document that has any."""
    occurrences = _hash_line_windows(keyed_docs, window)
    position_sql = "struct(rank, variant, line_nos[0] AS line_no)"
    repeated_windows = (
        occurrences.groupBy("hash", "check")
        .agg(expr(f"min({position_sql}) AS earliest"), expr("count(*) AS n_found"))
        .filter("n_found > 1")
    )
    matches = lookup_join(
        occurrences,
        repeated_windows,
        ["hash", "check"],
        salt=position_sql,
        uses="n_found",
    )
    return (
        matches.filter(f"{position_sql} > earliest")
        .groupBy("rank", "variant")
        .agg(
            expr(
                "sort_array(array_distinct(flatten(collect_set(line_nos)))) AS covered"
            )
        )
    )


def _hash_line_windows(keyed_docs: DataFrame, window: int) -> DataFrame:
    """Return one row per window, with its line numbers and a 128-bit content fingerprint."""
    hashed_lines_sql = f"transform({_LINES_SQL}, (line, no) -> named_struct('no', no, 'hash', xxhash64(btrim(line, {_WHITESPACE_SQL}))))"
    non_blank_lines = keyed_docs.selectExpr(
        "rank",
        "variant",
        f"filter({hashed_lines_sql}, line -> line.hash != xxhash64('')) AS filled",
    )
    windows_sql = f"transform(filled, (line, i) -> slice(filled, i + 1, {window}))"
    return (
        non_blank_lines.selectExpr(
            "rank", "variant", f"explode({windows_sql}) AS lines"
        )
        .filter(f"size(lines) = {window}")
        .selectExpr(
            "rank",
            "variant",
            "lines.no AS line_nos",
            "xxhash64(lines.hash) AS hash",
            "lines[0].hash AS check",
        )
    )
