"""Host-level quality filtering: if most of a domain's documents fail the rules, all of its documents are dropped.

Failure rates are noisy for small hosts, so they are shrunk towards a beta prior fitted to all hosts (empirical Bayes).
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id, struct

from foldwise.functions.values import quoted
from foldwise.llm.hashing import GOLDEN_GAMMA, hash_windows, find_duplicate_indices
from foldwise.llm.joins import lookup_join
from foldwise.llm.texts import NON_WHITESPACE_TABLE, Words, compute_text_column, records
from foldwise.runtime import materialize

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
# Bytes excluded when counting word characters: whitespace and UTF-8 continuation bytes.
_UNCOUNTED_BYTES = bytes(
    byte for byte in range(256) if not NON_WHITESPACE_TABLE[byte] or byte >> 6 == 2
)
# Lower and upper bounds on the prior's effective sample size, in documents.
PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Failing a base rule rejects the document; failing any rule adds to its host's failure rate."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_symbols_per_word: float = 0.1
    word_length: tuple[float, float] = (3, 10)
    max_dup_line_share: float = 0.3
    max_host_rate: float = 0.5

    @property
    def fails_base(self) -> str:
        return f"n_words < {self.min_words} OR 100 * n_repeat_words > {self.max_repeat_percent} * n_words"

    @property
    def fails_any(self) -> str:
        min_length, max_length = self.word_length
        return f"""{self.fails_base}
            OR n_symbols > {self.max_symbols_per_word} * n_words
            OR word_chars NOT BETWEEN {min_length} * n_words AND {max_length} * n_words
            OR n_dup_lines > {self.max_dup_line_share} * n_lines"""


def evaluate_document_quality(
    docs_df: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's quality counts, rule failure flags, smoothed host failure rate and ``kept`` flag.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points, ``n_dup_lines`` the non-blank
    lines that duplicate an earlier line, and ``n_repeat_words`` the words in windows that occur more than once.
    A document is kept if it passes the base rules and its host is not rejected. Empty texts fail the base rules,
    duplicate rows are counted separately, and documents with a null host are evaluated individually.
    """
    metrics_df = _measured(
        docs_df.select("doc_id", "text", _host_column(host_col)), rules
    ).drop("text")
    metrics_df = materialize(
        metrics_df.withColumn("row_no", monotonically_increasing_id())
    )
    hosts_df = evaluate_host_quality(metrics_df, rules.max_host_rate)
    return (
        lookup_join(
            metrics_df, hosts_df, ["host"], "left", salt="row_no", uses="n_docs"
        )
        .fillna({"host_rejected": False})
        .withColumn("kept", expr("NOT (base_failed OR host_rejected)"))
        .select(
            "doc_id",
            *COUNT_COLUMNS,
            "base_failed",
            "kept",
            "rule_failed",
            "host",
            "host_rate",
            "host_rejected",
        )
    )


def drop_low_quality(
    docs_df: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``evaluate_document_quality`` marks as kept.

    Scans the input twice, first to evaluate hosts and then to filter documents. Text is not materialized in between,
    and is shuffled only if the set of rejected hosts is too large to broadcast.
    """
    hosts_df = evaluate_host_quality(
        _measured(docs_df.select("text", _host_column(host_col)), rules),
        rules.max_host_rate,
    )
    rows_df = docs_df.select(struct("*").alias("row"), _host_column(host_col))
    rejected_hosts_df = hosts_df.filter("host_rejected").select("host")
    filtered_df = lookup_join(
        rows_df,
        rejected_hosts_df,
        ["host"],
        "left_anti",
        salt="xxhash64(row.doc_id, row.text)",
    )
    return (
        _measured(filtered_df.select("row", "row.text"), rules)
        .filter("NOT base_failed")
        .select("row.*")
    )


def evaluate_host_quality(failures_df: DataFrame, max_rate: float) -> DataFrame:
    """Aggregate ``rule_failed`` by ``host`` and return each host's posterior mean failure rate and rejection flag."""
    aggregates = expr("count(*) AS n_docs"), expr("count_if(rule_failed) AS n_failed")
    hosts_df = materialize(
        failures_df.filter("host IS NOT NULL").groupBy("host").agg(*aggregates)
    )
    alpha, beta = fit_beta_prior(hosts_df)
    rate = (col("n_failed") + alpha) / (col("n_docs") + alpha + beta)
    return hosts_df.withColumns({"host_rate": rate, "host_rejected": rate > max_rate})


def fit_beta_prior(hosts_df: DataFrame) -> tuple[float, float]:
    """Fit a beta distribution to the true host failure rates by the method of moments, excluding sampling variance.

    Hosts are weighted equally so that the largest one does not dominate the prior.
    """
    moments = "avg(n_failed / n_docs)", "var_samp(n_failed / n_docs)", "avg(1 / n_docs)"
    mean, variance, mean_inverse_size = hosts_df.selectExpr(
        *(f"round(nvl({moment}, 0), 12)" for moment in moments)
    ).first()
    excess_variance = variance - mean * (1 - mean) * mean_inverse_size
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    strength = (
        mean * (1 - mean) * (1 - mean_inverse_size) / excess_variance - 1
        if excess_variance > 0 and mean_inverse_size < 1
        else max_strength
    )
    strength = min(max(strength, min_strength), max_strength)
    return mean * strength, (1 - mean) * strength


def _host_column(name: str) -> Column:
    return expr(f"string({quoted(name)}) AS host")


def _measured(df: DataFrame, rules: QualityRules) -> DataFrame:
    """Add the quality counts for ``text`` and the ``base_failed`` and ``rule_failed`` flags."""
    schema = ", ".join(f"{name} long" for name in (*COUNT_COLUMNS, "n_lines"))
    counts = compute_text_column(
        df.sparkSession,
        partial(_compute_quality_counts, window=rules.repeat_window),
        schema,
    )
    return (
        df.withColumn("counts", counts)
        .select(*df.columns, "counts.*")
        .withColumns(
            {
                "base_failed": expr(rules.fails_base),
                "rule_failed": expr(rules.fails_any),
            }
        )
    )


def _compute_quality_counts(texts: list[bytes], window: int) -> pa.StructArray:
    words = Words(texts, NON_WHITESPACE_TABLE, ignore_case=False)
    starts = words.window_starts(window)
    window_hashes = (
        hash_windows(words.hashes, window)[starts]
        + words.text_no[starts].astype(np.uint64) * GOLDEN_GAMMA
    )
    duplicate_starts = starts[find_duplicate_indices(window_hashes)]
    newly_covered = np.minimum(np.diff(duplicate_starts, prepend=-window), window)
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    return records(
        n_words=words.counts,
        word_chars=[len(text.translate(None, _UNCOUNTED_BYTES)) for text in texts],
        n_symbols=[len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        n_dup_lines=[len(lines) - len(set(lines)) for lines in lines_per_text],
        n_repeat_words=np.bincount(
            words.text_no[duplicate_starts], newly_covered, len(texts)
        ).astype(np.int64),
        n_lines=[len(lines) for lines in lines_per_text],
    )
