"""Filtering and deduplication of logs from earlier runs. Log writes are retried, so rows may be duplicated."""

from pyspark.sql import DataFrame

from foldwise.functions.values import finite_or_null
from foldwise.operators.metrics import METRICS, ScoreCounts
from foldwise.operators.repeats import deduplicate

FOLD_KEY = ("run_id", "fold")
SCORE_KEY = (*FOLD_KEY, "screening_id")
SEARCH_KEY = ("search_id", "outer_fold")
TRIAL_KEY = (*SEARCH_KEY, "candidate_no", "inner_fold")


def filter_valid_scores(log: DataFrame) -> DataFrame:
    """Keep rows with a finite score and a binary label and prediction. Does not deduplicate."""
    return log.filter(
        "label IN (0, 1) AND prediction IN (0, 1) AND score > double('-inf') AND score < double('inf')"
    )


def deduplicate_scores(log: DataFrame, *columns: str) -> DataFrame:
    """Select the score key and the given columns, deduplicated by that key."""
    return deduplicate(log.select(*SCORE_KEY, *columns), SCORE_KEY)


def get_unique_valid_scores(log: DataFrame) -> DataFrame:
    """Return the valid, deduplicated scores used to compute metrics and curves."""
    return deduplicate_scores(filter_valid_scores(log), "label", "score", "prediction")


def fold_score_counts(log: DataFrame) -> ScoreCounts:
    """Return score counts per run and fold. Score ranges are computed before deduplication to avoid a shuffle."""
    return ScoreCounts.of(
        get_unique_valid_scores(log), FOLD_KEY, spread_like=filter_valid_scores(log)
    )


def get_unique_valid_margins(log: DataFrame) -> DataFrame:
    """Return the deduplicated rows with a finite margin and a binary label, used for calibration."""
    return deduplicate_scores(
        log.filter(f"label IN (0, 1) AND {finite_or_null('margin')} IS NOT NULL"),
        "label",
        "margin",
    )


def deduplicate_trials(log: DataFrame) -> DataFrame:
    """Deduplicate grid-search trials and rename each ``test_<metric>`` column to ``<metric>``."""
    return deduplicate(log, TRIAL_KEY).withColumnsRenamed(
        {f"test_{name}": name for name in METRICS}
    )
