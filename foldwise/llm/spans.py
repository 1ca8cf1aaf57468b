"""Helpers for merging positions and half-open spans into maximal runs."""

import numpy as np


def runs_sql(column: str) -> str:
    """Build SQL for the (start, end) runs of consecutive values in ``column``, an ascending array of distinct ints."""
    starts = f"filter({column}, (place, i) -> NOT get({column}, i - 1) <=> place - 1)"
    inclusive_ends = (
        f"filter({column}, (place, i) -> NOT get({column}, i + 1) <=> place + 1)"
    )
    return f"zip_with({starts}, {inclusive_ends}, (first, last) -> named_struct('start', first, 'end', last + 1))"


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]
