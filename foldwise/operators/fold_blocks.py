"""Training rows packed into blocks once and shared by all fits of a cross-validation.

Each task selects a fit's rows from a block and rescales them on the fly. This is cheaper than converting, caching
and reading a separate copy of every row for every fit.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import get

from foldwise.operators.blocks import Block, Blocks, PartialSumFn
from foldwise.operators.scaling import Rescaling
from foldwise.operators.splits import HOLDOUT_FOLD, FoldDesign


@dataclass(frozen=True)
class FoldBlocks:
    """Aggregates like `Blocks` over each fit's preprocessed training rows, with features followed by the label."""

    rows: Blocks
    design: FoldDesign
    steps: tuple[Rescaling, ...]
    fits: tuple[int, ...]

    @classmethod
    def pack(
        cls,
        assigned_df: DataFrame,
        features: Sequence[str],
        design: FoldDesign,
        steps: Sequence[Rescaling],
    ) -> "FoldBlocks":
        fold_indices = range(len(design.test_folds) if design.inner else 0)
        inner_folds = {f"_inner_fold{i}": get("inner_folds", i) for i in fold_indices}
        blocks = Blocks.pack(
            assigned_df.withColumns(inner_folds),
            [*features, "label", "fold", *inner_folds],
        )
        fits = (
            design.refit_no(fold) + inner_fold
            for fold in design.test_folds
            for inner_fold in range(design.inner + 1)
        )
        return cls(blocks, design, tuple(steps), tuple(fits))

    def of_fits(self, fits: Iterable[int]) -> "FoldBlocks":
        return replace(self, fits=tuple(sorted(set(fits) & set(self.fits))))

    @contextmanager
    def cached(self) -> Iterator["FoldBlocks"]:
        with self.rows.cached() as cached_blocks:
            yield replace(self, rows=cached_blocks)

    def total(self, partial_sum_fn: PartialSumFn, size: int) -> dict[int, np.ndarray]:
        design = self.design
        steps = self.steps
        fits = self.fits
        n_fold_columns = 1 + (len(design.test_folds) if design.inner else 0)

        def compute_partial_sums(block: Block) -> Iterator[tuple[int, np.ndarray]]:
            data_columns, (folds, *inner_folds) = np.split(
                np.ascontiguousarray(block.values.T), [-n_fold_columns]
            )
            for fit in fits:
                fold, inner_fold = divmod(fit, design.inner + 1)
                train_mask = (folds != fold) & (folds != HOLDOUT_FOLD)
                if inner_fold:
                    train_mask &= (
                        inner_folds[design.test_folds.index(fold)] != inner_fold
                    )
                if len(train_indices := np.flatnonzero(train_mask)):
                    train_columns = data_columns.take(train_indices, axis=1)
                    for step in steps:
                        step.rescale(fit, train_columns[:-1])
                    yield from partial_sum_fn(
                        Block(fit, block.ids.take(train_indices), train_columns.T)
                    )

        return self.rows.total(compute_partial_sums, size)
