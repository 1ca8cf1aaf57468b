"""Stratified holdout and k-fold splits with exact class sizes.

Assignments are derived from each row's position within its class, so the holdout, the outer folds and all
shuffled inner folds together require a single shuffle.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from foldwise.functions.seeded import DEFAULT_SEED, random_int_sql
from foldwise.functions.values import quoted
from foldwise.operators.fits import count_classes_per_fit
from foldwise.operators.ordering import RangedOrder

HOLDOUT_FOLD = 0


def compute_holdout_sizes(class_sizes: np.ndarray, test_size: float) -> np.ndarray:
    """Return the holdout row count per class.

    The total is rounded up and allocated proportionally, with rounding ties going to class 1.
    """
    n = int(class_sizes.sum())
    n_positive = int(class_sizes[1])
    n_holdout = math.ceil(n * Fraction(str(test_size)))
    n_holdout_positive = (2 * n_holdout * n_positive + n) // max(1, 2 * n)
    return np.array([n_holdout - n_holdout_positive, n_holdout_positive])


def compute_fold_sizes(class_sizes: np.ndarray, k: int) -> np.ndarray:
    """Return the row count per fold and class, allocating class 0 and then class 1 round-robin to k folds."""
    cumulative_sizes = (class_sizes.cumsum() + np.arange(k)[::-1, None]) // max(1, k)
    return np.diff(cumulative_sizes, axis=1, prepend=0)


def _build_class_lookup_sql(class_values: np.ndarray) -> str:
    return f"if(label = 0, {class_values[0]}L, {class_values[1]}L)"


def _build_contiguous_fold_sql(position: str, class_sizes: np.ndarray, k: int) -> str:
    """Build the SQL for a row's fold number, splitting each class into k contiguous ranges."""
    fold_ends = compute_fold_sizes(class_sizes, k).cumsum(axis=0)[:-1]
    return " + ".join(
        [
            "1",
            *(
                f"int({position} >= {_build_class_lookup_sql(end)})"
                for end in fold_ends
            ),
        ]
    )


def _build_round_robin_fold_sql(
    position: str, class_sizes: np.ndarray, k: int, seed: int, purpose: str
) -> str:
    """Build the SQL for a row's fold number, assigning each class round-robin in blocks of k rows.

    Each full block starts at a random fold.
    """
    block = f"({position}) div {k}"
    random_offset = random_int_sql(k, seed, purpose, "label", block)
    return f"int(({position} + if({block} < {_build_class_lookup_sql(class_sizes // k)}, {random_offset}, label * {class_sizes[0]}L)) % {k}) + 1"


@dataclass(frozen=True)
class FoldDesign:
    """Configuration for splitting labelled rows into cross-validation folds.

    There are ``outer`` folds, numbered from 1, and ``inner`` folds within each outer training set. If
    ``test_size`` is set, that fraction is first held out as fold 0. The holdout is excluded from the other folds;
    its training set is all remaining rows, with unshuffled inner folds. Unshuffled folds are contiguous ranges
    in id order.
    """

    outer: int = 5
    inner: int = 0
    shuffle_outer: bool = True
    shuffle_inner: bool = True
    test_size: float | None = None
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if min(self.outer, self.inner) < 0 or 1 in (self.outer, self.inner):
            raise ValueError("a cross-validation needs at least two folds")
        if self.test_size is None and not self.outer:
            raise ValueError("a design needs outer folds or a holdout")
        if self.test_size is not None and not 0 <= self.test_size < 1:
            raise ValueError("test_size must be a share below 1")

    @property
    def test_folds(self) -> range:
        """The test fold numbers: the holdout, if any, and the outer folds."""
        return range(1 if self.test_size is None else HOLDOUT_FOLD, self.outer + 1)

    def refit_no(self, fold: int) -> int:
        """Return the ``fit`` id for a fold's full training set. The fold's inner fits take the following ids."""
        return fold * (self.inner + 1)

    def with_fold_numbers(self, df: DataFrame) -> DataFrame:
        """Replace ``fit`` with its ``fold`` and ``inner_fold``. The refit has ``inner_fold`` 0."""
        fits_per_fold = self.inner + 1
        return df.selectExpr(
            f"int(fit div {fits_per_fold}) AS fold",
            f"fit % {fits_per_fold} AS inner_fold",
            "*",
        ).drop("fit")

    def with_fold(self, df: DataFrame) -> DataFrame:
        """Replace ``fit`` with ``fold`` in a DataFrame that contains only refits."""
        return self.with_fold_numbers(df).drop("inner_fold")

    def refits(self, df: DataFrame) -> DataFrame:
        """Filter to the fits trained on a full outer training set."""
        return df.filter(
            col("fit").isin([self.refit_no(fold) for fold in self.test_folds])
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``fold`` and, if nested, ``inner_folds``: the row's inner fold in each of `test_folds`, or null."""
        class_sizes = count_classes_per_fit(df).get(0, np.zeros(2, int))
        holdout_sizes = compute_holdout_sizes(class_sizes, self.test_size or 0)
        if self.shuffle_outer:
            order = RangedOrder.shuffled(df, ["label"], self.seed, "folds")
        else:
            order = RangedOrder.by_value(df, ["label"], "row_id")
        fold_sql = f"if(_position < 0, {HOLDOUT_FOLD}, {_build_contiguous_fold_sql('_position', class_sizes - holdout_sizes, self.outer)})"
        assigned_df = (
            order.running_sums(df, {"rank": "1"})
            .withColumn(
                "_position",
                expr(f"rank_so_far - 1 - {_build_class_lookup_sql(holdout_sizes)}"),
            )
            .withColumn("fold", expr(fold_sql))
        )
        if self.inner:
            assigned_df = self._with_inner_folds(
                assigned_df, df, class_sizes - holdout_sizes
            )
        return assigned_df.drop("rank_so_far", "rank_total", "_position")

    def _with_inner_folds(
        self, assigned_df: DataFrame, source_df: DataFrame, class_sizes: np.ndarray
    ) -> DataFrame:
        test_sizes = dict(
            enumerate([np.zeros(2, int), *compute_fold_sizes(class_sizes, self.outer)])
        )
        inner_fold_exprs, count_exprs = [], {}
        for fold in self.test_folds:
            is_train_sql = f"fold NOT IN ({HOLDOUT_FOLD}, {fold})"
            train_sizes = class_sizes - test_sizes[fold]
            if self.shuffle_inner and fold != HOLDOUT_FOLD:
                position = f"_position - if(fold > {fold}, {_build_class_lookup_sql(test_sizes[fold])}, 0)"
                inner_fold_sql = _build_round_robin_fold_sql(
                    position, train_sizes, self.inner, self.seed, f"inner folds {fold}"
                )
            else:
                count_exprs[f"trains{fold}"] = f"int({is_train_sql})"
                inner_fold_sql = _build_contiguous_fold_sql(
                    f"trains{fold}_so_far - 1", train_sizes, self.inner
                )
            inner_fold_exprs.append(f"if({is_train_sql}, {inner_fold_sql}, null)")
        ranked_df = (
            RangedOrder.by_value(source_df, ["label"], "row_id").running_sums(
                assigned_df, count_exprs
            )
            if count_exprs
            else assigned_df
        )
        return ranked_df.selectExpr(
            *map(quoted, assigned_df.columns),
            f"array({', '.join(inner_fold_exprs)}) AS inner_folds",
        )

    def roles(self, assigned_df: DataFrame) -> DataFrame:
        """Explode each row into one row per ``outer_fold`` that uses it, with its ``role`` and ``inner_fold``."""
        folds = self.test_folds
        inner_fold_sql = (
            f"inner_folds[outer_fold - {folds.start}]" if self.inner else "int(null)"
        )
        return (
            assigned_df.selectExpr(
                "*", f"explode(sequence({folds.start}, {folds.stop - 1})) AS outer_fold"
            )
            .filter(f"fold != {HOLDOUT_FOLD} OR outer_fold = {HOLDOUT_FOLD}")
            .selectExpr(
                "*",
                "if(fold = outer_fold, 'test', 'train') AS role",
                f"{inner_fold_sql} AS inner_fold",
            )
            .drop("fold", "inner_folds")
        )

    def expand(self, assigned_df: DataFrame) -> DataFrame:
        """Explode each row into one row per ``fit`` that uses it, with an ``is_train`` flag. Requires no shuffle."""
        return (
            self.roles(assigned_df)
            .selectExpr(
                "*",
                f"explode(sequence(0, if(role = 'test', 0, {self.inner}))) AS _left_out",
            )
            .selectExpr(
                "*",
                f"outer_fold * {self.inner + 1} + _left_out AS fit",
                "role = 'train' AND NOT inner_fold <=> _left_out AS is_train",
            )
            .drop("outer_fold", "role", "inner_fold", "_left_out")
        )


def stratified_split(
    df: DataFrame, test_size: float = 0.2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a stratified train/test ``split`` column, marking ``test_size`` of the rows (rounded up) as 'test'."""
    assigned_df = FoldDesign(outer=0, test_size=test_size, seed=seed).assign(df)
    return assigned_df.withColumn(
        "split", expr(f"if(fold = {HOLDOUT_FOLD}, 'test', 'train')")
    ).drop("fold")


def stratified_kfold(
    df: DataFrame, k: int = 5, *, shuffle: bool = True, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``fold``, from 1 to k. Fold sizes differ by at most one, within each class and overall."""
    return FoldDesign(outer=k, shuffle_outer=shuffle, seed=seed).assign(df)


def assign_nested_folds(
    df: DataFrame, outer: int = 5, inner: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return one row per input row and ``outer_fold``, with its ``role``.

    Training rows also get an ``inner_fold``, assigned separately for each outer fold.
    """
    design = FoldDesign(outer, inner, seed=seed)
    return design.roles(design.assign(df))


def get_fold_rows(assigned_df: DataFrame, fold: int, split: str) -> DataFrame:
    """Return the 'train' or 'test' rows of one fold."""
    if split not in ("train", "test"):
        raise ValueError(f"part must be 'train' or 'test', not {split!r}")
    return assigned_df.filter((col("fold") == fold) == lit(split == "test"))
