import numpy as np
import pytest
from pyspark.sql.functions import desc

from foldwise.operators.ordering import RangedOrder
from foldwise.operators.splits import (
    FoldDesign,
    get_fold_rows,
    assign_nested_folds,
    stratified_kfold,
    stratified_split,
)
from tests.support import to_sorted_pandas, make_rows, sizes_differ_by_at_most_one


def _make_labeled_df(
    spark, num_negatives: int, num_positives: int, partitions: int = 3
):
    labels = np.random.default_rng(0).permutation(
        np.repeat([0, 1], [num_negatives, num_positives])
    )
    return make_rows(spark, np.empty((len(labels), 0)), labels, partitions)


@pytest.mark.parametrize(
    ("negatives", "positives", "held_out"),
    [(500, 268, [100, 54]), (5, 5, [1, 1]), (2, 2, [0, 1]), (7, 0, [2, 0])],
)
def test_holdout_sizes_are_exact(spark, negatives, positives, held_out):
    split_pdf = to_sorted_pandas(
        stratified_split(_make_labeled_df(spark, negatives, positives))
    )
    assert len(split_pdf) == negatives + positives
    assert (
        np.bincount(split_pdf.label[split_pdf.split == "test"], minlength=2).tolist()
        == held_out
    )


def test_shuffled_folds_are_balanced_and_independent_of_id_order(spark):
    folds_pdf = to_sorted_pandas(
        stratified_kfold(_make_labeled_df(spark, 1_503, 768)), "row_id"
    )
    assert sizes_differ_by_at_most_one(
        folds_pdf, ["label"], "fold"
    ) and sizes_differ_by_at_most_one(folds_pdf, [], "fold")
    assert (
        folds_pdf.fold[: len(folds_pdf) // 2]
        .value_counts(normalize=True)
        .between(0.15, 0.25)
        .all()
    )
    assert 0.15 < (folds_pdf.groupby("label").fold.diff() == 0).mean() < 0.25


@pytest.mark.usefixtures("both_plans")
def test_unshuffled_folds_are_contiguous_within_each_class(spark):
    folds_df = stratified_kfold(_make_labeled_df(spark, 17, 4), shuffle=False)
    folds_pdf = to_sorted_pandas(folds_df, "row_id")
    assert (
        folds_pdf.fold[folds_pdf.label == 0].tolist()
        == np.repeat([1, 2, 3, 4, 5], [4, 4, 3, 3, 3]).tolist()
    )
    assert folds_pdf.fold[folds_pdf.label == 1].tolist() == [1, 3, 4, 5]
    assert (
        get_fold_rows(folds_df, 1, "test").count(),
        get_fold_rows(folds_df, 1, "train").count(),
    ) == (5, 16)


@pytest.mark.parametrize(("negatives", "positives"), [(331, 128), (9, 3)])
def test_inner_folds_evenly_split_each_outer_training_set(spark, negatives, positives):
    nested_pdf = to_sorted_pandas(
        assign_nested_folds(_make_labeled_df(spark, negatives, positives))
    )
    test_pdf = nested_pdf[nested_pdf.role == "test"]
    train_pdf = nested_pdf[nested_pdf.role == "train"]
    assert (
        len(nested_pdf) == 5 * len(test_pdf)
        and test_pdf.row_id.nunique() == negatives + positives
    )
    assert test_pdf.inner_fold.isna().all() and train_pdf.inner_fold.between(1, 5).all()
    assert sizes_differ_by_at_most_one(test_pdf, ["label"], "outer_fold")
    assert sizes_differ_by_at_most_one(train_pdf, ["outer_fold", "label"], "inner_fold")
    assert sizes_differ_by_at_most_one(train_pdf, ["outer_fold"], "inner_fold")


def test_inner_folds_are_assigned_independently_per_outer_fold(spark):
    inner_folds = (
        to_sorted_pandas(assign_nested_folds(_make_labeled_df(spark, 900, 400)))
        .pivot(index="row_id", columns="outer_fold")
        .inner_fold
    )
    overlap_pdf = inner_folds[[1, 2]].dropna()
    assert 0.1 < (overlap_pdf[1] == overlap_pdf[2]).mean() < 0.3


def test_fold_assignment_depends_on_seed_but_not_partitioning(spark, configure):
    baseline_pdf = to_sorted_pandas(
        assign_nested_folds(_make_labeled_df(spark, 80, 40, partitions=1)),
        "row_id",
        "outer_fold",
    )
    configure("spark.sql.shuffle.partitions", 17)
    repartitioned_df = (
        _make_labeled_df(spark, 80, 40).orderBy(desc("row_id")).repartition(5)
    )
    assert to_sorted_pandas(
        assign_nested_folds(repartitioned_df), "row_id", "outer_fold"
    ).equals(baseline_pdf)
    assert not to_sorted_pandas(
        assign_nested_folds(repartitioned_df, seed=1), "row_id", "outer_fold"
    ).equals(baseline_pdf)


@pytest.mark.usefixtures("tiny_limits")
def test_holdout_is_excluded_from_all_training_sets(spark):
    design = FoldDesign(outer=3, inner=2, shuffle_inner=False, test_size=0.2)
    expanded_pdf = to_sorted_pandas(
        design.with_fold_numbers(
            design.expand(design.assign(_make_labeled_df(spark, 60, 40)))
        ),
        "row_id",
    )
    holdout_ids = expanded_pdf.row_id[
        (expanded_pdf.fold == 0)
        & (expanded_pdf.inner_fold == 0)
        & ~expanded_pdf.is_train
    ]
    assert len(holdout_ids) == expanded_pdf.row_id.isin(holdout_ids).sum() == 20
    for _, fold_pdf in expanded_pdf.groupby("fold"):
        validation_pdf = fold_pdf[(fold_pdf.inner_fold > 0) & ~fold_pdf.is_train]
        assert (
            validation_pdf.row_id.tolist()
            == fold_pdf.row_id[(fold_pdf.inner_fold == 0) & fold_pdf.is_train].tolist()
        )
        assert validation_pdf.groupby("label").inner_fold.is_monotonic_increasing.all()


@pytest.mark.parametrize(
    "settings", [{"outer": 1}, {"inner": 1}, {"outer": 0}, {"test_size": 1.0}]
)
def test_fold_design_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        FoldDesign(**settings)


@pytest.mark.usefixtures("tiny_limits")
def test_running_sums_split_skewed_group_across_ranges(spark):
    rng = np.random.default_rng(0)
    values = np.c_[
        rng.choice([1, 1, 2, np.nan], 400),
        rng.lognormal(0, 8, 400),
        rng.integers(0, 9, 400),
    ]
    df = make_rows(spark, values)
    order = RangedOrder.by_value(df, ["f0"], "f1")
    result_pdf = to_sorted_pandas(
        order.look_ahead(order.running_sums(df, {"amount": "f2"}), ["f2"]), "f1"
    )
    groups = result_pdf.groupby("f0", dropna=False).f2
    assert result_pdf.amount_so_far.equals(
        groups.cumsum()
    ) and result_pdf.amount_total.equals(groups.transform("sum"))
    assert result_pdf.next_f2.equals(groups.shift(-1)) and result_pdf.is_first.equals(
        groups.cumcount() == 0
    )
    assert (
        to_sorted_pandas(order.with_range(df).groupBy("f0", "_range").count())[
            "count"
        ].max()
        < 50
    )
