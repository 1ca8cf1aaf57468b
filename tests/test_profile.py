import numpy as np
import pytest
from foldwise.layout import SCREENINGS_LAYOUT, Layout
from foldwise.operators.cleaning import clean_table, get_labeled_rows
from foldwise.operators.distribution import Distributions, approx_quartiles, describe
from foldwise.operators.profile import correlation_matrix, overview
from foldwise.sources.tables import read_table
from tests.support import assert_tables_equal, to_sorted_pandas, make_rows


def _stack_padded_columns(*samples) -> np.ndarray:
    """Samples of different lengths side by side, padded with gaps."""
    values = np.full((max(map(len, samples)), len(samples)), np.nan)
    for at, sample in enumerate(samples):
        values[: len(sample), at] = sample
    return values


def test_quartiles_fences_and_whiskers_by_hand(spark):
    rows = make_rows(
        spark, _stack_padded_columns([1, 2, 4, 10], [1, 2, 3, 4, 100, np.nan, np.inf])
    )
    boxes = to_sorted_pandas(
        Distributions.of(rows, ["f0", "f1"]).box_stats(), "column_name"
    )
    assert boxes.loc[0, ["q1", "median", "q3"]].tolist() == [1.75, 3, 5.5]
    assert boxes.loc[
        1, ["fence_low", "fence_high", "whisker_low", "whisker_high"]
    ].tolist() == [-1, 7, 1, 4]
    assert boxes.n_outliers.tolist() == [0, 1]


def test_an_empty_table_still_lists_its_columns(spark):
    empty = make_rows(spark, np.ones((1, 2))).where("false")
    assert to_sorted_pandas(describe(empty, ["f0", "f1"])).n.tolist() == [0, 0]
    assert to_sorted_pandas(
        approx_quartiles(empty, ["f0", "f1"])
    ).n_outliers.tolist() == [0, 0]
    assert to_sorted_pandas(overview(empty), "column_no").column_name.tolist() == [
        "row_id",
        "f0",
        "f1",
    ]
    assert (
        to_sorted_pandas(correlation_matrix(empty, ["f0", "f1"])).n.tolist() == [0] * 4
    )


def test_deviation_survives_a_large_offset(spark):
    summary = describe(make_rows(spark, 1e12 + np.arange(5.0)[:, None]), ["f0"]).first()
    assert summary["std"] == pytest.approx(np.sqrt(2.5))


def test_cleaning_twice_changes_nothing(spark, odd_dir):
    once = clean_table(read_table(spark, odd_dir, "screenings"), SCREENINGS_LAYOUT)
    assert_tables_equal(
        clean_table(once, SCREENINGS_LAYOUT).toArrow(), once.toArrow(), tolerance=0
    )


def test_a_wrong_layout_is_named_in_the_error(spark):
    table = spark.sql("SELECT 1L AS id, 2.0D AS x, 'a' AS note, 1 AS y")
    with pytest.raises(
        ValueError,
        match="label column 'outcome' not found; available columns: id, x, note, y",
    ):
        get_labeled_rows(table, Layout("id", ("x",)))
    with pytest.raises(ValueError, match="feature column 'note' must be numeric"):
        get_labeled_rows(table, Layout("id", ("x", "note"), "y"))
    with pytest.raises(ValueError, match="reserved; please rename them: Score"):
        Layout("id", ("x", "Score"))


def test_column_names_may_hold_any_characters(spark):
    names = ("body.mass index", "it's `odd`")
    table = make_rows(spark, [[0, 1], [2, 3]], [0, 1]).toDF("id", "y", *names)
    cleaned = clean_table(table, Layout("id", names, "y", names[:1]))
    summary = to_sorted_pandas(describe(cleaned, names), "column_name")
    assert summary[["column_name", "mean"]].values.tolist() == [
        [names[0], 2],
        [names[1], 2],
    ]


def test_sketched_quartiles_keep_their_rank_bound(spark):
    random = np.random.default_rng(0)
    values = np.c_[random.lognormal(size=60_000), random.integers(0, 3, 60_000)]
    result = to_sorted_pandas(
        approx_quartiles(make_rows(spark, values), ["f0", "f1"]), "column_name"
    )
    for column, row in zip(values.T, result.itertuples()):
        for share, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert (column < estimate).mean() <= share + 0.001 and (
                column > estimate
            ).mean() <= 1.001 - share
        reach = 1.5 * (row.q3 - row.q1)
        assert (
            row.n_outliers
            == ((column < row.q1 - reach) | (column > row.q3 + reach)).sum()
        )
