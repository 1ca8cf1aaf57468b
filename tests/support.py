"""Test helpers for building small inputs and comparing results."""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from foldwise import limits

# These limits are low enough for a few hundred rows to trigger the plans intended for very large tables.
TINY_LIMITS = {
    limits.BROADCAST_ROWS.setting: 3,
    limits.RANGE_ROWS.setting: 7,
    limits.TASK_ROWS.setting: 40,
    limits.CELL_ROWS.setting: 25,
    limits.BROADCAST_NEIGHBORS.setting: 0,
    limits.BROADCAST_NODES.setting: 20,
}
# Production codegen settings. The test session disables codegen for speed.
CODEGEN_SETTINGS = {
    "spark.sql.codegen.wholeStage": "true",
    "spark.sql.codegen.factoryMode": "FALLBACK",
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def shuffled_bytes(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the shuffle write bytes of each stage run in the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    bytes_per_stage = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield bytes_per_stage
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(group_id)
        for stage in tracker.getJobInfo(job).stageIds
    }
    bytes_per_stage += [
        store.lastStageAttempt(stage).shuffleWriteBytes()
        for stage in stages
        if tracker.getStageInfo(stage)
    ]


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, in bytes."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def run_cases_concurrently(
    request, param_name: str, run_case: Callable
) -> dict[Callable, Future]:
    """Call ``run_case`` on the ``param_name`` value of every selected test that uses the requesting fixture.

    Small jobs spend most of their time waiting on stages, so this is much faster than running them sequentially.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        values = dict.fromkeys(test.callspec.params[param_name] for test in tests)
        return {value: pool.submit(run_case, value) for value in values}


def make_feature_names(values: np.ndarray) -> list[str]:
    return [f"f{i}" for i in range(values.shape[1])]


def make_rows(
    spark: SparkSession, values, labels=None, partitions: int = 3, **columns
) -> DataFrame:
    """Build a DataFrame with ``row_id`` (0-based by default), ``label`` and features f0, f1, ...; NaN becomes null."""
    values = np.asarray(values, float)
    data = {"row_id": np.arange(len(values)), **columns}
    if labels is not None:
        data["label"] = np.asarray(labels, np.int32)
    data |= {
        name: pa.array(column, from_pandas=True)
        for name, column in zip(make_feature_names(values), values.T)
    }
    return spark.createDataFrame(pa.table(data)).repartition(partitions)


def make_binary_dataset(
    n: int, n_features: int = 3, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Generate two overlapping classes, about a third positive. The label depends strongly on f0 and weakly on f1."""
    rng = np.random.default_rng(seed)
    values = rng.normal(size=(n, n_features))
    return values, (
        2 * values[:, 0] - 0.7 * values[:, 1] + rng.logistic(size=n) > 1.1
    ).astype(int)


def to_sorted_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(list(sort_cols), ignore_index=True) if sort_cols else pdf


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def assert_tables_equal(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-8
) -> None:
    """Assert equal columns and rows, ignoring row order. Null differs from NaN; floats match within ``tolerance``."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    expected = pa.table(
        {field.name: expected[field.name].cast(field.type) for field in actual.schema}
    )
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                actual_col,
                expected_col,
                rtol=tolerance,
                atol=tolerance,
                err_msg=field.name,
            )
        else:
            assert actual_col.equals(expected_col), f"{field.name} differs"


def list_written_tables(output_dir: Path) -> set[str]:
    """Return the names of the tables in a job's output directory that have a ``_SUCCESS`` marker."""
    return {
        marker.parent.relative_to(output_dir).as_posix()
        for marker in output_dir.rglob("_SUCCESS")
    }


def sizes_differ_by_at_most_one(
    pdf: pd.DataFrame, group_cols: Sequence[str], fold_col: str
) -> bool:
    sizes = pdf.groupby([*group_cols, fold_col]).size()
    sizes = (
        sizes.unstack(fill_value=0).to_numpy() if group_cols else sizes.to_numpy()[None]
    )
    return bool((np.ptp(sizes, axis=1) <= 1).all())
