"""Small synthetic tables covering the edge cases their schemas allow.

They contain nulls, NaN, infinities, invalid labels, a constant feature, an all-missing feature, one row duplicated
across a third of a table, heavily tied scores, single-class folds and deliberately malformed export lines.
"""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from foldwise.layout import FEATURES
from foldwise.operators.summaries import SUMMARY_STAT_COLUMNS

NAN, INF = float("nan"), float("inf")
START = datetime(2024, 3, 30, 22, tzinfo=UTC)
INT = pa.int32()
LONG = pa.int64()
DOUBLE = pa.float64()
TEXT = pa.string()
TIME = pa.timestamp("us", "UTC")
SCREENING_COLUMN_TYPES = {
    name: DOUBLE if name in ("bmi", "pedigree") else INT
    for name in (*FEATURES, "outcome")
}
HEADER = ",".join(SCREENING_COLUMN_TYPES)
VALID_LINE = "2,120,70,0,,31.5,0.4,33,1"


def _sample_with_edge_cases(
    rng: np.random.Generator, default, *edge_cases, rate: float = 0.15
):
    return edge_cases[rng.integers(len(edge_cases))] if rng.random() < rate else default


def _make_measurements(rng: np.random.Generator, n: int) -> list[tuple]:
    rows = [
        (
            _sample_with_edge_cases(rng, int(rng.integers(0, 6)), None),
            _sample_with_edge_cases(
                rng, int(rng.integers(70, 200)), 0, None, 1700, -90
            ),
            _sample_with_edge_cases(rng, 72, 0, None),
            _sample_with_edge_cases(rng, 0, None),
            _sample_with_edge_cases(rng, int(rng.integers(20, 300)), 0, None, rate=0.5),
            _sample_with_edge_cases(
                rng, round(rng.uniform(18, 50), 1), 0.0, -0.0, NAN, INF, None
            ),
            _sample_with_edge_cases(
                rng, round(rng.uniform(0.1, 2), 3), 0.0, NAN, -INF, None
            ),
            _sample_with_edge_cases(rng, int(rng.integers(21, 80)), 0, None),
            _sample_with_edge_cases(
                rng, int(rng.random() < 0.35), None, -1, 2, rate=0.1
            ),
        )
        for _ in range(n)
    ]
    rows[::3] = [
        (1, 110, 72, 0, 0, 30.0, 0.5, 30, int(rng.random() < 0.35)) for _ in rows[::3]
    ]
    rows[1], rows[2] = (None,) * 8 + (1,), (None,) * 9
    return rows


def _make_export_lines() -> list[tuple]:
    lines = [
        VALID_LINE,
        VALID_LINE + "\r",
        " 0 , -0 ,0.0,NaN,007,-3.25, ,0, 0 \r",
        ",,,,,,,,1",
        None,
        "",
        " \r",
        ",",
        VALID_LINE + "\n",
        VALID_LINE + ",",
        "1,2,3",
        HEADER,
        "2,1 20,70,0,,31.5,0.4,33,1",
        "2,1e2,70,0,,.5,0.4,33,1",
        "2,\N{ARABIC-INDIC DIGIT THREE},70,0,,31.5,0.4,33,1",
        "2,nan,70,0,,31.5,0.4,33,1",
        "2,\t9,70,0,,31.5,0.4,33,1",
        VALID_LINE + ".0",
        VALID_LINE[:-1],
        VALID_LINE[:-1] + "2",
        VALID_LINE * 5_000,
        " " * 50_000 + VALID_LINE,
    ]
    headers = [
        HEADER,
        "\N{BYTE ORDER MARK}" + HEADER.title().replace(",", " , ") + "\r",
        HEADER + ",notes",
        HEADER.replace("k", "\N{KELVIN SIGN}"),
        HEADER.replace(",", ";"),
        "a,a,OUTCOME",
        ",",
        "",
        None,
        VALID_LINE,
    ]
    files = [dict(enumerate([header, *lines], start=1)) for header in headers]
    files += [
        {2: VALID_LINE},
        {1: HEADER},
        {4: None},
        {1: HEADER, 7: VALID_LINE, 25_000: VALID_LINE, 10**12: VALID_LINE},
    ]
    rows = [
        (file_id, line_no, START, line)
        for file_id, file in enumerate(files)
        for line_no, line in file.items()
    ]
    return rows[::-1] + rows[::4]


def _make_fold_scores(rng: np.random.Generator) -> list[tuple]:
    rows = []
    for run_id, n_folds, fold_size, decimals in [
        (1, 3, 70, 6),
        (2, 5, 25, 1),
        (3, 2, 12, 0),
        (4, 3, 1, 3),
        (9, 2, 33, 2),
    ]:
        for fold in range(1, n_folds + 1):
            for screening_id in rng.choice(170, fold_size, replace=False).tolist():
                label = {(2, 1): 0, (2, 2): 1}.get(
                    (run_id, fold), int(rng.random() < 0.35)
                )
                score = round(
                    float(np.clip(rng.normal(0.35 + 0.25 * label, 0.25), 0, 1)),
                    decimals,
                )
                values = (
                    _sample_with_edge_cases(rng, label, None, 2, rate=0.05),
                    _sample_with_edge_cases(rng, score, None, NAN, INF, rate=0.05),
                    _sample_with_edge_cases(rng, 4 * score - 2, None, NAN),
                    _sample_with_edge_cases(rng, int(score > 0.5), None, 0, 1, 7),
                )
                rows.append((run_id, fold, screening_id, *values, START))
    rows += [(5, 1, 1, 0, 0.2, 1.0, 0, START), (6, 1, 1, None, None, None, None, START)]
    return rows + rows[::5] + rows[:1] * 200


def _make_search_trials(rng: np.random.Generator) -> list[tuple]:
    rows = []
    for search_id, outer_fold, candidate, inner_fold in np.ndindex(3, 2, 8, 3):
        metrics = [
            _sample_with_edge_cases(
                rng, int(rng.integers(6, 8)) / 10, None, NAN, INF, rate=0.06
            )
            for _ in range(5)
        ]
        if search_id == 1:
            metrics[-1] = None
        if rng.random() < (0.15 if search_id == 2 else 0.95):
            rows.append(
                (
                    search_id,
                    outer_fold,
                    candidate,
                    inner_fold,
                    "KNN",
                    _sample_with_edge_cases(rng, f'{{"k": {candidate}}}', "é", "Z"),
                    *metrics,
                )
            )
    return rows + rows[::7]


def _make_forest_nodes(rng: np.random.Generator) -> list[tuple]:
    typical_values = dict(zip(FEATURES, (2, 110, 72, 20, 100, 30, 0.5, 35)))
    rows = []

    def build_subtree(
        tree_no: int, node_ids: list[int], depth: int
    ) -> tuple[int, np.ndarray]:
        node_no = node_ids.pop()
        if depth == 0 or (node_no and rng.random() < 0.2):
            weights = rng.permutation(
                [
                    _sample_with_edge_cases(rng, rng.uniform(1, 9), 0.0),
                    rng.uniform(1, 9),
                ]
            )
            rows.append((tree_no, node_no, -1, -1, "", 0.0, False, 1, *weights))
            return node_no, weights
        (left, left_weights), (right, right_weights) = build_subtree(
            tree_no, node_ids, depth - 1
        ), build_subtree(tree_no, node_ids, depth - 1)
        feature = FEATURES[rng.choice([0, 1, 1, 1, 3, 4, 5, 5, 7])]
        threshold = typical_values[feature] * _sample_with_edge_cases(
            rng, rng.uniform(0.7, 1.4), 1.0
        )
        rows.append(
            (
                tree_no,
                node_no,
                left,
                right,
                feature,
                threshold,
                rng.random() < 0.5,
                2,
                *left_weights + right_weights,
            )
        )
        return node_no, left_weights + right_weights

    for tree_no, depth in [(3, 4), (7, 0), (8, 7), (20, 2)]:
        build_subtree(tree_no, [*rng.permutation(np.arange(1, 999)).tolist(), 0], depth)
    return rows


def write_edge_case_tables(output_dir: Path) -> None:
    rng = np.random.default_rng(7)

    def write_table(name: str, columns: dict, rows: list[tuple]) -> None:
        table = pa.Table.from_pylist(
            [dict(zip(columns, row, strict=True)) for row in rows], pa.schema(columns)
        )
        pq.write_table(table, output_dir / f"{name}.parquet")

    def random_timestamp() -> datetime:
        return START + timedelta(hours=int(rng.integers(0, 60)))

    write_table(
        "screenings",
        {
            "screening_id": LONG,
            "site_id": LONG,
            "taken_at": TIME,
            **SCREENING_COLUMN_TYPES,
        },
        [
            (
                i,
                _sample_with_edge_cases(rng, 1, None, 2, 3, i, rate=0.6),
                _sample_with_edge_cases(
                    rng, random_timestamp(), None, START.replace(1969)
                ),
                *row,
            )
            for i, row in enumerate(_make_measurements(rng, 150))
        ],
    )
    write_table(
        "cohort",
        {"subject_id": LONG, **SCREENING_COLUMN_TYPES},
        [(50 - 7 * i, *row) for i, row in enumerate(_make_measurements(rng, 90))],
    )
    write_table(
        "referrals",
        {"referral_id": LONG, **SCREENING_COLUMN_TYPES},
        [(i, *row) for i, row in enumerate(_make_measurements(rng, 30))],
    )
    write_table(
        "export_lines",
        {"file_id": LONG, "line_no": LONG, "exported_at": TIME, "line": TEXT},
        _make_export_lines(),
    )
    model_names = [
        "SVC",
        ' a "quoted", multi-line\r\nnamé\\ ',
        "SVC ",
        "",
        "LogisticRegression",
        "RandomForest_CV",
    ]
    write_table(
        "cv_runs",
        {"run_id": LONG, "model": TEXT},
        list(enumerate(model_names, start=1)),
    )
    write_table(
        "fold_scores",
        {
            "run_id": LONG,
            "fold": INT,
            "screening_id": LONG,
            "label": INT,
            "score": DOUBLE,
            "margin": DOUBLE,
        }
        | {"prediction": INT, "logged_at": TIME},
        _make_fold_scores(rng),
    )
    write_table(
        "search_trials",
        {
            "search_id": LONG,
            "outer_fold": INT,
            "candidate_no": INT,
            "inner_fold": INT,
            "model": TEXT,
            "params": TEXT,
        }
        | {
            f"test_{name}": DOUBLE
            for name in ("accuracy", "precision", "recall", "f1", "roc_auc")
        },
        _make_search_trials(rng),
    )
    write_table(
        "metric_summaries",
        {"summary_id": LONG, "study_id": LONG, "model": TEXT, "written_at": TIME}
        | dict.fromkeys(SUMMARY_STAT_COLUMNS, DOUBLE),
        [
            (
                i,
                i % 3,
                _sample_with_edge_cases(rng, "SVC", None, *model_names, rate=0.6),
                _sample_with_edge_cases(rng, random_timestamp(), START.replace(2025)),
            )
            + tuple(
                _sample_with_edge_cases(rng, rng.random(), None, NAN, INF)
                for _ in SUMMARY_STAT_COLUMNS
            )
            for i in range(70)
        ],
    )
    write_table(
        "linear_terms",
        {"run_id": LONG, "fold": INT, "feature": TEXT}
        | dict.fromkeys(("fill", "center", "spread", "weight", "intercept"), DOUBLE),
        [
            (
                run_id,
                fold,
                name,
                *rng.uniform(20, 90, 3),
                _sample_with_edge_cases(rng, rng.normal(), 0.0, rate=0.4),
                run_id - fold / 2,
            )
            for run_id, fold in [(1, 1), (1, 2), (1, 3), (2, 2), (4, 1), (77, 1)]
            for name in FEATURES[::-1]
        ],
    )
    write_table(
        "forest_nodes",
        dict.fromkeys(("tree_no", "node_no", "left_no", "right_no"), INT)
        | {
            "feature": TEXT,
            "threshold": DOUBLE,
            "missing_left": pa.bool_(),
            "n_samples": LONG,
        }
        | {"weight_0": DOUBLE, "weight_1": DOUBLE},
        _make_forest_nodes(rng),
    )
    write_table(
        "baselines",
        {"baseline_id": LONG, "weight": DOUBLE} | dict.fromkeys(FEATURES, DOUBLE),
        [
            (1, 3.0, 1, 110, 72, 20, 90, 30, 0.5, 30),
            (2, 0.5, 4, 160, 80, 30, 200, 41, 0.9, 55),
        ],
    )
