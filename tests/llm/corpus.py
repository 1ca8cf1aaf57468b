"""Small synthetic corpora and shared test helpers."""

import os
import random
from collections import Counter
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from foldwise.sources.tables import create_small_df

SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu é ñ".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "rank",
    "variant",
    "host",
    "kept",
    "n_words",
    "count",
    "hit",
    "lines",
    "block",
    "_salt",
    "a.b",
)


def prose(seed: int | str, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def perturb_text(text: str, fraction: float, seed: int) -> str:
    """Randomly replace, drop or duplicate approximately the given fraction of words."""
    rng = random.Random(seed)
    edits = (
        lambda word: prose(rng.random(), 1),
        lambda word: "",
        lambda word: f"{word} {word}",
    )
    return " ".join(
        rng.choice(edits)(word) if rng.random() < fraction else word
        for word in text.split(" ")
    )


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return documents with nulls, empty and very long texts, duplicate rows and duplicate ids."""
    multiline_text = "\n".join(prose(seed, 12) for seed in range(900, 905))
    return [
        (-3, None),
        (-2, ""),
        (-1, " \n\t\n"),
        (1000, multiline_text),
        (1000, multiline_text),
        (1000, prose("other", 30)),
        (None, multiline_text),
        (None, prose("nameless", 40)),
        (None, None),
        (1001, "\n".join(prose(seed, 50) for seed in range(2000, 3700))),
        (1002, "a" * 3000 + "b"),
        (
            1003,
            "\x00\x00 漢字 😀\u00a0x\u2028y İ <|endoftext|> \x7f a\x7fb\r\n\r\n" * 9,
        ),
        (2**62, "?!"),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a three-partition documents DataFrame with extra columns that collide with internal column names."""
    return with_conflicting_columns(
        create_small_df(spark, rows, f"doc_id long, text string{extra_schema}")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    ).repartition(3)


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def rank(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def runs(positions: Iterable[int]) -> list[tuple[int, int]]:
    positions = set(positions)
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )


def plain(value: object) -> object:
    if isinstance(value, tuple | list):
        return tuple(map(plain, value))
    return bytes(value) if isinstance(value, bytearray) else value


def assert_rows(actual_df: DataFrame, expected_rows: Iterable[tuple]) -> None:
    actual = Counter(map(plain, actual_df.collect()))
    expected = Counter(map(plain, expected_rows))
    assert (
        actual == expected
    ), f"unexpected: {str(list(actual - expected))[:600]}; missing: {str(list(expected - actual))[:600]}"
