"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last preserve
the columns of ``documents``, including extra columns with any name. Every stage processes texts of any length without
truncation and returns an empty result for an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from foldwise.llm.decontamination import drop_contaminated
from foldwise.llm.lines import drop_repeated_lines
from foldwise.llm.near_duplicates import drop_near_duplicates
from foldwise.llm.packing import tokenize_and_split, pack_pieces
from foldwise.llm.quality import drop_low_quality
from foldwise.llm.queries import TOKENIZER_FILE
from foldwise.llm.tokens import tokenizer_path
from foldwise.runtime import scratch_path, spread
from foldwise.sources.tables import read_table

# Minimum fraction of a document's text that must overlap with earlier documents for it to count as a duplicate.
SIMILARITY_THRESHOLD = 0.8


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or come from a rejected source.

    Null and empty texts fail. A null source is never rejected, and duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(spread(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line spans, and drop near duplicates that this would reduce to a stub.

    A null text is kept as an empty string. Null ids sort last, different texts with the same id are ordered by hash,
    and identical rows are not deduplicated against each other.
    """
    n_chars = length("text").cast(docs.schema["n_chars"].dataType)
    return drop_repeated_lines(docs, copy_share=SIMILARITY_THRESHOLD).withColumn(
        "n_chars", n_chars
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates.

    Identical rows are reduced to one. Null ids sort last, ties are broken by the smaller text hash, and null and empty
    texts form one cluster.
    """
    return drop_near_duplicates(spread(docs), SIMILARITY_THRESHOLD)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Only the text is checked: documents without words are kept, and duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(spread(docs), read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of token ``ids``, each with a checksum and a position in a 2,048-token sequence.

    A null or empty text yields one chunk with the end token. Every row is packed, including duplicates and null ids.
    """
    chunks_df = tokenize_and_split(
        spread(docs), tokenizer_path(TOKENIZER_FILE), end_id=0
    )
    return pack_pieces(chunks_df).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each result is written to shared scratch storage and read by the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
