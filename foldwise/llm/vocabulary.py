"""Assign word ids in descending order of corpus frequency, and encode documents with those ids.

The vocabulary grows with the corpus, so it is kept as a DataFrame. Documents are tokenized in blocks, and each block
looks up only its distinct words, in one bundle per hash slice of the vocabulary. A word is therefore shuffled at most
once per block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldwise.functions import arrays
from foldwise.llm.bundles import (
    BUNDLE_SCHEMA,
    bundled,
    xor_delta_encode,
    repartition_by_group,
    map_large_rows,
    unpack_bundles,
    reuse_freed_memory,
    xor_delta_decode,
)
from foldwise.llm.hashing import sizes_to_offsets
from foldwise.llm.texts import NON_WHITESPACE_TABLE, Words, iter_text_chunks
from foldwise.runtime import get_parallelism, map_batches

TOKENS_PER_BLOCK = 1 << 21
WORDS_PER_SLICE = 1 << 20
# Sentinel for the end-of-document token among the 64-bit word hashes.
END = 0
# Number of low bits that ``monotonically_increasing_id`` uses for the row number within a partition.
_ROW_BITS = 33

_DOCUMENTS_SCHEMA = "block bigint, doc_ids array<bigint>, is_training array<boolean>, sizes array<bigint>"
_WORDS_SCHEMA = f"{_DOCUMENTS_SCHEMA}, tokens {BUNDLE_SCHEMA}, words {BUNDLE_SCHEMA}"
_IDS_SCHEMA = f"{_DOCUMENTS_SCHEMA}, tokens {BUNDLE_SCHEMA}, ids {BUNDLE_SCHEMA}"


def build_word_blocks(docs: DataFrame, is_training: Column) -> DataFrame:
    """Group whole documents into blocks, each with its distinct ``words`` and their counts in the training documents.

    Texts are split on ASCII whitespace, and ASCII letters are lowercased. One `END` token is appended to each document.
    """
    schema = StructType.fromDDL(_WORDS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        reuse_freed_memory()
        for block_idx, chunks in enumerate(_iter_document_blocks(batches)):
            metadata, sizes, hashes = zip(*chunks)
            metadata = pa.Table.from_batches(metadata)
            sizes = np.concatenate(sizes)
            dict_encoded = pa.array(np.concatenate(hashes)).dictionary_encode()
            training_mask = arrays.column(metadata, "trains")
            tokens = dict_encoded.indices.to_numpy()
            words = dict_encoded.dictionary.to_numpy()
            order = np.argsort(-np.bincount(tokens))
            block = {
                "block": block_idx << 32 | TaskContext.get().partitionId(),
                "doc_ids": metadata["doc_id"].to_pylist(),
                "is_training": training_mask,
                "sizes": sizes,
                "tokens": bundled(np.argsort(order).take(tokens)),
                "words": bundled(
                    words[order],
                    np.bincount(
                        tokens[training_mask.repeat(sizes)], minlength=len(words)
                    )[order],
                ),
            }
            yield pa.RecordBatch.from_pylist([block], arrow_schema)

    columns = (
        col("doc_id").cast("bigint"),
        coalesce(is_training, lit(False)),
        col("text").cast("string"),
    )
    return map_batches(
        docs.select(*columns).toDF("doc_id", "trains", "text"),
        tokenize_partition,
        schema,
    )


def _iter_document_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Yield each block as a list of chunks: (document ids and training flags, token counts, token hashes)."""
    chunks, n_tokens = [], 0
    for batch in batches:
        metadata = pa.concat_batches([batch.select(["doc_id", "trains"])])
        start = 0
        for texts in filter(None, iter_text_chunks(batch["text"])):
            words = Words(texts, NON_WHITESPACE_TABLE)
            hashes = np.insert(words.hashes.view(np.int64), words.bounds[1:], END)
            chunks.append((metadata.slice(start, len(texts)), words.counts + 1, hashes))
            start = start + len(texts)
            n_tokens = n_tokens + len(hashes)
            if n_tokens >= TOKENS_PER_BLOCK:
                yield chunks
                chunks, n_tokens = [], 0
    if chunks:
        yield chunks


class Spelled(NamedTuple):
    """A block encoded as word ids: its sorted distinct ``ids``, each token's index into them, and the document lengths."""

    ids: np.ndarray
    tokens: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, row: dict) -> "Spelled":
        return cls(
            xor_delta_decode(unpack_bundles(row["ids"])[0]),
            unpack_bundles(row["tokens"])[0],
            np.array(row["sizes"]),
        )

    def trigrams(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the trigram ending at each token, as three arrays. Documents are left-padded with two end tokens."""
        end_token = self.tokens[-1]
        doc_starts = sizes_to_offsets(self.sizes)[:-1]
        first = np.roll(self.tokens, 2)
        middle = np.roll(self.tokens, 1)
        first[doc_starts] = end_token
        return first, middle, self.tokens

    def per_document(self, token_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(token_values, sizes_to_offsets(self.sizes)[:-1])


@dataclass(frozen=True)
class WordFrequencies:
    """Run-length encoded word counts: the distinct ``counts`` in descending order, and the ``first_ids`` of their runs.

    The last count is 0, for the id shared by all unknown words. N tokens have at most sqrt(2 N) distinct counts.
    """

    counts: np.ndarray
    first_ids: np.ndarray

    @property
    def unknown_id(self) -> int:
        """The out-of-vocabulary id: one past the last known id, and so equal to the vocabulary size."""
        return int(self.first_ids[-1])

    @property
    def n_tokens(self) -> int:
        return int(self.counts[:-1] @ np.diff(self.first_ids))

    def of(self, ids: np.ndarray) -> np.ndarray:
        return self.counts.take(self.first_ids.searchsorted(ids, "right") - 1)

    def probabilities(self, ids: np.ndarray, pseudocount: float) -> np.ndarray:
        """Return unigram probabilities, smoothed by adding ``pseudocount`` to every count, including the unknown id's."""
        return (self.of(ids) + pseudocount) / (
            self.n_tokens + pseudocount * (self.unknown_id + 1)
        )


@dataclass(frozen=True)
class Vocabulary:
    """A lookup ``table`` that maps each known ``word`` hash to its ``id``."""

    table: DataFrame
    frequencies: WordFrequencies

    @classmethod
    def write(cls, blocks: DataFrame, path: str) -> "Vocabulary":
        """Count the training words in the output of `build_word_blocks` and write the vocabulary to ``path``."""

        def count_words(word_lists: pa.Table) -> pa.Table:
            words, counts, _ = unpack_bundles(*word_lists["bundle"].to_pylist())
            words, word_idx = np.unique(words, return_inverse=True)
            return pa.table(
                {"word": words, "n": np.bincount(word_idx, counts).astype(np.int64)}
            )

        counts_df = _group_words_by_slice(blocks, 0)[0].applyInArrow(
            count_words, "word bigint, n bigint"
        )
        sorted_df = counts_df.where("n > 0").orderBy(desc("n"), "word")
        sorted_df.withColumn("place", monotonically_increasing_id()).write.parquet(
            path, compression="zstd"
        )
        return cls.read(blocks.sparkSession, path)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Vocabulary":
        stored_df = spark.read.schema("word bigint, n bigint, place bigint").parquet(
            path
        )
        stored_df = stored_df.withColumn(
            "part", expr(f"int(shiftright(place, {_ROW_BITS}))")
        )
        partition_ids, word_counts, n_words = (
            column.to_numpy()
            for column in stored_df.groupBy("part", "n").count().toArrow().columns
        )
        negated_counts, ranks = np.unique(-word_counts, return_inverse=True)
        first_ids, partition_offsets = (
            sizes_to_offsets(np.bincount(keys, n_words).astype(np.int64))
            for keys in (ranks, partition_ids)
        )
        offsets_sql = f"cast(split('{','.join(map(str, partition_offsets))}', ',') AS array<bigint>)"
        table = stored_df.selectExpr(
            "word", f"{offsets_sql}[part] + place % {1 << _ROW_BITS} AS id"
        )
        return cls(table, WordFrequencies(np.r_[-negated_counts, 0], first_ids))

    def spell(self, blocks: DataFrame) -> DataFrame:
        """Encode the output of `build_word_blocks` with word ids, as rows that `Spelled.of` can read."""
        unknown_id = self.frequencies.unknown_id
        lookup_schema = f"asker bigint, bundle {BUNDLE_SCHEMA}"
        lookup_arrow_schema, block_arrow_schema = (
            to_arrow_schema(StructType.fromDDL(ddl))
            for ddl in (lookup_schema, _IDS_SCHEMA)
        )

        def look_up_ids(word_lists: pa.Table, vocab_slice: pa.Table) -> pa.Table:
            if not (rows := word_lists.to_pylist()):
                return lookup_arrow_schema.empty_table()
            words, _, positions = unpack_bundles(*(row["bundle"] for row in rows))
            unique_words, word_idx = np.unique(
                np.r_[words, arrays.column(vocab_slice, "word")], return_inverse=True
            )
            ids = np.full(len(unique_words), unknown_id)
            ids[word_idx[len(words) :]] = arrays.column(vocab_slice, "id")
            ids = ids[word_idx[: len(words)]]
            split_points = np.cumsum([row["bundle"]["size"] for row in rows])[:-1]
            id_bundles = map(
                bundled, np.split(positions, split_points), np.split(ids, split_points)
            )
            return pa.table(
                [word_lists["block"], list(id_bundles)], schema=lookup_arrow_schema
            )

        def encode_block(block: pa.Table, lookups: pa.Table) -> pa.Table:
            (row,), (positions, ids) = block.to_pylist(), unpack_bundles(
                *lookups["bundle"].to_pylist()
            )
            ids, inverse = np.unique(ids[positions.argsort()], return_inverse=True)
            encoded = {
                "tokens": bundled(inverse.take(*unpack_bundles(row["tokens"]))),
                "ids": bundled(xor_delta_encode(ids)),
            }
            return pa.Table.from_pylist([row | encoded], block_arrow_schema)

        words_by_slice, n_slices = _group_words_by_slice(blocks, unknown_id)
        vocab_df = repartition_by_group(
            self.table.withColumn("slice", expr(f"int(pmod(word, {n_slices}))")),
            "slice",
            n_slices,
        )
        lookups_by_block = (
            words_by_slice.cogroup(vocab_df.groupBy("slice"))
            .applyInArrow(look_up_ids, lookup_schema)
            .groupBy("asker")
        )
        return (
            blocks.drop("words")
            .groupBy("block")
            .cogroup(lookups_by_block)
            .applyInArrow(encode_block, _IDS_SCHEMA)
        )


def _group_words_by_slice(
    blocks: DataFrame, vocab_size: int
) -> tuple[GroupedData, int]:
    """Hash-partition each block's words, counts and positions by ``slice``, and return the groups and the slice count.

    Slices are sized so that one fits in a task's memory along with its share of ``vocab_size`` additional words.
    """
    n_block_words = blocks.selectExpr("nvl(sum(words.size), 0)").first()[0]
    n_slices = max(
        get_parallelism(blocks.sparkSession),
        (n_block_words + vocab_size) // WORDS_PER_SLICE,
    )

    def split_by_slice(rows: Iterator[dict]) -> Iterator[list[dict]]:
        for row in rows:
            words, counts = unpack_bundles(row["words"])
            yield [
                {
                    "slice": slice_id,
                    "block": row["block"],
                    "bundle": bundled(words[positions], counts[positions], positions),
                }
                for slice_id, positions in arrays.groups(
                    (words % n_slices).astype(np.min_scalar_type(n_slices))
                )
            ]

    word_lists_df = map_large_rows(
        blocks.select("block", "words"),
        split_by_slice,
        f"slice int, block bigint, bundle {BUNDLE_SCHEMA}",
    )
    return (
        repartition_by_group(word_lists_df, "slice", n_slices).groupBy("slice"),
        n_slices,
    )
