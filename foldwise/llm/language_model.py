"""An unpruned word trigram model, stored as size-bounded Elias-Fano tries on shared storage.

Trigrams are sharded by their middle word, so each shard has all the counts needed for smoothing and all the entries
needed for backoff. A word too frequent for one shard has its trigrams spread over a square grid of shards, keyed by
their first and last word, and partial counts are aggregated along each row and column of the grid.

During scoring, a block of documents sends each shard its trigrams in one bundle and receives one total cost per
document. Each task opens at most one trie at a time, and the model is never broadcast.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, replace
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from foldwise.files import create_file, qualify_path
from foldwise.functions import arrays
from foldwise.llm.bundles import (
    BUNDLE_SCHEMA,
    bundled,
    xor_delta_encode,
    repartition_by_group,
    map_large_rows,
    unpack_bundles,
    xor_delta_decode,
)
from foldwise.llm.hashing import sizes_to_offsets, find_run_starts
from foldwise.llm.ngram_trie import Nodes, Trie
from foldwise.llm.scratch import write_scratch_table, shuffles_released, temporary_table
from foldwise.llm.smoothing import Tally, TrigramCounts
from foldwise.llm.storage import claim_folder, memory_map_file, publish
from foldwise.llm.vocabulary import (
    WordFrequencies,
    Spelled,
    Vocabulary,
    build_word_blocks,
)
from foldwise.runtime import broadcast_value, get_parallelism

SHARD_TOKENS = 1 << 21
# Small corpora use smaller shards, down to this size, so that every core gets a shard.
MIN_SHARD_TOKENS = 1 << 16
# A bundle this many times larger than its block's average is split and scored by several tasks to limit skew.
BUNDLE_SKEW_FACTOR = 4
MIN_RECORDS_TO_SPLIT = 1 << 10

MIDDLES, BIGRAMS, CONTEXTS, TRIGRAMS = range(4)
_COUNTS_SCHEMA = f"shard int, level int, bundle {BUNDLE_SCHEMA}"
_SETTINGS_FILE = "settings.json"


@dataclass(frozen=True)
class LanguageModelSettings:
    """``discount`` is the Kneser-Ney discount, ``prior`` is added to every word count, and probabilities are quantized
    to ``steps`` levels per factor of ten. ``shard_tokens`` only controls sharding and does not affect scores.
    """

    discount: float = 0.75
    prior: float = 0.1
    steps: int = 32
    shard_tokens: int = SHARD_TOKENS

    def __post_init__(self):
        if (
            not 0 < self.discount <= 1
            or min(self.prior, self.steps, self.shard_tokens) <= 0
        ):
            raise ValueError(
                f"{self} needs a discount above 0 and at most 1, and positive other values"
            )


class ShardLayout:
    """Maps trigrams to shards and shards to files, and provides the unigram fallback cost of a word."""

    def __init__(
        self, folder: str, frequencies: WordFrequencies, settings: LanguageModelSettings
    ):
        self.folder = folder
        self.frequencies = frequencies
        self.settings = settings
        n_frequent = frequencies.first_ids[
            np.count_nonzero(2 * frequencies.counts > settings.shard_tokens)
        ]
        counts = frequencies.of(np.arange(n_frequent))
        sides = np.ceil(np.sqrt(2 * counts / settings.shard_tokens)).astype(np.int64)
        # The grids of the frequent words come first. All other words are assigned round-robin to the remaining shards.
        self.origins = sizes_to_offsets(sides**2)
        self.sides = np.r_[sides, 1]
        self.n_dealt = max(
            1, -(-(frequencies.n_tokens - int(counts.sum())) // settings.shard_tokens)
        )
        self.size = int(self.origins[-1]) + self.n_dealt

    def of(
        self, ids: np.ndarray, first: np.ndarray, middle: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        """Return the shard of each trigram, given its words as indices into ``ids``."""
        grid_idx = np.minimum(ids, len(self.sides) - 1)
        shard = (self.origins[grid_idx] + (ids - grid_idx) % self.n_dealt).take(middle)
        frequent = np.flatnonzero(shard < self.origins[-1])
        side = self.sides[ids[middle[frequent]]]
        shard[frequent] += (
            ids[first[frequent]] % side * side + ids[last[frequent]] % side
        )
        return shard.astype(np.min_scalar_type(self.size))

    def square(self, shard: int) -> tuple[int, range, range, range]:
        """Return a grid shard's middle word and the shard ranges of its grid, its column and its row."""
        word = int(self.origins.searchsorted(shard, "right")) - 1
        grid = range(self.origins[word], self.origins[word + 1])
        side = self.sides[word]
        row, column = divmod(shard - grid.start, side)
        return word, grid, grid[column::side], grid[row * side : (row + 1) * side]

    def address(self, shard: int) -> str:
        return f"{self.folder}/trie-{shard:07d}.bin"

    def unigram(self, ids: np.ndarray) -> np.ndarray:
        return self.frequencies.probabilities(ids, self.settings.prior)

    def cost(self, probabilities: np.ndarray) -> np.ndarray:
        return np.rint(-self.settings.steps * np.log10(probabilities)).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """A trigram model persisted on shared storage."""

    vocabulary: Vocabulary
    shards: Broadcast[ShardLayout]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load the model that `train_language_model` wrote to ``folder``."""
        folder = qualify_path(spark, folder)
        settings = LanguageModelSettings(
            **json.loads(memory_map_file(f"{folder}/{_SETTINGS_FILE}").to_pybytes())
        )
        vocabulary = Vocabulary.read(spark, f"{folder}/vocabulary")
        return cls(
            vocabulary,
            broadcast_value(
                spark, ShardLayout(folder, vocabulary.frequencies, settings)
            ),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``n_tokens``, the number of them seen in training (``n_known``), and two log10
        probabilities: ``base_score`` from unigram counts only, and ``score`` from the full model.

        A null or empty text has one token, the end marker. Rows are scored independently, regardless of id or length.
        """
        with shuffles_released(docs.sparkSession), temporary_table(
            build_word_blocks(docs, lit(False)), "words"
        ) as blocks:
            return _score(
                write_scratch_table(self.vocabulary.spell(blocks), "spelled"),
                self.shards,
            )


class TrainingResult(NamedTuple):
    """A trained model and the lazily evaluated `LanguageModel.score` of all input documents."""

    model: LanguageModel
    scores: DataFrame


def train_language_model(
    docs: DataFrame,
    folder: str,
    is_training: Column | str = "true",
    settings: LanguageModelSettings = LanguageModelSettings(),
) -> TrainingResult:
    """Train a model on the documents matching ``is_training`` and write it to a new ``folder``.

    Text is split on ASCII whitespace, A to Z are lowercased, and each document gets one end marker. Words are
    identified by 64-bit hashes. Null text is treated as empty, and duplicate rows are each counted. With no training
    documents, every token is unknown and has probability 1. Extra columns are only used to evaluate ``is_training``.
    """
    spark = docs.sparkSession
    folder = claim_folder(spark, folder)
    training_filter = expr(is_training) if isinstance(is_training, str) else is_training
    with shuffles_released(spark):
        with temporary_table(
            build_word_blocks(docs, training_filter), "words"
        ) as blocks:
            vocabulary = Vocabulary.write(blocks, f"{folder}/vocabulary")
            encoded_blocks = write_scratch_table(vocabulary.spell(blocks), "spelled")
        tokens_per_core = max(
            MIN_SHARD_TOKENS, vocabulary.frequencies.n_tokens // get_parallelism(spark)
        )
        settings = replace(
            settings, shard_tokens=min(settings.shard_tokens, tokens_per_core)
        )
        shards = broadcast_value(
            spark, ShardLayout(folder, vocabulary.frequencies, settings)
        )
        _write_tries(encoded_blocks, shards)
    create_file(
        spark, f"{folder}/{_SETTINGS_FILE}", json.dumps(asdict(settings)).encode()
    )
    return TrainingResult(
        LanguageModel(vocabulary, shards), _score(encoded_blocks, shards)
    )


def _partition_by_shard(
    bundles: DataFrame, n_groups: int, partition_sql: str = "shard"
) -> DataFrame:
    keyed = bundles.withColumn("slot", expr(f"int(({partition_sql}) % {n_groups})"))
    return (
        repartition_by_group(keyed, "slot", n_groups)
        .drop("slot")
        .sortWithinPartitions(*bundles.columns[:2])
    )


def _count_trigrams(
    encoded_blocks: DataFrame, shards: Broadcast[ShardLayout], *, only_squares: bool
) -> DataFrame:
    """Count the distinct training trigrams in each block, returning one bundle per block and shard."""

    def count_per_block(rows: Iterator[dict]) -> Iterator[list[dict]]:
        for row in rows:
            block = Spelled.of(row)
            first, middle, last = block.trigrams()
            is_counted = np.repeat(row["is_training"], block.sizes)
            if only_squares:
                is_counted &= middle < block.ids.searchsorted(
                    len(shards.value.sides) - 1
                )
            contexts, context_idx = Nodes.of(middle[is_counted], first[is_counted])
            codes, counts = np.unique(
                context_idx * len(block.ids) + last[is_counted], return_counts=True
            )
            context_idx, last = np.divmod(codes, len(block.ids))
            word_indices = contexts.key[context_idx], contexts.parent[context_idx], last
            first, middle, last = (block.ids.take(idx) for idx in word_indices)
            yield [
                _build_counts_row(
                    shard,
                    TRIGRAMS,
                    xor_delta_encode(first[idx]),
                    xor_delta_encode(middle[idx]),
                    last[idx],
                    counts[idx],
                )
                for shard, idx in arrays.groups(
                    shards.value.of(block.ids, *word_indices)
                )
            ]

    return map_large_rows(
        encoded_blocks.drop("doc_ids"), count_per_block, _COUNTS_SCHEMA
    )


def _build_counts_row(shard: int, level: int, *fields: np.ndarray) -> dict:
    return {"shard": shard, "level": level, "bundle": bundled(*fields)}


def _merge_trigram_counts(rows: Iterable[dict]) -> TrigramCounts:
    bundles = [bundled(*np.zeros((4, 0), np.int64)), *(row["bundle"] for row in rows)]
    first, middle, last, count = unpack_bundles(*bundles)
    for start, end in pairwise(
        sizes_to_offsets([bundle["size"] for bundle in bundles])
    ):
        first[start:end], middle[start:end] = xor_delta_decode(
            first[start:end]
        ), xor_delta_decode(middle[start:end])
    return TrigramCounts.of(first, middle, last, count)


def _merge_tallies(rows: Iterable[dict]) -> Tally:
    keys, totals, distinct_counts = unpack_bundles(
        bundled(*np.zeros((3, 0), np.int64)), *(row["bundle"] for row in rows)
    )
    return Tally.of(*Nodes.of(0, keys), totals, distinct_counts)


def _compute_square_tallies(
    encoded_blocks: DataFrame, shards: Broadcast[ShardLayout]
) -> DataFrame:
    """Return each grid shard's middle, bigram and context tallies, aggregated over the whole grid."""

    def emit_partial_tallies(rows: Iterator[dict]) -> Iterator[list[dict]]:
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            counts, (_, _, column, row) = _merge_trigram_counts(
                shard_rows
            ), shards.value.square(shard)
            partials = (column[0], BIGRAMS, counts.bigrams), (
                row[0],
                CONTEXTS,
                counts.contexts,
            )
            yield [
                _build_counts_row(lead_shard, level, tally.nodes.key, *tally[1:])
                for lead_shard, level, tally in partials
            ]

    def aggregate_tallies(rows: Iterator[dict]) -> Iterator[list[dict]]:
        for (lead_shard, level), level_rows in groupby(
            rows, itemgetter("shard", "level")
        ):
            tally, (word, grid, column, row) = _merge_tallies(
                level_rows
            ), shards.value.square(lead_shard)
            totals_row = _build_counts_row(
                lead_shard, level, tally.nodes.key, *tally[1:]
            )
            yield [
                totals_row | {"shard": shard}
                for shard in (column if level == BIGRAMS else row)
            ]
            if level == BIGRAMS:
                totals_row = _build_counts_row(
                    lead_shard,
                    MIDDLES,
                    *np.array([[word], [tally.total.sum()], [len(tally.total)]]),
                )
                yield [totals_row | {"shard": shard} for shard in grid]

    n_shards = int(shards.value.origins[-1])
    bundles = _count_trigrams(encoded_blocks, shards, only_squares=True)
    for stage in (emit_partial_tallies, aggregate_tallies):
        bundles = map_large_rows(
            _partition_by_shard(bundles, n_shards), stage, _COUNTS_SCHEMA
        )
    return bundles


def _write_tries(encoded_blocks: DataFrame, shards: Broadcast[ShardLayout]) -> None:
    def write_shards(rows: Iterator[dict]) -> Iterator[list[dict]]:
        layout = shards.value
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            rows_by_level = {
                level: list(level_rows)
                for level, level_rows in groupby(shard_rows, itemgetter("level"))
            }
            counts = _merge_trigram_counts(rows_by_level.pop(TRIGRAMS, ()))
            if rows_by_level:
                counts = counts.among(
                    *(
                        _merge_tallies(rows_by_level.get(level, ()))
                        for level in (MIDDLES, BIGRAMS, CONTEXTS)
                    )
                )
            smoothed = counts.smoothed(layout.unigram, layout.settings.discount)
            with publish(layout.address(shard)) as file:
                file.write(
                    Trie.encode(
                        [(nodes, layout.cost(values)) for nodes, values in smoothed]
                    )
                )
            yield [{"shard": shard}]

    bundles = _count_trigrams(encoded_blocks, shards, only_squares=False)
    bundles = (
        bundles.union(_compute_square_tallies(encoded_blocks, shards))
        if shards.value.origins[-1]
        else bundles
    )
    written_shards = map_large_rows(
        _partition_by_shard(bundles, shards.value.size), write_shards, "shard int"
    )
    written_shards.write.format("noop").mode("append").save()


def _score(encoded_blocks: DataFrame, shards: Broadcast[ShardLayout]) -> DataFrame:
    def compute_unigram_stats(rows: Iterator[dict]) -> Iterator[list[dict]]:
        for row in rows:
            block, layout = Spelled.of(row), shards.value
            unigram_probs = layout.unigram(block.ids)
            is_known = (block.ids < layout.frequencies.unknown_id).take(block.tokens)
            token_stats = {
                "n_known": is_known.astype(np.int64),
                "base_score": np.log10(unigram_probs).take(block.tokens),
                # A token that follows an unknown word has no trie entry, so it gets its unigram cost here.
                "cost": layout.cost(unigram_probs).take(block.tokens)
                * ~np.roll(is_known, 1),
            }
            yield [
                row
                | {
                    name: block.per_document(values)
                    for name, values in token_stats.items()
                }
            ]

    def combine_costs(block_stats: pa.Table, trie_costs: pa.Table) -> pa.Table:
        doc_id, n_tokens, n_known, base_score, cost = (
            column[0].values for column in block_stats.columns[1:]
        )
        cost = cost.to_numpy().copy()
        for bundle in trie_costs["bundle"].to_pylist():
            encoded_doc_idx, costs = unpack_bundles(bundle)
            cost[xor_delta_decode(encoded_doc_idx)] += costs
        counts = {"doc_id": doc_id, "n_tokens": n_tokens, "n_known": n_known}
        return pa.table(
            counts
            | {"base_score": base_score, "score": -cost / shards.value.settings.steps}
        )

    stats_schema = "sizes array<bigint>, n_known array<bigint>, base_score array<double>, cost array<bigint>"
    unigram_stats = map_large_rows(
        encoded_blocks.drop("is_training"),
        compute_unigram_stats,
        f"block bigint, doc_ids array<bigint>, {stats_schema}",
    )
    cogrouped = unigram_stats.groupBy("block").cogroup(
        _compute_trie_costs(encoded_blocks, shards).groupBy("block")
    )
    return cogrouped.applyInArrow(
        combine_costs,
        "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double",
    )


def _compute_trie_costs(
    encoded_blocks: DataFrame, shards: Broadcast[ShardLayout]
) -> DataFrame:
    """Return, per ``block`` and shard, a ``bundle`` of the documents with trigrams in that shard and their costs."""
    n_shards = shards.value.size
    n_tokens = encoded_blocks.selectExpr("nvl(sum(tokens.size), 0)").first()[0]
    # When the input is larger than the training corpus, spread each trie's lookups over several tasks (lanes).
    n_lanes = max(1, round(n_tokens / (n_shards * shards.value.settings.shard_tokens)))

    def build_queries(rows: Iterator[dict]) -> Iterator[list[dict]]:
        for row in rows:
            block, queries = Spelled.of(row), []
            word_indices = block.trigrams()
            lookup_idx = np.flatnonzero(
                (block.ids < shards.value.frequencies.unknown_id).take(word_indices[1])
            )
            doc_idx = np.repeat(np.arange(len(block.sizes)), block.sizes)
            max_bundle_size = max(
                MIN_RECORDS_TO_SPLIT, BUNDLE_SKEW_FACTOR * len(lookup_idx) // n_shards
            )
            for shard, group in arrays.groups(
                shards.value.of(block.ids, *word_indices)[lookup_idx]
            ):
                for chunk_idx, chunk in enumerate(
                    lookup_idx[group[part]]
                    for part in arrays.chunk_slices(len(group), max_bundle_size)
                ):
                    bundle = bundled(
                        xor_delta_encode(doc_idx[chunk]),
                        *(block.ids.take(idx[chunk]) for idx in word_indices),
                    )
                    lane = chunk_idx * n_lanes + row["block"] % n_lanes
                    queries.append(
                        {
                            "shard": shard,
                            "block": row["block"],
                            "lane": lane,
                            "bundle": bundle,
                        }
                    )
            yield queries

    def look_up_costs(rows: Iterator[dict]) -> Iterator[list[dict]]:
        layout = shards.value
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            trie = Trie(np.frombuffer(memory_map_file(layout.address(shard)), "<u8"))
            for queries in _batch_by_record_count(shard_rows, SHARD_TOKENS // 2):
                encoded_doc_idx, first, middle, last = unpack_bundles(
                    *(row["bundle"] for row in queries)
                )
                costs = trie.costs(
                    first, middle, last, lambda ids: layout.cost(layout.unigram(ids))
                )
                offsets = np.cumsum([row["bundle"]["size"] for row in queries])[:-1]
                yield list(
                    map(
                        _build_costs_row,
                        queries,
                        np.split(encoded_doc_idx, offsets),
                        np.split(costs, offsets),
                    )
                )

    schema = f"shard int, block bigint, lane bigint, bundle {BUNDLE_SCHEMA}"
    query_bundles = map_large_rows(
        encoded_blocks.drop("doc_ids", "is_training"), build_queries, schema
    )
    partitioned = _partition_by_shard(
        query_bundles,
        n_shards * n_lanes,
        f"shard + lane * {n_shards} + lane DIV {n_lanes}",
    )
    return map_large_rows(
        partitioned, look_up_costs, f"block bigint, bundle {BUNDLE_SCHEMA}"
    )


def _build_costs_row(question: dict, bits: np.ndarray, costs: np.ndarray) -> dict:
    starts = find_run_starts(doc_idx := xor_delta_decode(bits))
    return {
        "block": question["block"],
        "bundle": bundled(
            xor_delta_encode(doc_idx[starts]), np.add.reduceat(costs, starts)
        ),
    }


def _batch_by_record_count(
    rows: Iterable[dict], n_records: int
) -> Iterator[list[dict]]:
    """Yield batches of consecutive rows whose bundles total about ``n_records`` records."""
    batch, n_buffered = [], 0
    for row in rows:
        if n_buffered >= n_records:
            yield batch
            batch, n_buffered = [], 0
        batch.append(row)
        n_buffered += row["bundle"]["size"]
    yield batch
