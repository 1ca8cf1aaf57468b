"""Pack tokenized documents into sequences of a fixed capacity.

Only the length histogram is collected to the driver, where it is used to build a packing plan. Each piece is then
joined to its slot in the plan by its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from foldwise.functions.values import quoted
from foldwise.llm.hashing import expand
from foldwise.llm.patterns import Pack, plan_packs
from foldwise.llm.texts import iter_text_chunks
from foldwise.llm.tokens import encoder_for, broadcast_tokenizer
from foldwise.operators.ordering import RangedOrder
from foldwise.runtime import map_batches, materialize
from foldwise.sources.tables import create_small_df

_SLOTS_SCHEMA = "slot_length long, first_rank long, end_rank long, copies long, first_sequence long, first_offset long"


def tokenize_and_split(
    docs_df: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each row with ``tokenizer_file``, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, the zero-based ``piece`` index, the piece's ``start`` in the document, its ``length``, and its
    ``ids`` as little-endian 32-bit integers. An empty text yields one piece containing only ``end_id``.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs_df.sparkSession, tokenizer_file)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for texts in iter_text_chunks(batch["text"]):
                ids, bounds = encoder_for(tokenizer_broadcast.value).encode(
                    texts, end_id
                )
                text_idx, piece_idx = expand(-(-np.diff(bounds) // capacity))
                piece_starts = bounds[text_idx] + piece_idx * capacity
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(row_offset + text_idx),
                        "piece": piece_idx.astype(np.int32),
                        "start": piece_idx * capacity,
                        "length": np.diff(piece_starts, append=len(ids)),
                        "ids": [
                            piece_ids.tobytes()
                            for piece_ids in np.split(ids, piece_starts[1:])
                        ],
                    }
                )
                row_offset += len(texts)

    input_df = docs_df.selectExpr("bigint(doc_id)", "string(text)")
    return map_batches(
        input_df,
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces_df: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence, replacing any columns with those names.

    Sequences are numbered from 0 and filled contiguously. Rows of equal ``length`` are interchangeable and are assigned
    to slots by a hash of their columns. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    spark, pieces_df = pieces_df.sparkSession, pieces_df.drop("sequence_id", "offset")
    hashable_cols = ", ".join(
        quoted(name) for name, dtype in pieces_df.dtypes if "map<" not in dtype
    )
    materialized_df = materialize(
        pieces_df.selectExpr(
            "struct(*) AS row", "bigint(length)", f"xxhash64({hashable_cols}) AS row_id"
        )
    )
    valid_length = expr(f"if(length BETWEEN 1 AND {capacity}, length, NULL)")
    histogram = dict(materialized_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    # Safe to broadcast: the plan's size depends only on the capacity.
    slots_df = broadcast(
        create_small_df(
            spark, _iter_slots(plan_packs(histogram, capacity)), _SLOTS_SCHEMA
        )
    )

    ranked_df = RangedOrder.shuffled(
        materialized_df, ["length"], 0, "packing"
    ).running_sums(materialized_df, {"pieces": "1"})
    join_condition = "length = slot_length AND pieces_so_far > first_rank AND pieces_so_far <= end_rank"
    relative_rank = "(pieces_so_far - 1 - first_rank)"
    return ranked_df.join(slots_df, expr(join_condition)).selectExpr(
        "row.*",
        f"first_sequence + {relative_rank} DIV copies AS sequence_id",
        f"first_offset + {relative_rank} % copies * length AS offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with the concatenated ``ids`` and the ``offsets`` and ``doc_ids`` of its pieces."""
    sorted_parts = expr(
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS parts"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (head, ids) -> concat(head, ids)) AS ids",
            "parts.offset AS offsets",
            "parts.doc_id AS doc_ids",
        )
    )


def _iter_slots(packs: list[Pack]) -> Iterator[tuple[int, ...]]:
    """Yield a ``_SLOTS_SCHEMA`` row for each length in each pack, with its rank range and first sequence and offset."""
    assigned_counts, sequence_id = Counter(), 0
    for pack in packs:
        offset = 0
        for length, copies in pack.contents:
            first_rank = assigned_counts[length]
            assigned_counts[length] += copies * pack.repeats
            yield length, first_rank, assigned_counts[
                length
            ], copies, sequence_id, offset
            offset += copies * length
        sequence_id += pack.repeats
