"""Mine (anchor, positive, hard negative) triplets for training embedding models.

Rows are partitioned into shards of bounded size, regardless of label skew. Each task bulk-loads one shard into an
R-tree and queries it with one block of anchors, and only the top-k rows per anchor are shuffled downstream. The search
is exact. Bounding boxes prune well for low-dimensional or clustered vectors; in the worst case every score is computed.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    desc,
    expr,
    monotonically_increasing_id,
    row_number,
)

from foldwise.functions import arrays
from foldwise.limits import TASK_ROWS
from foldwise.llm.rtree import HIGHEST, LOWEST, QueryBatch, RTree
from foldwise.llm.vectors import (
    IS_FINITE_SQL,
    NULL_ID_SENTINEL,
    VECTOR_RANK_SQL,
    quantize_embeddings,
    get_max_dimension,
)
from foldwise.operators.tiles import tiled_cogroup
from foldwise.runtime import get_parallelism, materialize, get_shuffle_partitions

# The per-task row limit assumes vectors of up to this many components. Longer vectors count as more than one row.
COMPONENTS_PER_ROW = 64
_CANDIDATES_SCHEMA = "anchor bigint, slot int, score bigint, id bigint"


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column | str,
    *,
    n_positives: int = 5,
    n_negatives: int = 3,
    window: tuple[float, float] = (0.5, 0.95),
    scale: int = 256,
) -> DataFrame:
    """For each anchor-positive pair, find negatives that score within a given fraction of the positive's score.

    A row's score is the inner product of its quantized point ``floor(scale * embedding)`` with the anchor's. Rows are
    ranked by descending score, then ascending id. The positives are the top ``n_positives`` rows with the anchor's
    ``label`` and a different ``vec_id``. Each positive's negatives are the top ``n_negatives`` rows with a different
    label whose score is between ``window[0]`` and ``window[1]`` times the positive's (inclusive, in exact arithmetic);
    a positive that scores below zero has none. Returns ``anchor_id``, ``positive_id``, a 1-based ``rank``,
    ``negative_id`` and the two scores.

    Rows with a null label, a null vector or a null or non-finite component are excluded. Shorter vectors are
    zero-padded. Duplicate rows are counted separately, including as anchors, and null ids rank last. Other columns
    are only visible to ``is_anchor``, and empty input gives an empty result. Components too large for 64-bit scores
    raise an error.
    """
    shares = tuple(Fraction(str(bound)) for bound in window)
    if min(n_positives, n_negatives) < 1 or not 0 <= shares[0] < shares[1]:
        raise ValueError(
            "there must be room for a positive and a negative, and the window must rise from 0 or more"
        )
    columns = f"{VECTOR_RANK_SQL} AS id", "label", "embedding"
    valid_df = vectors.filter(f"label IS NOT NULL AND {IS_FINITE_SQL}")
    rows = valid_df.selectExpr(*columns)
    anchors = materialize(
        valid_df.filter(is_anchor).selectExpr(
            "monotonically_increasing_id() AS anchor", *columns
        )
    )

    positives = _select_top_k(
        _search(anchors, rows, scale, n_positives, None), n_positives
    )
    positives_by_anchor = positives.groupBy("anchor").agg(
        expr("sort_array(collect_list(struct(rank, id, score))) AS positives")
    )
    anchors = materialize(anchors.join(positives_by_anchor, "anchor"))
    # Pad missing positives with a score of -1, whose score window is empty.
    padded_scores_sql = (
        f"slice(positives.score || array_repeat(-1L, {n_positives}), 1, {n_positives})"
    )
    queries = anchors.withColumn("positive_scores", expr(padded_scores_sql)).drop(
        "positives"
    )
    negatives = _select_top_k(
        _search(queries, rows, scale, n_negatives, shares), n_negatives
    )
    return negatives.join(
        anchors.selectExpr("anchor", "id AS anchor_id", "positives"), "anchor"
    ).selectExpr(
        f"nullif(anchor_id, {NULL_ID_SENTINEL}L) AS anchor_id",
        f"nullif(positives[slot].id, {NULL_ID_SENTINEL}L) AS positive_id",
        "rank",
        f"nullif(id, {NULL_ID_SENTINEL}L) AS negative_id",
        "positives[slot].score AS positive_score",
        "score AS negative_score",
    )


def _search(
    anchors: DataFrame,
    rows: DataFrame,
    scale: int,
    k: int,
    shares: tuple[Fraction, ...] | None,
) -> DataFrame:
    """Return each shard's top-k rows per ``anchor`` and ``slot``: positives, or negatives if ``shares`` is given."""
    spark = rows.sparkSession
    # The search for positives is restricted to rows in the same label hash bucket.
    group = expr(
        "0"
        if shares
        else f"int(pmod(xxhash64(label), {get_shuffle_partitions(spark)}))"
    )
    anchors = anchors.withColumn("group", group)
    rows = rows.withColumn("group", group)
    weight_sql = f"greatest(1, size(embedding) / {COMPONENTS_PER_ROW})"
    weights_df = anchors.selectExpr(
        "group", f"{weight_sql} AS asking", "0 AS held"
    ).union(rows.selectExpr("group", "0", weight_sql))
    group_loads = (
        weights_df.groupBy("group")
        .agg(ceil(F.sum("asking")), ceil(F.sum("held")))
        .collect()
    )
    max_task_rows = TASK_ROWS.of(spark)
    shard_rows = min(
        max_task_rows,
        1 + sum(row_load for _, _, row_load in group_loads) // get_parallelism(spark),
    )
    tiles = {
        group: (-(-anchor_load // max_task_rows), -(-row_load // shard_rows))
        for group, anchor_load, row_load in group_loads
        if anchor_load
    }
    search_fn = partial(_search_shard, scale=scale, k=k, shares=shares)
    # The row position distinguishes duplicates. Sorting ensures that a retried task sees the rows in the same order.
    salted_df = rows.sortWithinPartitions("id", "label", "embedding").withColumn(
        "place", monotonically_increasing_id()
    )
    return tiled_cogroup(
        anchors,
        salted_df,
        "group",
        tiles,
        ("anchor", "place"),
        search_fn,
        _CANDIDATES_SCHEMA,
    )


def _search_shard(
    anchors: pa.Table,
    rows: pa.Table,
    scale: int,
    k: int,
    shares: tuple[Fraction, ...] | None,
) -> pa.Table:
    if not rows.num_rows:
        return pa.table(
            {
                "anchor": np.int64([]),
                "slot": np.int32([]),
                "score": np.int64([]),
                "id": np.int64([]),
            }
        )
    dimensions = get_max_dimension(anchors["embedding"], rows["embedding"])
    shard_labels = pc.unique(rows["label"])

    def to_arrays(table: pa.Table) -> tuple[np.ndarray, ...]:
        label_codes = pc.index_in(table["label"], shard_labels).fill_null(-1).to_numpy()
        return (
            quantize_embeddings(table["embedding"], scale, dimensions),
            arrays.column(table, "id"),
            label_codes,
        )

    queries = QueryBatch(*to_arrays(anchors), *_compute_score_windows(anchors, shares))
    top_k = RTree(*to_arrays(rows)).search(queries, k, same_label=not shares)
    anchor_index, slot, _ = match_indices = np.nonzero(top_k.scores > LOWEST)
    match_columns = {
        "slot": slot.astype(np.int32),
        "score": top_k.scores[match_indices],
        "id": top_k.ids[match_indices],
    }
    return pa.table(
        {"anchor": arrays.column(anchors, "anchor")[anchor_index]} | match_columns
    )


def _compute_score_windows(
    anchors: pa.Table, shares: tuple[Fraction, ...] | None
) -> tuple[np.ndarray, ...]:
    """Return each anchor's minimum and maximum score: ``shares`` times each positive's score, or unbounded if None."""
    if not shares:
        return np.full((len(anchors), 1), LOWEST + 1), np.full(
            (len(anchors), 1), HIGHEST
        )
    scores = (
        pc.list_flatten(anchors["positive_scores"])
        .to_numpy()
        .reshape(len(anchors), -1)
        .astype(object)
    )
    min_ratio, max_ratio = shares
    bounds = (
        -(-scores * min_ratio.numerator // min_ratio.denominator),
        scores * max_ratio.numerator // max_ratio.denominator,
    )
    return tuple(bound.clip(LOWEST + 1, HIGHEST).astype(np.int64) for bound in bounds)


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the top-k rows per ``anchor`` and ``slot``. Spark also applies this limit before the shuffle."""
    rank = row_number().over(
        Window.partitionBy("anchor", "slot").orderBy(desc("score"), "id")
    )
    return candidates.withColumn("rank", rank).filter(f"rank <= {k}")
