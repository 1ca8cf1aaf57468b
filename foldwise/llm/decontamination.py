"""Find benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The fingerprint of a window of words is the minimum hash of its k-grams. Adjacent windows usually share a fingerprint,
so each text has few of them, yet two texts that share a window are guaranteed to share its fingerprint.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from foldwise.llm.hashing import (
    sizes_to_offsets,
    hash_windows,
    find_run_starts,
    sliding_minimum,
)
from foldwise.llm.joins import Bitmap, lookup_join
from foldwise.llm.spans import runs_sql
from foldwise.llm.texts import Words, compute_text_column, to_list_array, records
from foldwise.runtime import broadcast_value, materialize

# Each fingerprint is stored with the hashes of the consecutive windows that selected it; the first begins at ``start``.
_WINNOWED = "n_words long, prints array<struct<fingerprint: long, start: long, length: long, windows: array<long>>>"
_WINDOW_JOIN_KEYS = ["fingerprint", "window"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    gram: int = 6,
    of_items: Sequence[str] = ("item_ids",),
) -> DataFrame:
    """Return each document's ``n_words``, matched word count, maximal matched ``spans`` and matching ``item_ids``.

    ``benchmark`` has the columns ``item_id`` and ``text``. Words are runs of ASCII letters, digits and non-ASCII
    characters, compared ignoring ASCII case. A word matches if it is part of ``window`` consecutive words that also
    occur in an item, or of a full match of a shorter item. Items without words match nothing, and an item with a null
    id matches but is not listed. The k-gram length ``gram`` affects only performance.

    ``of_items`` can specify other SQL expressions over ``item_ids`` to return instead. They are evaluated once for all
    documents that match the same items, so a phrase shared by many items and documents costs O(items + documents)
    rather than O(items * documents).
    """
    winnowed_docs, item_windows = _winnow_inputs(
        docs, col("doc_id"), benchmark, window, gram
    )
    # Identify the items containing a window by a hash of their ids, so each window is one row regardless of item count.
    item_set_hash = expr("bit_xor(xxhash64(item_id)) AS item_set")
    windows = materialize(item_windows.groupBy(*_WINDOW_JOIN_KEYS).agg(item_set_hash))
    matches = materialize(
        _extend_matches(winnowed_docs, windows).withColumn(
            "combination", xxhash64("item_sets")
        )
    )

    representative_windows = (
        windows.groupBy("item_set")
        .agg(F.min(struct(*_WINDOW_JOIN_KEYS)).alias("one"))
        .select("item_set", "one.*")
    )
    set_members = (
        item_windows.join(representative_windows, _WINDOW_JOIN_KEYS)
        .groupBy("item_set")
        .agg(collect_list("item_id").alias("item_ids"))
    )
    combinations = matches.dropDuplicates(["combination"]).selectExpr(
        "combination", "explode(item_sets) AS item_set"
    )
    combination_items = lookup_join(
        combinations,
        set_members,
        ["item_set"],
        salt="combination",
        weight="size(item_ids) DIV 8 + 1",
    )
    merged_ids = expr(
        "sort_array(array_distinct(flatten(collect_list(item_ids)))) AS item_ids"
    )
    items_struct = expr(f"struct({', '.join(of_items)})")
    items_lookup = (
        combination_items.groupBy("combination")
        .agg(merged_ids)
        .select("combination", items_struct.alias("items"))
    )
    weight = "length(string(items)) DIV 64 + 1"
    matches = lookup_join(
        matches.drop("item_sets"),
        items_lookup,
        ["combination"],
        salt="row_no",
        weight=weight,
    )

    # Nearly all documents have no candidate fingerprint, and those are never shuffled.
    candidate_docs = (
        winnowed_docs.filter("size(prints) > 0")
        .drop("prints")
        .join(matches, "row_no", "left")
    )
    all_docs = candidate_docs.unionByName(
        winnowed_docs.filter("size(prints) = 0").drop("prints"),
        allowMissingColumns=True,
    )
    defaults = {
        "hit": expr("nvl(hit, array())"),
        "item_ids": array().cast(set_members.schema["item_ids"].dataType),
    }
    all_docs = all_docs.withColumns(defaults).withColumn(
        "items", coalesce("items", items_struct)
    )
    return all_docs.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit)) AS n_hit",
        f"{runs_sql('hit')} AS spans",
        "items.*",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 6
) -> DataFrame:
    """Return the rows with no ``find_contamination`` match. Intermediate results store digests, not the texts."""
    digest = expr("unhex(md5(nvl(string(text), ''))) AS digest")
    winnowed_docs, item_windows = _winnow_inputs(docs, digest, benchmark, window, gram)
    matches = _extend_matches(
        winnowed_docs,
        item_windows.select(*_WINDOW_JOIN_KEYS, lit(0).alias("item_set")).distinct(),
    )
    contaminated_digests = (
        winnowed_docs.filter("size(prints) > 0")
        .join(matches, "row_no", "left_semi")
        .groupBy("digest")
        .count()
    )
    flagged_docs = lookup_join(
        docs.select(struct("*").alias("row"), digest),
        contaminated_digests,
        ["digest"],
        "left",
        salt="row.doc_id",
    )
    return flagged_docs.filter("count IS NULL").select("row.*")


def _winnow_inputs(
    docs: DataFrame, key: Column, benchmark: DataFrame, window: int, gram: int
) -> list[DataFrame]:
    """Return each document's key, ``row_no``, ``n_words`` and candidate ``prints``, and each item's distinct windows."""
    if min(window, gram) < 1:
        raise ValueError("windows and k-grams need at least one word")
    spark = docs.sparkSession
    winnowed = compute_text_column(
        spark, lambda texts: _winnow_items(Words(texts), window, gram), _WINNOWED
    )
    item_fingerprints = materialize(
        benchmark.select("item_id", inline(winnowed["prints"]))
    )
    lengths = sorted(item_fingerprints.agg(collect_set("length")).first()[0]) or [
        window
    ]
    bloom_filter_bc = broadcast_value(
        spark, Bitmap.of(item_fingerprints, "fingerprint")
    )

    winnowed = compute_text_column(
        spark,
        lambda texts: _winnow_documents(
            Words(texts), lengths, gram, bloom_filter_bc.value
        ),
        _WINNOWED,
    )
    numbered_docs = docs.select(key, winnowed.alias("winnowed")).withColumn(
        "row_no", monotonically_increasing_id()
    )
    return [
        materialize(numbered_docs.select("*", "winnowed.*").drop("winnowed")),
        item_fingerprints.selectExpr(
            "item_id", "fingerprint", "explode(windows) AS window"
        ).distinct(),
    ]


def _extend_matches(winnowed_docs: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Join on fingerprint, extend each match to the full windows around it, and merge the matches per document.

    The benchmark side has one row per window, so neither join fans out the document rows.
    """
    fingerprints = winnowed_docs.select("row_no", inline("prints"))
    matched_fingerprints = lookup_join(
        fingerprints,
        item_windows.select("fingerprint").distinct(),
        ["fingerprint"],
        salt="row_no",
    )
    windows = matched_fingerprints.selectExpr(
        "row_no",
        "fingerprint",
        "start",
        "length",
        "posexplode(windows) AS (step, window)",
    )
    word_positions_sql = "sequence(start + step, start + step + length - 1)"
    return (
        lookup_join(windows, item_windows, _WINDOW_JOIN_KEYS, salt="row_no")
        .groupBy("row_no")
        .agg(
            expr(
                f"sort_array(array_distinct(flatten(collect_set({word_positions_sql})))) AS hit"
            ),
            expr("sort_array(collect_set(item_set)) AS item_sets"),
        )
    )


def _winnow_items(words: Words, window: int, gram: int) -> pa.StructArray:
    window_lengths = np.clip(words.counts, 1, window)
    runs = []
    for length in np.unique(window_lengths):
        starts, fingerprints = _compute_fingerprints(words, length, gram)
        has_length = window_lengths[words.text_no[starts]] == length
        runs.append(
            _collapse_fingerprint_runs(
                words, length, starts[has_length], fingerprints[has_length]
            )
        )
    return _group_by_text(words, runs)


def _winnow_documents(
    words: Words, lengths: Sequence[int], gram: int, bloom_filter: Bitmap
) -> pa.StructArray:
    runs = []
    for length in lengths:
        starts, fingerprints = _compute_fingerprints(words, length, gram)
        candidates = bloom_filter.passing(fingerprints)
        runs.append(
            _collapse_fingerprint_runs(
                words, length, starts[candidates], fingerprints[candidates]
            )
        )
    return _group_by_text(words, runs)


def _compute_fingerprints(
    words: Words, length: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and fingerprint of every window of ``length`` words."""
    gram = min(gram, length)
    starts = words.window_starts(length)
    return (
        starts,
        sliding_minimum(hash_windows(words.hashes, gram), length - gram + 1)[starts],
    )


def _collapse_fingerprint_runs(
    words: Words, length: int, starts: np.ndarray, fingerprints: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the text index and a single record for each run of consecutive windows with the same fingerprint."""
    run_starts = find_run_starts(
        fingerprints, starts - np.arange(len(starts)), words.text_no[starts]
    )
    text_indices = words.text_no[starts[run_starts]]
    return text_indices, records(
        fingerprint=fingerprints[run_starts].view(np.int64),
        start=starts[run_starts] - words.bounds[text_indices],
        length=np.full(len(run_starts), length),
        windows=to_list_array(
            np.append(run_starts, len(starts)),
            hash_windows(words.hashes, length)[starts].view(np.int64),
        ),
    )


def _group_by_text(
    words: Words, runs: list[tuple[np.ndarray, pa.Array]]
) -> pa.StructArray:
    index_arrays, fingerprint_arrays = zip(*runs)
    text_indices = np.concatenate(index_arrays)
    offsets = sizes_to_offsets(np.bincount(text_indices, minlength=len(words.counts)))
    return records(
        n_words=words.counts,
        prints=to_list_array(
            offsets, pa.concat_arrays(fingerprint_arrays).take(np.argsort(text_indices))
        ),
    )
