"""Group near-duplicate documents into classes, using Order MinHash for candidates and banded alignment to verify them.

Texts with the same signature form an LSH bucket, whose pairs are never materialized. Each member is first aligned
with the bucket's most central text, which resolves a group of near duplicates of any size. Buckets whose members
still span several classes are then searched exhaustively, in tiles of bounded size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id, xxhash64

from foldwise.llm.alignment import CandidateText, is_similar, link_similar_classes
from foldwise.llm.components import connected_components
from foldwise.llm.joins import Bitmap, lookup_join
from foldwise.llm.order_minhash import OrderMinHash
from foldwise.llm.texts import (
    DOC_RANK_SQL,
    TEXT_HASH_SQL,
    Words,
    iter_text_chunks,
    compute_text_column,
    flat_map_rows,
)
from foldwise.runtime import broadcast_value, map_batches, materialize

TILE_WORDS = 400_000
_WORD_DTYPE = np.dtype("<u4")
_WORDS_WEIGHT_SQL = "length(words) DIV 64 + 1"


def near_duplicate_classes(
    docs: DataFrame, similarity: float = 0.8, sketch: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return each row's ``doc_id``, the smallest id in its class as ``class_id``, and an ``is_duplicate`` flag.

    Words are runs of letters and digits, ignoring ASCII case. Texts with the same words share a class, while texts
    with no words must be identical to do so. Any other pair is linked if it is a candidate and its word-level edit
    distance is at most 1 - ``similarity`` of the longer text's length. Classes are the resulting connected components.

    Texts are candidates if they share a signature, regardless of bucket size, so whether two texts are linked does
    not depend on the rest of the corpus. Candidate recall is over 90% for pairs at a similarity of exactly 0.8,
    regardless of text length or edit positions, and close to 100% for more similar pairs.

    If different texts share the smallest id, the one with the smallest hash is the original.
    """
    return _assign_duplicate_classes(docs, similarity, sketch).selectExpr(
        "doc_id",
        "original.doc_id AS class_id",
        "(rank, variant) != (original.rank, original.variant) AS is_duplicate",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: float = 0.8, sketch: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep only the original row of each class, once even if that row is repeated in the input."""
    originals = (
        _assign_duplicate_classes(docs, similarity, sketch)
        .select("original.rank", "original.variant")
        .distinct()
    )
    keyed_docs = docs.selectExpr(
        "struct(*) AS row", f"{DOC_RANK_SQL} AS rank", f"{TEXT_HASH_SQL} AS variant"
    )
    return (
        keyed_docs.join(originals, ["rank", "variant"], "left_semi")
        .dropDuplicates(["rank", "variant"])
        .select("row.*")
    )


def _assign_duplicate_classes(
    docs: DataFrame, similarity: float, sketch: OrderMinHash
) -> DataFrame:
    """Return each row's id and text hash, along with those of the ``original`` of its class."""
    rows = docs.selectExpr(
        "doc_id",
        f"{DOC_RANK_SQL} AS rank",
        f"{TEXT_HASH_SQL} AS variant",
        "string(text)",
    )
    sketch_col = compute_text_column(
        docs.sparkSession,
        sketch.sketch,
        "digest binary, n_words long, signatures array<long>",
    )
    sketches = materialize(
        rows.withColumn("sketch", sketch_col).select(
            "doc_id", "rank", "variant", "sketch.*"
        )
    )
    # Collapse all rows with the same words into one graph node.
    nodes = materialize(
        sketches.groupBy("digest", "n_words")
        .agg(
            expr("min(struct(rank, variant, doc_id)) AS original"),
            expr("first(signatures) AS signatures"),
            expr("count(*) AS n_rows"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    members = _build_lsh_buckets(nodes)
    words = _words(
        rows, nodes.join(members.select("node").distinct(), "node", "left_semi")
    )
    roots = connected_components(_link_to_centres(members, words, similarity))
    remaining_links = _find_remaining_links(members, roots, words, similarity)
    roots = connected_components(remaining_links.union(roots.select("node", "root")))

    labeled_nodes = materialize(
        _with_root(nodes.select("node", "digest", "original", "n_rows"), roots)
    )
    classes = labeled_nodes.groupBy("root").agg(
        expr("min(original) AS original"), expr("sum(n_rows) AS size")
    )
    duplicated_nodes = lookup_join(
        labeled_nodes.drop("original"),
        classes.filter("size > 1"),
        ["root"],
        salt="node",
        uses="size",
    )
    duplicated_nodes = duplicated_nodes.select("digest", "original", "n_rows")
    joined = lookup_join(
        sketches.drop("signatures"),
        duplicated_nodes,
        ["digest"],
        "left",
        salt="rank",
        uses="n_rows",
    )
    return joined.withColumn(
        "original", expr("nvl(original, struct(rank, variant, doc_id))")
    )


def _with_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    # Force a sort-merge join: the roots' files compress so well that Spark could otherwise broadcast millions of rows.
    return rows.join(roots.hint("merge"), "node", "left").withColumn(
        "root", expr("nvl(root, node)")
    )


def _build_lsh_buckets(nodes: DataFrame) -> DataFrame:
    """Return one row per ``node`` and shared ``signature``, with the ``centre`` of that signature's bucket."""
    entries = nodes.selectExpr("node", "explode(signatures) AS signature")
    bucket_sizes = (
        entries.groupBy("signature").agg(expr("count(*) AS size")).filter("size > 1")
    )
    members = materialize(
        lookup_join(entries, bucket_sizes, ["signature"], salt="node", uses="size")
        .withColumn("centrality", F.sum("size").over(Window.partitionBy("node")))
        .select("signature", "node", "centrality")
    )
    centre_col = expr("max_by(node, struct(centrality, node)) AS centre")
    centres = members.groupBy("signature").agg(centre_col, expr("count(*) AS size"))
    return materialize(
        lookup_join(
            members.drop("centrality"), centres, ["signature"], salt="node", uses="size"
        )
    )


def _words(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the ``words`` of the given nodes as 32-bit hashes. Other texts are filtered out before any shuffle."""
    node_keys = materialize(
        nodes.selectExpr("node", "original.rank", "original.variant")
    )
    key_filter = broadcast_value(
        rows.sparkSession, Bitmap.of(node_keys, "xxhash64(rank, variant)")
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(key_filter.value.passing(batch["key"].to_numpy()))
            word_hashes = []
            for words in map(Words, iter_text_chunks(batch["text"])):
                word_hashes += [
                    hashes.tobytes()
                    for hashes in np.split(
                        words.hashes.astype(_WORD_DTYPE), words.bounds[1:]
                    )[:-1]
                ]
            yield batch.select(["rank", "variant"]).append_column(
                "words", pa.array(word_hashes, pa.binary())
            )

    keyed_rows = rows.withColumn("key", xxhash64("rank", "variant"))
    tokenized = map_batches(
        keyed_rows, tokenize, "rank long, variant long, words binary"
    ).dropDuplicates(["rank", "variant"])
    return materialize(
        tokenized.join(node_keys, ["rank", "variant"]).select("node", "words")
    )


def _link_to_centres(
    members: DataFrame, words: DataFrame, similarity: float
) -> DataFrame:
    def verify_pair(
        node: int, centre: int, words: bytes, own_words: bytes
    ) -> Iterator[dict]:
        if is_similar(
            np.frombuffer(own_words, _WORD_DTYPE),
            np.frombuffer(words, _WORD_DTYPE),
            similarity,
        ):
            yield {"a": node, "b": centre}

    pairs = materialize(
        members.filter("node != centre").select("node", "centre").distinct()
    )
    centres = words.withColumnRenamed("node", "centre").join(
        pairs.groupBy("centre").count(), "centre"
    )
    pairs = pairs.join(words.withColumnRenamed("words", "own_words"), "node")
    pairs = lookup_join(
        pairs, centres, ["centre"], salt="node", uses="count", weight=_WORDS_WEIGHT_SQL
    )
    return flat_map_rows(pairs.drop("count"), verify_pair, "a long, b long")


def _find_remaining_links(
    members: DataFrame, roots: DataFrame, words: DataFrame, similarity: float
) -> DataFrame:
    """Find links between bucket members that are still in different classes after linking to the centres.

    Unresolved buckets whose centres share a class (their ``home``) are searched together, so a text is shuffled once
    for all of them. Texts outside that class are hashed into the first blocks, and texts inside it into the remaining
    ones. A tile is a pair of blocks, at least one of which holds texts from outside the class.
    """
    labeled_members = materialize(_with_root(members.filter("size > 2"), roots))
    non_centre_root_sql = "if(node = centre, NULL, root)"
    unresolved_buckets = (
        labeled_members.groupBy("signature", "size")
        .agg(
            expr("min(if(node = centre, root, NULL)) AS home"),
            expr(f"min({non_centre_root_sql}) < max({non_centre_root_sql}) AS is_open"),
        )
        .filter("is_open")
    )
    candidates = materialize(
        lookup_join(
            labeled_members.filter("node != centre").drop("size"),
            unresolved_buckets,
            ["signature"],
            salt="node",
            uses="size",
        )
        .groupBy("home", "node", "root")
        .agg(expr("collect_list(signature) AS signatures"))
        .join(words, "node")
    )
    load_sql = f"(length(words) DIV {_WORD_DTYPE.itemsize} + 100) / {TILE_WORDS}"
    block_counts = candidates.groupBy("home").agg(
        expr(f"ceil(sum(if(root != home, {load_sql}, 0))) AS n_outer"),
        expr(f"ceil(sum(if(root = home, {load_sql}, 0))) AS n_inner"),
        expr("count(*) AS size"),
    )
    block_sql = "if(root != home, pmod(xxhash64(node), n_outer), n_outer + pmod(xxhash64(node), n_inner))"
    tiles = (
        lookup_join(candidates, block_counts, ["home"], salt="node", uses="size")
        .withColumn("block", expr(block_sql))
        .withColumn(
            "other",
            expr("explode(sequence(0, n_outer + if(root != home, n_inner, 0) - 1))"),
        )
        .selectExpr(
            "home",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
            "block",
            *CandidateText._fields,
        )
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        rows = sorted(tile.to_pylist(), key=lambda row: row["block"])
        texts = [
            CandidateText(
                row["root"],
                np.frombuffer(row["words"], _WORD_DTYPE),
                frozenset(row["signatures"]),
            )
            for row in rows
        ]
        n_low, n_high = (
            sum(row["block"] == row[side] for row in rows) for side in ("low", "high")
        )
        links = np.array(
            list(link_similar_classes(texts, n_low, len(rows) - n_high, similarity)),
            np.int64,
        ).reshape(-1, 2)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return tiles.groupBy("home", "low", "high").applyInArrow(
        search_tile, "a long, b long"
    )
