"""Queries that run the corpus operators on full tables. Each takes a session and a directory of ``<table>.parquet`` files."""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, crc32

from foldwise.llm.clustering import cluster_vectors
from foldwise.llm.decontamination import find_contamination
from foldwise.llm.language_model import train_language_model
from foldwise.llm.lines import dedup_lines
from foldwise.llm.near_duplicates import near_duplicate_classes
from foldwise.llm.packing import tokenize_and_split, pack_pieces
from foldwise.llm.quality import evaluate_document_quality
from foldwise.llm.revisits import resolve_revisits, write_deduplicated
from foldwise.llm.substrings import dedup_substrings
from foldwise.llm.templates import extract_main_text
from foldwise.llm.token_store import write_token_store
from foldwise.llm.tokens import tokenizer_path
from foldwise.llm.toxicity import fit_toxicity
from foldwise.llm.warc import read_archives
from foldwise.runtime import scratch_path, spread
from foldwise.sources.tables import read_table, create_small_df

TOKENIZER_FILE = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.3
_TOXICITY_HOLDOUT_SQL = "nvl(crc32(binary(string(doc_id))) % 4 = 2, false)"
_LM_HOLDOUT_SQL = "nvl(crc32(binary(string(doc_id))) % 10 = 0, false)"


def template_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and report its length in code points."""
    texts_df = extract_main_text(spread(read_table(spark, data_dir, "pages")))
    return texts_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "from_template"
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and whether it passes the document-level and host-level filters."""
    return evaluate_document_quality(_read_documents(spark, data_dir))


def pattern_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's sequence and offset."""
    pieces_df = tokenize_and_split(
        _read_documents(spark, data_dir), tokenizer_path(TOKENIZER_FILE), end_id=0
    )
    return pack_pieces(pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def winnowing_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that are covered by a benchmark 10-gram, and summarize the matching items."""
    item_exprs = (
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
    )
    contamination_df = find_contamination(
        _read_documents(spark, data_dir),
        read_table(spark, data_dir, "benchmark"),
        of_items=item_exprs,
    )
    return contamination_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        "items_sha256",
        "n_hit > 0 AS contaminated",
    )


def warc_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read them back and resolve revisit records."""
    archive_dir = scratch_path(spark, "archives")
    write_deduplicated(spread(read_table(spark, data_dir, "pages")), archive_dir)
    records_df = resolve_revisits(read_archives(spark, archive_dir, payloads=False))
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents, and report the bytes removed and a digest of the remainder."""
    return dedup_substrings(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards, then read each back through the index and report its offset and checksum."""
    docs_df = read_table(spark, data_dir, "documents")
    store = write_token_store(
        docs_df, scratch_path(spark, "tokens"), tokenizer_path(TOKENIZER_FILE), end_id=1
    )
    return store.read_all(spark).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def sentence_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 25% holdout set."""
    docs_df = _read_documents(spark, data_dir)
    model = fit_toxicity(
        docs_df,
        read_table(spark, data_dir, "labels").filter(f"NOT {_TOXICITY_HOLDOUT_SQL}"),
    )
    return model.score(docs_df).selectExpr(
        "doc_id",
        f"{_TOXICITY_HOLDOUT_SQL} AS held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}) AS predicted",
        "size(offending) AS n_offending",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any three consecutive lines that duplicate an earlier occurrence."""
    deduped_df = dedup_lines(_read_documents(spark, data_dir))
    return deduped_df.selectExpr(
        "doc_id", "text", "n_lines", "n_removed", "bigint(size(removed)) AS n_spans"
    )


def order_minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and an edit similarity threshold of 0.8."""
    return near_duplicate_classes(_read_documents(spark, data_dir))


def trie_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model and a unigram baseline, both trained on 90% of the documents."""
    training_result = train_language_model(
        _read_documents(spark, data_dir),
        scratch_path(spark, "trigrams"),
        f"NOT {_LM_HOLDOUT_SQL}",
    )
    return training_result.scores.selectExpr(
        "doc_id",
        f"{_LM_HOLDOUT_SQL} AS held_out",
        "n_tokens",
        "n_known",
        f"{training_result.model.vocabulary.frequencies.n_tokens}L AS train_tokens",
        "base_score",
        "score",
        "pow(10, -score / n_tokens) AS perplexity",
    )


def heap_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means (k=8, 10 iterations) and return each embedding's cluster, with the inertia and a centroid digest."""
    clustering = cluster_vectors(
        read_table(spark, data_dir, "embeddings"), k=8, dimensions=64, rounds=10, seed=3
    )
    inertia = dict(clustering.assignments.groupBy("cluster").sum("distance").collect())
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in clustering.centroids
    ]
    rows = [
        (cluster, cluster_inertia, sum(inertia.values()), digests[cluster])
        for cluster, cluster_inertia in inertia.items()
    ]
    clusters_df = create_small_df(
        spark,
        rows,
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string",
    )
    joined_df = clustering.assignments.join(broadcast(clusters_df), "cluster")
    return joined_df.select(*clustering.assignments.columns, *clusters_df.columns[1:])


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"))
