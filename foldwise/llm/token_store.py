"""Store token ids in raw binary shards, with an index for constant-time document lookup.

A store is a directory containing:

- ``shard-N.ids``: token ids as little-endian integers (16-bit if the vocabulary fits), in ``doc_id`` order;
- ``index-N.mph``: the index partition for the keys that hash to N: the size of a minimal perfect hash function, the
  function itself, and one entry per slot with the key's fingerprint, shard, offset and token count;
- ``keys``: a Parquet table of all keys, since the index does not store them;
- ``manifest.json``: the token id dtype, the number of index partitions, and each shard's token count. Written last.

A key is a ``doc_id`` and a ``copy`` number, which is 0 unless the id is duplicated.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import cached_property
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, asc_nulls_last, col, count

from foldwise.llm.hashing import GOLDEN_GAMMA, sizes_to_offsets, mix64
from foldwise.llm.perfect_hash import PerfectHash
from foldwise.llm.storage import claim_folder, open_file, publish
from foldwise.llm.texts import (
    TEXT_HASH_SQL,
    rows_to_batches,
    iter_text_chunks,
    batches_to_rows,
)
from foldwise.llm.tokens import TOKEN_ID_DTYPE, encoder_for, broadcast_tokenizer
from foldwise.operators.ordering import RangedOrder
from foldwise.runtime import (
    map_batches,
    materialize,
    ship_package,
    get_shuffle_partitions,
)

KEYS_PER_INDEX_PART = 1_000_000
# Reads of index entries that are at most this many slots apart are coalesced into one.
MAX_READ_GAP_SLOTS = 1024
INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<u8"), ("shard", "<u4"), ("n_tokens", "<u4")]
)
_LOCATION_COLUMNS = ("shard", "offset", "n_tokens")
_LOCATION_SCHEMA = "doc_id long, copy long, shard long, offset long, n_tokens long"
_FETCHED_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("doc_id", "copy", "start", "n_tokens"), pa.int64()),
        "ids": pa.binary(),
    }
)


@dataclass(frozen=True)
class Manifest:
    id_type: str
    n_parts: int
    shard_tokens: list[int]


class TokenStore:
    """Token store reader that supports point lookups from any Python process and bulk reads with Spark."""

    def __init__(self, store_path: str):
        self.address = store_path
        with open_file(f"{store_path}/manifest.json") as file:
            self.manifest = Manifest(**json.loads(file.read()))
        self._functions: dict[int, tuple[PerfectHash, int]] = {}

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray:
        """Return one document's token ids, or raise KeyError. Takes two small reads once the hash function is cached."""
        fingerprint = _fingerprint_keys(
            pa.array([doc_id], pa.int64()), pa.array([copy])
        )
        part = int(_assign_index_parts(fingerprint, self.manifest.n_parts)[0])
        with open_file(_index_path(self.address, part)) as file:
            perfect_hash, entries_offset = self._function(part, file)
            slot = int(perfect_hash.slots(fingerprint)[0])
            entry = (
                file.read_at(
                    INDEX_ENTRY_DTYPE.itemsize,
                    entries_offset + slot * INDEX_ENTRY_DTYPE.itemsize,
                )
                if slot >= 0
                else b""
            )
        for stored_fingerprint, offset, shard, n_tokens in np.frombuffer(
            entry, INDEX_ENTRY_DTYPE
        ).tolist():
            if stored_fingerprint == fingerprint[0]:
                with open_file(_shard_path(self.address, shard)) as file:
                    return self._ids(file, offset, n_tokens)
        raise KeyError((doc_id, copy))

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Look up documents by ``doc_id`` and an optional ``copy`` column. Missing keys produce no row.

        ``start`` is the document's global token offset, and ``ids`` holds little-endian 32-bit integers.
        """
        requested_df = keys_df.selectExpr(
            "bigint(doc_id)",
            f"bigint({'nvl(copy, 0)' if 'copy' in keys_df.columns else 0}) AS copy",
        )
        keys_by_part = _with_index_part(
            requested_df.distinct(), self.manifest.n_parts
        ).groupBy("part")
        locations_df = keys_by_part.applyInArrow(
            lambda keys: self._locate(keys), _LOCATION_SCHEMA
        )
        # An explicit partition count stops AQE from coalescing these small rows into fewer tasks.
        sorted_df = locations_df.repartition(
            len(self.manifest.shard_tokens), "shard"
        ).sortWithinPartitions(*_LOCATION_COLUMNS)
        return map_batches(
            sorted_df,
            self._read,
            "doc_id long, copy long, start long, n_tokens long, ids binary",
        )

    def read_all(self, spark: SparkSession) -> DataFrame:
        """Return all documents, with the same schema as ``fetch``."""
        return self.fetch(spark.read.parquet(f"{self.address}/keys"))

    @cached_property
    def _shard_starts(self) -> list[int]:
        return sizes_to_offsets(self.manifest.shard_tokens).tolist()

    def _function(self, part: int, file: pa.NativeFile) -> tuple[PerfectHash, int]:
        """Load and cache an index partition's hash function and the file offset of its first entry."""
        if part not in self._functions:
            size = int.from_bytes(file.read_at(8, 0), "little")
            self._functions[part] = (
                PerfectHash.from_bytes(file.read_at(size, 8)),
                8 + size,
            )
        return self._functions[part]

    def _locate(self, keys: pa.Table) -> pa.Table:
        part = keys["part"][0].as_py()
        fingerprints = _fingerprint_keys(keys["doc_id"], keys["copy"])
        with open_file(_index_path(self.address, part)) as file:
            perfect_hash, entries_offset = self._function(part, file)
            slots = perfect_hash.slots(fingerprints)
            found_idx = np.flatnonzero(slots >= 0)
            entries = read_index_entries(file, entries_offset, slots[found_idx])
        is_match = entries["fingerprint"] == fingerprints[found_idx]
        found_idx = found_idx[is_match]
        locations = {
            name: entries[name][is_match].astype(np.int64) for name in _LOCATION_COLUMNS
        }
        return pa.table(
            {
                "doc_id": keys["doc_id"].take(found_idx),
                "copy": keys["copy"].take(found_idx),
                **locations,
            }
        )

    def _ids(self, file: pa.NativeFile, offset: int, n_tokens: int) -> np.ndarray:
        id_dtype = np.dtype(self.manifest.id_type)
        return np.frombuffer(
            file.read_at(n_tokens * id_dtype.itemsize, offset * id_dtype.itemsize),
            id_dtype,
            n_tokens,
        )

    def _read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_documents() -> Iterator[dict]:
            for shard, rows in groupby(batches_to_rows(batches), itemgetter("shard")):
                with open_file(_shard_path(self.address, shard)) as file:
                    for row in rows:
                        ids = self._ids(file, row["offset"], row["n_tokens"]).astype(
                            TOKEN_ID_DTYPE
                        )
                        yield row | {
                            "start": self._shard_starts[shard] + row["offset"],
                            "ids": ids.tobytes(),
                        }

        return rows_to_batches(iter_documents(), _FETCHED_SCHEMA)


def read_index_entries(
    file: pa.NativeFile, entries_offset: int, slots: np.ndarray
) -> np.ndarray:
    """Read the index entries at ``slots``. Sparse lookups take a few small reads, and a full scan one large read."""
    if not len(slots):
        return np.zeros(0, INDEX_ENTRY_DTYPE)
    unique_slots, inverse = np.unique(slots, return_inverse=True)
    entries = []
    for run in np.split(
        unique_slots, np.flatnonzero(np.diff(unique_slots) > MAX_READ_GAP_SLOTS) + 1
    ):
        first, last = int(run[0]), int(run[-1])
        data = file.read_at(
            (last + 1 - first) * INDEX_ENTRY_DTYPE.itemsize,
            entries_offset + first * INDEX_ENTRY_DTYPE.itemsize,
        )
        entries.append(np.frombuffer(data, INDEX_ENTRY_DTYPE)[run - first])
    return np.concatenate(entries)[inverse]


def write_token_store(
    docs: DataFrame, output_dir: str, tokenizer_file: str, end_id: int
) -> TokenStore:
    """Tokenize every row with ``tokenizer_file``, append ``end_id``, and write a store to a new ``output_dir``.

    There is one shard per shuffle partition. Rows with a duplicate id are ordered by text hash and given consecutive
    ``copy`` numbers. An empty text is stored as just ``end_id``.
    """
    spark = docs.sparkSession
    store_path = claim_folder(spark, output_dir)
    n_shards = get_shuffle_partitions(spark)
    id_dtype, locations_df = _write_shards(
        docs, store_path, n_shards, tokenizer_file, end_id
    )
    shard_totals = {
        row.shard: row
        for row in locations_df.groupBy("shard")
        .agg(F.sum("n_tokens"), count("*"))
        .collect()
    }
    n_parts = max(
        n_shards,
        sum(n_docs for _, _, n_docs in shard_totals.values()) // KEYS_PER_INDEX_PART
        + 1,
    )

    numbered_df = RangedOrder(("doc_id",), "offset", "shard").running_sums(
        locations_df, {"copies": "1"}
    )
    entries_df = materialize(
        numbered_df.selectExpr(
            "doc_id", "copies_so_far - 1 AS copy", *_LOCATION_COLUMNS
        )
    )
    entries_df.select("doc_id", "copy").write.parquet(f"{store_path}/keys")
    _write_index(entries_df, store_path, n_parts)

    manifest = Manifest(
        id_dtype,
        n_parts,
        [
            shard_totals[shard][1] if shard in shard_totals else 0
            for shard in range(n_shards)
        ],
    )
    with publish(f"{store_path}/manifest.json") as file:
        file.write(json.dumps(asdict(manifest)).encode())
    return TokenStore(store_path)


def _write_shards(
    docs: DataFrame, store_path: str, n_shards: int, tokenizer_file: str, end_id: int
) -> tuple[str, DataFrame]:
    """Write the shard files, and return the token id dtype and a DataFrame of document locations."""
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    max_id = max(
        end_id, *encoder_for(tokenizer_broadcast.value).tokenizer.get_vocab().values()
    )
    id_dtype = "<u2" if max_id < 1 << 16 else "<u4"

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        if (first_batch := next(batches, None)) is None:
            return
        with publish(_shard_path(store_path, shard)) as file:
            for batch in chain([first_batch], batches):
                sizes = []
                for texts in iter_text_chunks(batch["text"]):
                    ids, text_offsets = encoder_for(tokenizer_broadcast.value).encode(
                        texts, end_id
                    )
                    file.write(ids.astype(id_dtype).tobytes())
                    sizes += np.diff(text_offsets).tolist()
                offsets = tokens_written + sizes_to_offsets(sizes)
                yield pa.record_batch(
                    [batch["doc_id"], [shard] * len(sizes), offsets[:-1], sizes],
                    ["doc_id", *_LOCATION_COLUMNS],
                )
                tokens_written = offsets[-1]

    sort_keys = asc_nulls_last("doc_id"), col("variant")
    texts_df = docs.selectExpr(
        "bigint(doc_id)", "string(text)", f"{TEXT_HASH_SQL} AS variant"
    )
    sorted_df = texts_df.repartitionByRange(n_shards, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return id_dtype, materialize(
        map_batches(
            sorted_df,
            write_shard,
            "doc_id long, shard long, offset long, n_tokens long",
        )
    )


def _write_index(entries_df: DataFrame, store_path: str, n_parts: int) -> None:
    def write_part(
        group_key: tuple[pa.Scalar], _: pa.Table, rows: pa.Table
    ) -> pa.Table:
        fingerprints = _fingerprint_keys(rows["doc_id"], rows["copy"])
        perfect_hash = PerfectHash.build(fingerprints)
        slots = perfect_hash.slots(fingerprints)
        entries = np.zeros(rows.num_rows, INDEX_ENTRY_DTYPE)
        entries["fingerprint"][slots] = fingerprints
        for name in _LOCATION_COLUMNS:
            entries[name][slots] = rows[name].to_numpy()
        header = perfect_hash.to_bytes()
        with publish(_index_path(store_path, group_key[0].as_py())) as file:
            file.write(len(header).to_bytes(8, "little") + header + entries.tobytes())
        return pa.table({"n_keys": [rows.num_rows]})

    all_parts = entries_df.sparkSession.range(n_parts).toDF("part").groupBy("part")
    key_counts_df = all_parts.cogroup(
        _with_index_part(entries_df, n_parts).groupBy("part")
    ).applyInArrow(write_part, "n_keys long")
    key_counts_df.write.format("noop").mode("append").save()


def _with_index_part(keys_df: DataFrame, n_parts: int) -> DataFrame:
    ship_package(keys_df.sparkSession)

    @arrow_udf("long")
    def assign_part(doc_ids: pa.Array, copies: pa.Array) -> pa.Array:
        return pa.array(
            _assign_index_parts(_fingerprint_keys(doc_ids, copies), n_parts)
        )

    return keys_df.withColumn("part", assign_part("doc_id", "copy"))


def _fingerprint_keys(doc_ids: pa.Array, copies: pa.Array) -> np.ndarray:
    """Hash each key to 64 bits. First copies of distinct ids never collide, so a missing id never matches another."""
    salts = 2 * np.asarray(copies) + np.asarray(doc_ids.is_null())
    return (
        mix64(np.asarray(doc_ids.fill_null(0))) + salts.astype(np.uint64) * GOLDEN_GAMMA
    )


def _assign_index_parts(fingerprints: np.ndarray, n_parts: int) -> np.ndarray:
    return (fingerprints % np.uint64(n_parts)).astype(np.int64)


def _shard_path(store_path: str, shard: int) -> str:
    return f"{store_path}/shard-{shard:06d}.ids"


def _index_path(store_path: str, part: int) -> str:
    return f"{store_path}/index-{part:06d}.mph"
