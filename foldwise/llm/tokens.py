"""Encode text as token ids using a Hugging Face ``tokenizers`` file."""

import os
from collections.abc import Iterable
from functools import lru_cache
from itertools import batched, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from foldwise.llm.hashing import sizes_to_offsets
from foldwise.runtime import broadcast_value

TOKEN_ID_DTYPE = np.dtype("<u4")
WORD_CACHE_SIZE = 800_000
WORDS_PER_CALL = 500
_WORD_SEPARATOR = "\x7f"
# Detects whitespace-sensitive tokenizers, which encode this text differently as a whole than word by word.
_PROBE_TEXT = "It's  one, \ttwo\r\n3 4\x0b. .\x0cÉté \u0301x\n\n"


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast a tokenizer's JSON definition so that executors do not need access to the file."""
    with open(path, encoding="utf-8") as file:
        return broadcast_value(spark, file.read())


class CachingEncoder:
    """Encodes whole texts. If the tokenizer ignores whitespace, each distinct word is encoded once and cached."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join([_PROBE_TEXT, *added_tokens])
        self.is_wordwise = self._ids(probe) == [
            token for word in probe.split() for token in self._ids(word)
        ]
        self.divider = self._ids(_WORD_SEPARATOR)
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the offsets of the text boundaries."""
        encoded = self._by_words(texts) if self.is_wordwise else self._one_by_one(texts)
        ids = np.frombuffer(
            np.array(end_id, TOKEN_ID_DTYPE).tobytes().join([*encoded, b""]),
            TOKEN_ID_DTYPE,
        )
        return ids, sizes_to_offsets(
            [len(id_bytes) // TOKEN_ID_DTYPE.itemsize + 1 for id_bytes in encoded]
        )

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _one_by_one(self, texts: Iterable[bytes]) -> list[bytes]:
        return [
            np.array(self._ids(text.decode(errors="replace")), TOKEN_ID_DTYPE).tobytes()
            for text in texts
        ]

    def _by_words(self, texts: list[bytes]) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        dict_encoded = word_lists.values.view(pa.binary()).dictionary_encode()
        words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > WORD_CACHE_SIZE:
            # Frequent words tend to be cached first, so keep the older half and evict the rest.
            self.known = dict(islice(self.known.items(), WORD_CACHE_SIZE // 2))
        for uncached_words in batched(
            [word for word in words if word not in self.known], WORDS_PER_CALL
        ):
            self.known.update(zip(uncached_words, self._in_one_call(uncached_words)))
        ids = pa.array([self.known[word] for word in words], pa.binary()).take(
            dict_encoded.indices
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids), pa.scalar(b"")
        ).to_pylist()

    def _in_one_call(self, words: tuple[bytes, ...]) -> list[bytes]:
        """Encode words as one separator-delimited text, falling back to a call per word if the separator is ambiguous."""
        ids = np.array(
            self._ids(
                f" {_WORD_SEPARATOR} ".encode()
                .join([*words, b""])
                .decode(errors="replace")
            ),
            TOKEN_ID_DTYPE,
        )
        separator_offsets = TOKEN_ID_DTYPE.itemsize * np.flatnonzero(
            np.isin(ids, self.divider)
        )
        if len(self.divider) != 1 or len(separator_offsets) != len(words):
            return self._one_by_one(words)
        id_bytes = ids.tobytes()
        itemsize = TOKEN_ID_DTYPE.itemsize
        return [
            id_bytes[start + itemsize : end]
            for start, end in pairwise([-itemsize, *separator_offsets.tolist()])
        ]


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> CachingEncoder:
    """Return the encoder for a tokenizer definition, cached per worker process and reused across tasks."""
    return CachingEncoder(definition)
