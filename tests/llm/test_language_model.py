import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.llm.bundles import (
    bundled,
    xor_delta_encode,
    unpack_bundles,
    xor_delta_decode,
)
from foldwise.llm.elias_fano import EliasFano, PackedInts
from foldwise.llm.language_model import (
    LanguageModel,
    LanguageModelSettings,
    train_language_model,
)
from foldwise.llm.ngram_trie import Trie
from foldwise.llm.queries import trie_language_scores
from foldwise.llm.smoothing import TrigramCounts
from tests.llm.corpus import (
    assert_rows,
    make_documents_df,
    edge_case_documents,
    prose,
    read_stored_rows,
)
from tests.support import to_sorted_pandas

END_TOKEN = b""


def _trigrams(text: str | None) -> list[tuple[bytes, ...]]:
    tokens = [END_TOKEN, END_TOKEN, *(text or "").encode().lower().split(), END_TOKEN]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceKneserNey:
    """Dictionary-based reference implementation of interpolated Kneser-Ney smoothing."""

    def __init__(self, texts, discount=LanguageModelSettings.discount):
        self.discount = discount
        self.seen = Counter(ngram for text in texts for ngram in _trigrams(text))
        self.words = Counter(ngram[2] for text in texts for ngram in _trigrams(text))
        self.whole = self.words.total() + 0.1 * (len(self.words) + 1)
        self.seen.update([ngram[1:] for ngram in self.seen])
        self.total, self.number = Counter(), Counter(ngram[:-1] for ngram in self.seen)
        for ngram, count in self.seen.items():
            self.total[ngram[:-1]] += count

    def factors(self, ngram: tuple) -> list[float]:
        """Factor the last word's probability into backoff weights and the longest matching n-gram's probability."""
        if len(ngram) == 1:
            return [(self.words[ngram[0]] + 0.1) / self.whole]
        lower_order = self.factors(ngram[1:])
        context_count = self.total[ngram[:-1]]
        backoff_weight = (
            self.discount * self.number[ngram[:-1]] / context_count
            if context_count
            else 1.0
        )
        if ngram not in self.seen:
            return [backoff_weight, *lower_order]
        return [
            (self.seen[ngram] - self.discount) / context_count
            + backoff_weight * math.prod(lower_order)
        ]

    def scored(self, doc_id, text) -> tuple:
        ngrams = _trigrams(text)
        base_score = sum(math.log10(self.factors(ngram[2:])[0]) for ngram in ngrams)
        cost = sum(
            round(-32 * math.log10(factor))
            for ngram in ngrams
            for factor in self.factors(ngram)
        )
        return (
            doc_id,
            len(ngrams),
            sum(ngram[2] in self.words for ngram in ngrams),
            round(base_score, 4),
            -cost / 32,
        )


def _round_scores(scores_df):
    return scores_df.selectExpr(
        "doc_id", "n_tokens", "n_known", "round(base_score, 4)", "score"
    )


def _make_skewed_text(seed: int, n_words: int) -> str:
    """Generate synthetic text with one very frequent unigram and one very frequent bigram."""
    words = ["The", "of the", *prose("few", 25).split(), prose(seed, 1)]
    return " ".join(random.Random(seed).choices(words, [9, 9] + [1] * 26, k=n_words))


def test_query_matches_reference_and_beats_unigram_baseline_on_held_out_text(
    spark, small_dir
):
    rows = read_stored_rows(small_dir, "documents", "doc_id", "text")
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    reference = ReferenceKneserNey(
        [text for doc_id, text in rows if doc_id not in held_out_ids]
    )
    result = to_sorted_pandas(trie_language_scores(spark, small_dir))
    assert_rows(
        _round_scores(spark.createDataFrame(result)),
        [reference.scored(*row) for row in rows],
    )
    assert set(result.doc_id[result.held_out]) == held_out_ids and set(
        result.train_tokens
    ) == {reference.words.total()}
    assert (
        result.score[result.held_out].sum() > result.base_score[result.held_out].sum()
    )


@pytest.mark.parametrize("shard_tokens", [LanguageModelSettings.shard_tokens, 9_000])
def test_sharding_preserves_scores_for_edge_cases_and_skewed_text(
    spark, tmp_path, shard_tokens
):
    rows = [
        *edge_case_documents(),
        *((i, _make_skewed_text(i, 700)) for i in range(40)),
    ]
    model_dir = str(tmp_path / "model")
    model_settings = LanguageModelSettings(shard_tokens=shard_tokens)
    trained = train_language_model(
        make_documents_df(spark, rows), model_dir, "doc_id % 5 != 4", model_settings
    )
    reference = ReferenceKneserNey(
        [
            text
            for doc_id, text in rows
            if doc_id is not None and math.fmod(doc_id, 5) != 4
        ]
    )
    assert_rows(_round_scores(trained.scores), [reference.scored(*row) for row in rows])
    assert (trained.model.shards.value.sides.max() > 1) == (shard_tokens == 9_000)


def test_saved_model_scores_new_and_larger_corpus(spark, tmp_path):
    texts = [_make_skewed_text(i, 60) for i in range(5)]
    model_dir = str(tmp_path / "model")
    train_language_model(
        make_documents_df(spark, enumerate(texts)),
        model_dir,
        settings=LanguageModelSettings(0.5, shard_tokens=150),
    )
    new_rows = [
        (1, _make_skewed_text(9, 2_000)),
        (2, "of the " * 6_000),
        (3, None),
        (None, prose("strange", 9)),
        (1, texts[0]),
    ]
    scores_df = LanguageModel.load(spark, model_dir).score(
        make_documents_df(spark, new_rows)
    )
    assert_rows(
        _round_scores(scores_df),
        [ReferenceKneserNey(texts, 0.5).scored(*row) for row in new_rows],
    )


@pytest.mark.parametrize("rows", [[], [(1, "two words"), (2, None)]])
def test_all_tokens_are_out_of_vocabulary_without_training_data(spark, tmp_path, rows):
    trained = train_language_model(
        make_documents_df(spark, rows), str(tmp_path / "model"), "false"
    )
    assert_rows(trained.scores, [(1, 3, 0, 0.0, 0.0), (2, 1, 0, 0.0, 0.0)][: len(rows)])


def _build_trie(
    token_ids: np.ndarray, vocab_size: int, steps: int
) -> tuple[Trie, int, int]:
    counts = TrigramCounts.of(
        token_ids[:-2], token_ids[1:-1], token_ids[2:], np.ones(len(token_ids) - 2)
    )
    levels = counts.smoothed(lambda words: np.full(len(words), 1 / vocab_size), 0.75)
    encoded = Trie.encode(
        [
            (nodes, np.rint(-steps * np.log10(values)).astype(np.int64))
            for nodes, values in levels
        ]
    )
    return Trie(encoded), encoded.nbytes, sum(len(values) for _, values in levels)


def test_probabilities_sum_to_one_for_every_bigram_context():
    trie, _, _ = _build_trie(
        np.random.default_rng(0).zipf(1.3, 3_000) % 19, 20, steps=10**6
    )
    first, middle, last = np.indices((20, 20, 20)).reshape(3, -1)
    costs = trie.costs(first, middle, last, lambda words: round(10**6 * math.log10(20)))
    np.testing.assert_allclose(
        (10 ** (-costs / 10**6)).reshape(400, 20).sum(axis=1), 1, atol=1e-5
    )


def test_trie_uses_about_three_bytes_per_node_including_probability():
    _, n_bytes, n_nodes = _build_trie(
        np.random.default_rng(0).zipf(1.2, 200_000) % 30_000, 30_000, steps=32
    )
    assert n_bytes < 3.2 * n_nodes


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.integers(0, 70) | st.integers(0, 2**61), min_size=1, max_size=300),
    st.data(),
)
def test_integer_encodings_round_trip_and_find_successors(numbers, data):
    values = np.sort(np.array(numbers))
    indices = np.arange(len(numbers))
    assert PackedInts(PackedInts.encode(np.array(numbers)))[indices].tolist() == numbers
    assert xor_delta_decode(
        unpack_bundles(bundled(xor_delta_encode(values)))[0]
    ).tolist() == sorted(numbers)
    sequence = EliasFano(encoded := EliasFano.encode(values))
    assert sequence[indices].tolist() == sorted(numbers) and sequence.n_words == len(
        encoded
    )
    start, end = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    targets = np.r_[0, values, values + 1, values // 2, 2**62]
    successor_indices, is_equal = sequence.successors(
        targets, np.full(len(targets), start), np.full(len(targets), end)
    )
    assert (
        successor_indices.tolist()
        == values.searchsorted(targets).clip(start, end).tolist()
    )
    assert is_equal.tolist() == np.isin(targets, values[start:end]).tolist()
