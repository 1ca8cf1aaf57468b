"""Toxicity classification with multiple-instance learning: a document is toxic if any of its sentences is.

A logistic model scores each sentence from its words and word prefixes, and a noisy-OR combines those scores.
Training uses only document labels, but the sentence scores still identify the offending sentences. The leak term, which
covers toxicity that no feature explains, applies per document rather than per sentence, so length alone does not make
a harmless text score as toxic.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from foldwise.llm.hashing import GOLDEN_GAMMA, hash_spans, find_run_starts
from foldwise.llm.joins import materialize_with_aggregates
from foldwise.llm.noisy_or import BAGS_SCHEMA, Bags, NoisyOr, fit_noisy_or
from foldwise.llm.texts import (
    Words,
    iter_text_chunks,
    compute_text_column,
    to_list_array,
    records,
)
from foldwise.runtime import broadcast_if_small, broadcast_value, map_batches

STEM_BYTES = (4, 6)
COUNT_CHUNK_BYTES = 4 << 20
# Feature selection thresholds: the ratio of a feature's rate in toxic to non-toxic documents, and its z-score.
MIN_LIFT = 3.0
MIN_Z_SCORE = 3.5
_PREFILTER_BITS = 20


class Sentences:
    """Sentence boundaries for a list of texts. A sentence ends at a newline, or at ``.``, ``!`` or ``?`` before a space."""

    def __init__(self, texts: list[bytes]):
        self.words = words = Words(texts)
        data = np.frombuffer(words.data, np.uint8)
        is_terminator = (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
        sentence_ends = np.flatnonzero(
            (data[:-1] == ord("\n")) | is_terminator[:-1] & (data[1:] == ord(" "))
        )
        first_word_idx = np.searchsorted(words.starts, sentence_ends)
        self.word_bounds = first_word_idx[find_run_starts(first_word_idx)]
        self.bounds = np.searchsorted(self.word_bounds, words.bounds)
        self.text_no = words.text_no[self.word_bounds[:-1]]

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all words and word prefixes, and the word index of each hash."""
        words = self.words
        hashes = [words.hashes]
        word_indices = [np.arange(len(words.starts))]
        for prefix_len in STEM_BYTES:
            word_indices.append(np.flatnonzero(words.ends - words.starts >= prefix_len))
            starts = words.starts[word_indices[-1]]
            hashes.append(~hash_spans(words.data, starts, starts + prefix_len))
        return np.concatenate(hashes), np.concatenate(word_indices)


@dataclass(frozen=True)
class FeatureVocabulary:
    """The sorted hashes of a model's selected features."""

    hashes: np.ndarray

    @cached_property
    def _sieve(self) -> np.ndarray:
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[self.hashes >> 64 - _PREFILTER_BITS] = True
        return prefilter

    def find(self, sentences: Sentences) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and feature index of every occurrence of a selected feature."""
        hashes, word_idx = sentences.features()
        candidates = np.flatnonzero(
            self._sieve[(hashes >> 64 - _PREFILTER_BITS).view(np.int64)]
        )
        feature_idx = np.searchsorted(self.hashes, hashes[candidates], "right") - 1
        is_match = self.hashes[feature_idx] == hashes[candidates]
        return (
            np.searchsorted(
                sentences.word_bounds, word_idx[candidates[is_match]], "right"
            )
            - 1,
            feature_idx[is_match],
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A feature vocabulary and the noisy-OR model fitted on it."""

    cues: FeatureVocabulary
    noisy_or: NoisyOr

    def score(self, docs: DataFrame, sentence_threshold: float = 0.3) -> DataFrame:
        """Return each row's ``score`` from 0 to 1, and its ``offending`` sentences with their byte spans and scores.

        Scores depend only on the text. A text without words has no sentences and scores 0.
        """
        model_broadcast = broadcast_value(docs.sparkSession, self)
        result_schema = "score double, offending array<struct<start: long, end: long, score: double>>"
        result_col = compute_text_column(
            docs.sparkSession,
            lambda texts: model_broadcast.value._score(texts, sentence_threshold),
            result_schema,
        )
        return docs.select("doc_id", result_col.alias("scored")).select(
            "doc_id", "scored.*"
        )

    def _score(self, texts: list[bytes], threshold: float) -> pa.StructArray:
        sentences = Sentences(texts)
        leaks = self.noisy_or.leak / np.diff(sentences.bounds)[sentences.text_no]
        hazards = (
            leaks + self.noisy_or.hazards(*self.cues.find(sentences), len(leaks))[0]
        )
        probabilities = -np.expm1(-hazards)
        flagged_idx = np.flatnonzero(probabilities >= threshold)
        words = sentences.words
        text_starts = words.text_starts[sentences.text_no[flagged_idx]]
        offending = records(
            start=words.starts[sentences.word_bounds[flagged_idx]] - text_starts,
            end=words.ends[sentences.word_bounds[flagged_idx + 1] - 1] - text_starts,
            score=probabilities[flagged_idx],
        )
        return records(
            score=1 - np.exp(-np.bincount(sentences.text_no, hazards, len(texts))),
            offending=to_list_array(
                np.searchsorted(flagged_idx, sentences.bounds), offending
            ),
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 40_000
) -> ToxicityModel:
    """Fit a model on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    At most ``max_examples`` labelled ids are sampled by hash. Features are counted over their full texts, and all that
    are overrepresented in toxic texts are selected. The texts stay on the executors, which aggregate the gradients.
    Texts are deduplicated, and conflicting labels resolve to toxic. With fewer than two classes no features are
    selected, and scores follow the base rate. Raises an error if the fit does not converge.
    """
    sampled_labels_df = (
        labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(expr("max(int(toxic)) AS toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled_df = docs.select("doc_id", "text").join(
        broadcast_if_small(sampled_labels_df, max_examples), "doc_id"
    )
    deduplicated_df = labelled_df.groupBy("text").agg(expr("max(toxic) AS toxic"))
    examples_df, (n_docs, n_toxic) = materialize_with_aggregates(
        deduplicated_df, "count(*)", "count_if(toxic = 1)"
    )
    vocabulary = (
        _select_features(examples_df, n_docs, n_toxic)
        if 0 < n_toxic < n_docs
        else FeatureVocabulary(np.zeros(0, np.uint64))
    )

    vocabulary_broadcast = broadcast_value(docs.sparkSession, vocabulary)

    def build_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for label, sentences in _iter_sentences_by_label(batches):
            sentence_idx, feature_idx = vocabulary_broadcast.value.find(sentences)
            yield Bags.of(sentences.text_no, sentence_idx, feature_idx, label).packed()

    return ToxicityModel(
        vocabulary,
        fit_noisy_or(
            map_batches(examples_df, build_bags, BAGS_SCHEMA), len(vocabulary.hashes)
        ),
    )


def _iter_sentences_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Sentences]]:
    for batch in batches:
        for label in (0, 1):
            for texts in iter_text_chunks(
                batch["text"].filter(batch["toxic"].to_numpy() == label),
                COUNT_CHUNK_BYTES,
            ):
                yield label, Sentences(texts)


def _select_features(
    examples_df: DataFrame, n_docs: int, n_toxic: int
) -> FeatureVocabulary:
    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for label, sentences in _iter_sentences_by_label(batches):
            features, counts = _compute_document_frequencies(sentences)
            yield pa.record_batch(
                {"feature": features.view(np.int64), "n": counts, "k": label * counts}
            )

    base_rate = n_toxic / n_docs
    selected_df = (
        map_batches(examples_df, count_features, "feature long, n long, k long")
        .groupBy("feature")
        .agg(expr("sum(n) AS n"), expr("sum(k) AS k"))
        .withColumn(
            "deviations",
            expr(f"(k - n * {base_rate}D) / sqrt(n * {base_rate * (1 - base_rate)}D)"),
        )
        .filter(
            f"deviations >= {MIN_Z_SCORE} AND k / {n_toxic} >= {MIN_LIFT} * (n - k) / {n_docs - n_toxic}"
        )
        .select("feature")
    )
    return FeatureVocabulary(
        np.sort(selected_df.toArrow()["feature"].to_numpy().view(np.uint64))
    )


def _compute_document_frequencies(
    sentences: Sentences,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct feature hashes and the number of texts that contain each."""
    hashes, word_idx = sentences.features()
    keys = hashes + sentences.words.text_no[word_idx].astype(np.uint64) * GOLDEN_GAMMA
    order = np.argsort(keys)
    return np.unique(hashes[order[find_run_starts(keys[order])]], return_counts=True)
