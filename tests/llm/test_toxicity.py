import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from foldwise.llm import queries
from foldwise.llm.noisy_or import Bags, NoisyOr, minimize
from foldwise.llm.texts import Words
from foldwise.llm.toxicity import (
    FeatureVocabulary,
    Sentences,
    ToxicityModel,
    fit_toxicity,
)
from foldwise.sources.tables import create_small_df
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)

# Nonsense words used as synthetic toxic tokens.
INSULTS = ("grobnak", "snarflet", "Zibbit")


def labels(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, toxic int")
    )


def make_document(doc_id: int) -> tuple[str, list[str]]:
    """Return a synthetic text and its toxic sentences. Every fifth document has one toxic sentence."""
    rng = random.Random(doc_id)
    sentences = [
        prose(f"{doc_id}.{i}", rng.randint(3, 12)) for i in range(rng.randint(1, 25))
    ]
    toxic_sentences = (
        []
        if doc_id % 5
        else [f"{prose(doc_id, 3)} {rng.choice(INSULTS)} {prose(-doc_id, 2)}"]
    )
    sentences[rng.randrange(len(sentences)) : 0] = toxic_sentences
    return (
        "".join(sentence + rng.choice([". ", "! ", ".\n"]) for sentence in sentences),
        toxic_sentences,
    )


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_documents_df(
        spark, [(i, make_document(i)[0]) for i in range(600)] + edge_case_documents()
    )
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (0, 0),
        (-2, 1),
        (1000, 0),
        (1000, 0),
        (5000, 1),
    ]
    return fit_toxicity(
        docs_df,
        labels(spark, [(i, int(i % 5 == 0)) for i in range(600)] + edge_case_labels),
        max_examples=500,
    )


def test_locates_toxic_sentences_in_unseen_documents(spark, model):
    documents = {doc_id: make_document(doc_id) for doc_id in range(600, 800)}
    for row in model.score(
        make_documents_df(
            spark, [(doc_id, text) for doc_id, (text, _) in documents.items()]
        )
    ).collect():
        text, toxic_sentences = documents[row.doc_id]
        assert [
            text.encode()[start:end].decode() for start, end, _ in row.offending
        ] == toxic_sentences
        assert (row.score >= 0.3) == bool(toxic_sentences)


def test_document_score_is_noisy_or_of_sentence_scores_on_edge_cases(spark, model):
    rows = edge_case_documents() + [(7, f"{prose(1, 100_000)}. A {INSULTS[0]}")]
    scored = model.score(make_documents_df(spark, rows), sentence_threshold=0).collect()
    assert len(scored) == len(rows)
    for row in scored:
        assert 1 - row.score == pytest.approx(
            math.prod(1 - sentence.score for sentence in row.offending)
        )
    scores = {row.doc_id: row.score for row in scored}
    assert scores[7] > 0.9 and scores[-3] == scores[-2] == 0


def _reference_score(
    text: str, weights: dict[bytes, float], bias: float, leak: float
) -> float:
    """Compute the noisy-OR score one sentence at a time. Word-prefix features have a trailing dash."""
    non_toxic_prob = math.exp(-leak)
    sentences = re.split(rb"\n|[.!?] ", text.encode().lower())
    for words in (
        re.findall(rb"[0-9a-z\x80-\xff]+", sentence) for sentence in sentences
    ):
        prefixes = [
            word[:size] + b"-" for word in words for size in (4, 6) if len(word) >= size
        ]
        non_toxic_prob *= (1 + math.exp(bias)) / (
            1
            + math.exp(bias + sum(weights.get(token, 0) for token in words + prefixes))
        )
    return 1 - non_toxic_prob


def test_scores_loss_and_gradient_match_reference_noisy_or():
    texts = [make_document(i)[0] for i in range(40)]
    is_toxic = [i % 5 == 0 or i == 7 for i in range(40)]
    names = [b"grobnak", b"zibbit", b"snar-", b"snarfl-", b"bade-", b"kula"]
    hashes = Words([name.rstrip(b"-") for name in names]).hashes
    hashes, names = zip(
        *sorted(
            (~h if name.endswith(b"-") else h, name) for h, name in zip(hashes, names)
        )
    )
    vocabulary = FeatureVocabulary(np.array(hashes))
    params = np.r_[np.linspace(0.5, 3, 6), -3.0]

    def reference_scores(theta: np.ndarray) -> np.ndarray:
        return np.array(
            [
                _reference_score(text, dict(zip(names, theta)), -4, math.exp(theta[-1]))
                for text in texts
            ]
        )

    def reference_loss(theta: np.ndarray) -> float:
        return -np.log(
            np.where(is_toxic, reference_scores(theta), 1 - reference_scores(theta))
        ).sum()

    noisy_or = NoisyOr(params[:-1], -4, math.exp(params[-1]))
    scored = ToxicityModel(vocabulary, noisy_or)._score(
        [text.encode() for text in texts], 0.3
    )
    np.testing.assert_allclose(scored.field("score"), reference_scores(params))
    examples = [
        (Sentences([text.encode()]), label) for text, label in zip(texts, is_toxic)
    ]
    bags = pa.concat_batches(
        [
            Bags.of(doc.text_no, *vocabulary.find(doc), label).packed()
            for doc, label in examples
        ]
    )
    numerical_gradient = [
        (reference_loss(params + step) - reference_loss(params - step)) / 2e-6
        for step in 1e-6 * np.eye(7)
    ]
    np.testing.assert_allclose(
        noisy_or.loss_terms(Bags.joined(bags)),
        [reference_loss(params), *numerical_gradient],
        atol=1e-6,
    )


def test_minimize_respects_bounds_and_raises_on_non_convergence(monkeypatch):
    def quadratic_objective(params: np.ndarray) -> np.ndarray:
        residuals = params - [-2, 30, 0.5]
        curvature = np.array([1, 0.01, 50])
        return np.r_[1 + curvature @ residuals**2, 2 * curvature * residuals]

    np.testing.assert_allclose(
        minimize(quadratic_objective, np.ones(3), np.zeros(3)), [0, 30, 0.5], atol=1e-3
    )
    monkeypatch.setattr("foldwise.llm.noisy_or.MAX_STEPS", 3)
    with pytest.raises(RuntimeError, match="not converged"):
        minimize(quadratic_objective, np.ones(3), np.zeros(3))


def test_non_toxic_score_is_independent_of_document_length(spark, model):
    short, long = model.score(
        make_documents_df(
            spark, [(1, "The sky is blue."), (2, "The sky is blue. " * 2_000)]
        )
    ).collect()
    assert short.score == pytest.approx(long.score) and long.score < 0.1


@pytest.mark.parametrize("known", [[], [(1, 0)], [(1, 1)]])
def test_fit_handles_empty_or_single_class_labels(spark, known):
    docs_df = make_documents_df(spark, [(1, "One. Two")])
    model = fit_toxicity(docs_df, labels(spark, known))
    assert 0 < model.score(docs_df).first().score < 1
    assert model.score(make_documents_df(spark, [])).count() == 0


def test_sentence_toxicity_meets_f1_threshold_on_held_out_documents(spark):
    large_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    true_labels = dict(read_stored_rows(large_dir, "labels", "doc_id", "toxic"))
    scored = queries.sentence_toxicity(spark, large_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scored
    )
    outcomes = [
        (true_labels[row.doc_id], row.predicted)
        for row in scored
        if row.held_out and row.doc_id in true_labels
    ]
    true_positives = outcomes.count((1, 1))
    errors = outcomes.count((0, 1)) + outcomes.count((1, 0))
    assert 2 * true_positives / (2 * true_positives + errors) >= 0.85
