"""Test the CRF against exhaustive enumeration, and the quality classifier on unseen texts."""

from itertools import pairwise, product

import numpy as np
import pytest

from docsheaf.llm.crf import marginals, negative_log_likelihood
from docsheaf.llm.quality import QualityModel, fit_quality_model, score_quality
from tests.helpers import create_df, tuples, values
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    create_noisy_documents,
)

LABEL_SCHEMA = "doc_id long, quality int"


def junk(seed, n_words):
    """Generate deliberately corrupted synthetic text."""
    text = generate_prose(seed, n_words, line_words=15)
    variants = [
        text.replace(" ", "### "),
        text.upper().replace(" ", "!! "),
        "spam " * n_words,
    ]
    return variants[seed % 3]


@pytest.fixture(scope="module")
def model(spark):
    texts = {
        n: generate_prose(n, 20 + n, 15) if n % 2 else junk(n, 20 + n)
        for n in range(120)
    }
    invalid_labels = [(None, 1), (1, None), (3, 7), (999, 0), (0, 1)]
    labels_df = create_df(
        spark, LABEL_SCHEMA, *((n, n % 2) for n in texts), *invalid_labels
    )
    return fit_quality_model(
        create_noisy_documents(spark, texts), labels_df, max_examples=100
    )


def test_marginals_and_likelihood_match_exhaustive_enumeration():
    rng = np.random.default_rng(0)
    bounds = np.array([0, 1, 6, 8])
    features = rng.normal(size=(8, 3))
    parameters = rng.normal(size=4)
    emissions = features @ parameters[:-1]
    labels = rng.integers(2, size=8)
    expected, loss = [], 0
    for start, end in pairwise(bounds):
        labellings = np.array(list(product([0, 1], repeat=end - start)))
        n_self_transitions = (labellings[:, 1:] == labellings[:, :-1]).sum(axis=1)
        weights = np.exp(
            labellings @ emissions[start:end] + parameters[-1] * n_self_transitions
        )
        expected.extend(weights @ labellings / weights.sum())
        loss -= np.log(
            weights[(labellings == labels[start:end]).all(axis=1)][0] / weights.sum()
        )

    def evaluate_loss(point):
        return negative_log_likelihood(point, features, labels, bounds)

    numerical_gradient = [
        (evaluate_loss(parameters + step)[0] - loss) / 1e-6 for step in 1e-6 * np.eye(4)
    ]
    assert marginals(emissions, parameters[-1], bounds) == pytest.approx(expected)
    assert evaluate_loss(parameters)[0] == pytest.approx(loss)
    assert evaluate_loss(parameters)[1] == pytest.approx(numerical_gradient, abs=1e-4)


def test_classifies_unseen_texts(spark, model):
    texts = [
        generate_prose(n, 70, 15) if n % 2 else junk(n, 70) for n in range(500, 540)
    ]
    scored_df = score_quality(
        documents(spark, texts), QualityModel.from_json(model.to_json())
    )
    assert values(scored_df, "predicted", "doc_id") == [0, 1] * 20


def test_lines_are_scored_individually_and_weighted_by_length(spark, model):
    clean_text = generate_prose(600, 150, 15)
    junk_text = junk(600, 45)
    scored_df = score_quality(documents(spark, [f"{clean_text}\n{junk_text}"]), model)
    ((score, line_scores),) = tuples(scored_df, "score", "line_scores")
    assert [round(line_score) for line_score in line_scores] == [1] * 10 + [0] * 3
    assert score == pytest.approx(
        len(clean_text) / len(clean_text + junk_text), abs=0.05
    )


def test_edge_case_scores_are_valid_and_depend_only_on_text(spark, model):
    docs_df = create_noisy_documents(
        spark, dict(enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 200_000, 40)]))
    )
    scores = tuples(score_quality(docs_df, model), "text", "score")
    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert (
        len(set(scores)) == len(dict(scores)) and dict(scores)[None] == dict(scores)[""]
    )


def test_model_without_training_examples_accepts_all_documents(spark):
    model = fit_quality_model(documents(spark, []), create_df(spark, LABEL_SCHEMA))
    scored_df = score_quality(documents(spark, ["any"]), model)
    assert tuples(scored_df, "score", "predicted") == [(0.5, 1)]
    assert score_quality(documents(spark, []), model).count() == 0
