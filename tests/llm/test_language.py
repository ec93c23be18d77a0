"""Tests for bidirectional GRU gradients and language identification."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import make_documents_df, values_sorted_by, random_text, table
from tests.support import read_stored_rows, values
from tunelens.llm import queries
from tunelens.llm.gru import PADDING, BidirectionalGru
from tunelens.llm.language import fit_language_model, identify_language, language_spans

SYLLABLES = {"aa": "ka lo mi ne su", "bb": "ak ol im en us", "cc": "жа ло ми не су"}


@pytest.fixture
def network():
    return BidirectionalGru._make(
        w.astype(float) for w in BidirectionalGru.random(3, 2, np.random.default_rng(0))
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    langs = list(SYLLABLES) * 20
    rows = [
        (i, random_text(rng, 40, SYLLABLES[lang]), lang) for i, lang in enumerate(langs)
    ]
    edge_cases = [
        (None, None, "xx"),
        (100, "123", "xx"),
        (101, "no language", None),
        rows[0],
    ]
    return fit_language_model(table(spark, "documents", rows + edge_cases), steps=120)


def test_gradients_match_finite_differences(network):
    windows = np.array([[1, 2, 3, 1, 2], [3, 3, 1, PADDING, PADDING]]).T
    targets = np.array([[0, 0, 1, 1, 1], [1, 1, 1, 0, 0]]).T
    rng = np.random.default_rng(1)
    for name, gradient in network.gradients(windows, targets)[1]._asdict().items():
        perturbation = 1e-6 * rng.normal(size=gradient.shape)
        plus, minus = (
            network._replace(**{name: getattr(network, name) + sign * perturbation})
            for sign in (1, -1)
        )
        loss_delta = (
            plus.gradients(windows, targets)[0] - minus.gradients(windows, targets)[0]
        )
        assert loss_delta / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-5
        )


def test_network_ignores_padding_and_uses_bidirectional_context(network):
    def predict_second_byte(*symbols):
        return network.probabilities(np.array([symbols]).T)[:, 1, 0]

    assert predict_second_byte(1, 2, 3, PADDING, PADDING) == pytest.approx(
        predict_second_byte(1, 2, 3)
    )
    assert predict_second_byte(9, 2, 3) != pytest.approx(predict_second_byte(1, 2, 3))
    assert predict_second_byte(1, 2, 9) != pytest.approx(predict_second_byte(1, 2, 3))


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, model):
    rng = random.Random(1)
    texts = [random_text(rng, 12, syllables) for syllables in SYLLABLES.values()]
    texts += [
        f"{random_text(rng, 2_000, SYLLABLES['aa'])} {random_text(rng, 50_000, SYLLABLES['bb'])}"
    ]
    docs = make_documents_df(spark, [*texts, texts[0], None, "", "12 + 3 😀"])
    actual = identify_language(docs.withColumn("lang_pred", F.lit(1)), model)
    _, langs, scores = zip(*values(actual, "doc_id", "lang_pred", "lang_score"))
    assert model.languages == list(SYLLABLES)
    assert langs == ("aa", "bb", "cc", "bb", "aa", "und", "und", "und")
    assert min(scores[:5]) > 0.5 and max(scores) <= 1 and scores[5:] == (0, 0, 0)


def test_spans_cover_mixed_text_and_switch_near_language_boundary(spark, model):
    first, second = (
        random_text(random.Random(2), 60, SYLLABLES[lang]).encode()
        for lang in ("aa", "cc")
    )
    docs = make_documents_df(spark, [None, (first + second).decode(), ""])
    null_text_spans, spans, empty_text_spans = values_sorted_by(
        language_spans(docs, model), "lang_spans"
    )
    labels = np.repeat(
        [span["lang"] for span in spans], [span["length"] for span in spans]
    )
    assert null_text_spans == empty_text_spans == []
    assert (labels == np.repeat(["aa", "cc"], [len(first), len(second)])).mean() > 0.95


def test_language_is_undetermined_without_training_labels(spark):
    docs = make_documents_df(spark, ["some words"])
    assert values_sorted_by(
        identify_language(docs, fit_language_model(docs)), "lang_pred"
    ) == ["und"]


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    true_labels = dict(
        values(read_stored_rows(sample_dir, "documents"), "doc_id", "lang")
    )
    rows = queries.document_languages(spark, sample_dir).collect()
    assert len(rows) == len(true_labels)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.97
    )
