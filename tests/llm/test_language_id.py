"""Test the byte-level language classifier with a gradient check and held-out documents."""

import zlib

import numpy as np
import pytest

from tests.llm.support import corpus, edge_case_documents, generate_text
from tests.support import read_rows
from tillstone.llm.language_id import WINDOW_BYTES, ByteNetwork, fit_language_model
from tillstone.llm.queries import document_languages
from tillstone.llm.tables import DOCUMENTS

TO_GREEK = str.maketrans("abdefgiklmnoprstuv", "αβδεφγικλμνοπρστυω")
LABELLED = [
    *((seed, generate_text(seed, 80), "latin") for seed in range(30)),
    *(
        (seed, generate_text(seed, 80).lower().translate(TO_GREEK), "greek")
        for seed in range(30, 33)
    ),
    (40, generate_text(40, 80), None),
    (41, None, "unseen"),
    (42, "1234", "unseen"),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(corpus(spark, LABELLED), max_examples=20, steps=40)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    weights = ByteNetwork.initial(3, rng).weights.astype(float)
    windows = rng.integers(0, 256, (WINDOW_BYTES, 5))
    labels = np.array([0, 1, 2, 0, 1])
    delta = 1e-7 * rng.normal(size=len(weights))
    loss_plus, loss_minus = (
        -np.log(
            ByteNetwork(perturbed_weights).probabilities(windows)[range(5), labels]
        ).mean()
        for perturbed_weights in (weights + delta, weights - delta)
    )
    assert ByteNetwork(weights).gradient(windows, labels) @ delta == pytest.approx(
        (loss_plus - loss_minus) / 2, rel=1e-4
    )


def test_predicts_language_of_held_out_documents(spark, sample_folder):
    languages = {
        row["doc_id"]: row["lang"] for row in read_rows(DOCUMENTS, sample_folder)
    }
    rows = document_languages(spark, sample_folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted(languages)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) and 0 < row.score <= 1
        for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.99
    )


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    text = f"{generate_text(50, 3_000)} {generate_text(51, 9_000).lower().translate(TO_GREEK)}"
    (prediction,) = corpus(spark, [(1, text)]).select(model.identify("text")).first()
    assert model.languages == ("greek", "latin")
    assert (prediction.lang_pred, prediction.score) == (
        "greek",
        pytest.approx(0.85, abs=0.05),
    )


def test_texts_without_letters_are_undetermined(spark, model):
    rows = (
        corpus(spark, [*edge_case_documents(), (1, "12 + 3 📦")])
        .select("text", model.identify("text"))
        .collect()
    )
    assert len(rows) == len(edge_case_documents()) + 1
    for text, (language, score) in rows:
        assert (language in model.languages and 0.5 <= score <= 1) == any(
            map(str.isalpha, text or "")
        )
        assert (language == "und") == (score == 0)


def test_model_trained_without_labels_predicts_undetermined(spark):
    docs = corpus(spark, [(1, "Some words")])
    assert tuple(docs.select(fit_language_model(docs).identify("text")).first()[0]) == (
        "und",
        0.0,
    )
