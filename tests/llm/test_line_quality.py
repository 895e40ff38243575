"""Test that the linear-chain CRF matches brute-force enumeration and separates synthetic boilerplate from prose."""

from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest

from tests.llm.support import (
    corpus,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tillstone.llm.chain_crf import ChainCrf
from tillstone.llm.line_quality import fit_quality_model, build_spliced_examples
from tillstone.llm.tables import DOCUMENTS, LABELS


def reference_counts(text: str | None) -> tuple:
    text = text or ""
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 2 * num_repeated_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def menu(seed: int) -> str:
    return " | ".join(generate_text(seed, 8).split())


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on line-level labels, including blank lines, null labels and lines past the end of the labels."""
    line_labels = [False, False, True, True, None, True, False]
    examples = [
        (
            f"{menu(n)}\n{menu(-n)}\n\n{generate_text(n, 75)}\n{menu(n + 99)}\nUnlabelled",
            line_labels,
        )
        for n in range(1, 40)
    ]
    examples += [(None, line_labels), ("", []), ("a", None)]
    train_df = spark.createDataFrame(examples, "text string, is_content array<boolean>")
    return fit_quality_model(with_conflicting_columns(train_df))


def test_decoding_and_expectations_match_enumeration():
    rng = np.random.default_rng(3)
    crf = ChainCrf(rng.normal(size=(4, 3)), rng.normal(size=(3, 3)))
    lengths = np.array([3, 0, 1, 5, 2])
    features = rng.normal(size=(lengths.sum(), 4))
    best_labels = []
    marginals = []
    transitions = np.zeros((3, 3))
    for emissions in filter(len, np.split(features @ crf.emission, np.cumsum(lengths))):
        paths = np.array(list(product(range(3), repeat=len(emissions))))
        potentials = np.exp(
            emissions[range(len(emissions)), paths].sum(1)
            + crf.transition[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        best_labels += paths[potentials.argmax()].tolist()
        marginals.append(
            np.tensordot(potentials / potentials.sum(), np.eye(3)[paths], 1)
        )
        np.add.at(
            transitions,
            (paths[:, :-1], paths[:, 1:]),
            (potentials / potentials.sum())[:, None],
        )
    assert crf.decode(features, lengths).tolist() == best_labels
    assert crf.expectations(features, lengths) == (
        pytest.approx(np.vstack(marginals)),
        pytest.approx(transitions),
    )


def test_counts_match_reference_implementation(spark, model):
    rng = Random(4)
    fragments = [
        "a ",
        "b ",
        "é ",
        "#<",
        "\n",
        "\n",
        "\r\n",
        " ",
        "\t",
        "📦 ",
        "one two three ",
    ]
    docs = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(150))))
        for doc_id in range(300)
    ]
    half_repeated = (
        f"{generate_text(1, 25)} {generate_text(1, 25)} {generate_text(2, 50)}"
    )
    docs += [
        (1, generate_text(1, 49)),
        (2, generate_text(1, 50)),
        (3, half_repeated),
        *edge_case_documents(),
    ]
    rows = corpus(spark, docs).select("text", model.assess("text")).collect()
    assert_same_rows(
        [(text, *result[:6]) for text, result in rows],
        [(text, *reference_counts(text)) for _, text in docs],
    )
    assert not any(result.kept and result.base_failed for _, result in rows)


def test_labels_boilerplate_lines_and_filters_by_content_ratio(spark, model):
    mostly_prose = f"{menu(200)}\n\n{generate_text(201, 100)}\n{menu(202)}\n{menu(203)}"
    mostly_menus = "\n".join([generate_text(204, 25), *map(menu, range(205, 212))])
    docs = corpus(spark, [(1, mostly_prose), (2, mostly_menus)]).withColumn(
        "found", model.assess("text")
    )
    result_df = docs.select(
        "doc_id", "found.base_failed", "found.kept", "found.boilerplate_lines"
    )
    assert_same_rows(
        result_df,
        [(1, False, True, [0, 6, 7]), (2, False, False, [1, 2, 3, 4, 5, 6, 7])],
    )


def test_model_trained_on_document_labels_generalizes_to_held_out_documents(
    spark, sample_folder
):
    docs = DOCUMENTS.read(spark, sample_folder)
    labels = LABELS.read(spark, sample_folder)
    model = fit_quality_model(
        build_spliced_examples(
            with_conflicting_columns(docs),
            with_conflicting_columns(labels.filter("doc_id % 2 = 0")),
        )
    )
    held_out = (
        docs.join(labels.filter("doc_id % 2 = 1"), "doc_id")
        .select("quality", model.assess("text"))
        .collect()
    )
    for quality, min_recall in ((0, 0.9), (1, 0.99)):
        predictions = [
            result.kept
            for label, result in held_out
            if label == quality and not result.base_failed
        ]
        assert predictions.count(bool(quality)) >= min_recall * len(predictions) > 0


def test_model_trained_without_labels_treats_all_lines_as_content(spark):
    docs = corpus(spark, [(1, "\n".join(map(menu, range(9)))), (None, None)])
    model = fit_quality_model(
        build_spliced_examples(
            docs, corpus(spark, [(1, None, None), (None, 0, 0)], LABELS)
        )
    )
    assert_same_rows(docs.select(model.assess("text").kept), [(True,), (False,)])
