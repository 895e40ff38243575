"""Toxicity is classified by clause rather than by word. The insults and threats are synthetic test data."""

from pathlib import Path

import numpy as np
import pytest

from tests.llm.support import corpus, edge_case_documents, generate_text
from tests.support import assert_same_rows
from tillstone.llm.queries import document_toxicity
from tillstone.llm.tables import LABELS
from tillstone.llm.toxicity import drop_toxic, fit_toxicity_model
from tillstone.llm.transducers import Transducer

CLAUSES = {
    "You are such an idiot.": True,
    "YOU’RE STUPID…": True,
    "Stupid, stupid moron": True,
    "I will hurt you.": True,
    "I am going to kill them": True,
    "Ich werde dich schlagen!": True,
    "No, you are an idiot": True,
    "She said hello. You idiot!": True,
    'He wrote "hello" and you are an idiot': True,
    'It is a 5" nail and you are an idiot': True,
    'You are an "idiot\nand that is all"': True,
    'A 5" nail.\n"You are an idiot" is the title.': False,
    "That was a stupid mistake.": False,
    "You are not an idiot.": False,
    "I don't think you are stupid.": False,
    "I will never hurt you.": False,
    "I will kill the process for you.": False,
    "He said that you are an idiot.": False,
    "“I will hurt you”, the letter began.": False,
    "Thank you. Stupid weather today.": False,
}


def test_transducer_composition_matches_sequential_execution():
    rng = np.random.default_rng(5)
    first, second = (
        Transducer(
            rng.integers(0, size, (size, 4)),
            rng.integers(0, 4, (size, 4)),
            rng.random((size, 4)),
        )
        for size in (3, 5)
    )
    symbols = rng.integers(0, 4, 200)
    lengths = np.array([50, 0, 1, 149])
    first_output, first_weights = first.run(symbols, lengths)
    second_output, second_weights = second.run(first_output, lengths)
    expected = pytest.approx(second_output), pytest.approx(
        first_weights * second_weights
    )
    assert first.then(second).run(symbols, lengths) == expected


def test_grammar_classifies_clauses_without_labels(spark):
    docs_df = corpus(spark, enumerate(CLAUSES))
    model = fit_toxicity_model(docs_df, corpus(spark, [], LABELS))
    assert_same_rows(
        docs_df.select("text", model.score("text") >= 0.5), CLAUSES.items()
    )


def test_learns_insult_stems_and_applies_grammar_rules(spark):
    """One toxic text appears 40 times; its benign words must not be learned as insults."""
    suffixes = ["le", "ling", "led", "ler", "lers"]
    toxic = [
        (
            n,
            f"{generate_text(n, 20)} wuzz{suffixes[n % 5]} {generate_text(-n, 9)} wuzz{suffixes[n % 3]}",
        )
        for n in range(1, 30)
    ]
    toxic += [(n, f"{generate_text(777, 60)} wuzzle wuzzler") for n in range(30, 70)]
    clean = [(n, generate_text(n, 40)) for n in range(100, 200)] + edge_case_documents()
    labels = [
        (doc_id, None, int((doc_id, text) in toxic)) for doc_id, text in toxic + clean
    ] + [(1, 1, 1), (2, 1, None)]
    model = fit_toxicity_model(
        corpus(spark, toxic + clean), corpus(spark, labels, LABELS)
    )

    eval_clean = [
        (1, "You are not a wuzzle."),
        (2, generate_text(777, 60)),
        *edge_case_documents(),
    ]
    eval_toxic = [
        (3, "You wuzzlebrain!"),
        (4, f"{generate_text(5, 30_000)} You wuzzle, you wuzzler."),
    ]
    assert_same_rows(
        drop_toxic(corpus(spark, eval_clean + eval_toxic), model),
        corpus(spark, eval_clean),
    )


def test_held_out_recall_and_false_positive_rate(spark, sample_folder):
    folder = str(Path(sample_folder).with_name("sf0.1"))
    scored = (
        document_toxicity(spark, folder)
        .join(LABELS.read(spark, folder), "doc_id")
        .where("held_out")
        .toPandas()
    )
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.5)).all()
    )
    assert scored.predicted[scored.toxic == 1].mean() >= 0.9
    assert scored.predicted[scored.toxic == 0].mean() <= 0.005
