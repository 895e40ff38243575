"""Regex patterns and Markov chains flag secrets but not ordinary identifiers. All credentials are fake."""

import hashlib
import re
import string
from random import Random

import numpy as np
import pytest

from tests.llm.support import corpus, edge_case_documents
from tests.support import assert_same_rows, read_rows
from tillstone.llm.queries import document_secrets
from tillstone.llm.secret_scan import (
    PATTERN_KINDS,
    fit_secret_scanner,
    generate_training_samples,
)
from tillstone.llm.tables import DOCUMENTS

RANDOM_KEY = "q7ZxK2mV9bTr4LwP0sYd8HnC3fGj"


def reference_secret_spans(text: str | None) -> list[tuple]:
    rules = (
        (
            "assign",
            r"""(?ia)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            6,
        ),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    )
    spans = [
        (kind, *match.span())
        for kind, pattern, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def scanner(spark, sample_folder):
    return fit_secret_scanner(
        generate_training_samples(DOCUMENTS.read(spark, sample_folder))
    )


def test_pattern_spans_match_reference_on_random_text(spark, scanner):
    rng = Random(2)
    fragments = [
        "token",
        "API_KEY",
        "ſecret",
        "=",
        ": ",
        "'",
        '"',
        " ",
        "\n",
        "AKIA",
        "0123456789ab",
        "Q7" * 4,
        "é📦",
        "x",
    ]
    docs = [
        (doc_id, "".join(rng.choices(fragments, k=40))) for doc_id in range(500)
    ] + edge_case_documents()
    rows = corpus(spark, docs).select("text", scanner.spans("text")).collect()
    assert {span.kind for _, spans in rows for span in spans} == {
        *PATTERN_KINDS,
        "random",
    }
    actual = [
        (text, [tuple(span) for span in spans if span.kind in PATTERN_KINDS])
        for text, spans in rows
    ]
    assert_same_rows(actual, [(text, reference_secret_spans(text)) for _, text in docs])


def test_assignment_span_includes_name_and_value(spark, scanner):
    # These credentials are made up for the test.
    expected = {
        "📦 Password = 'hunter22'": [("assign", 2, 22)],
        '{"my_api_key": "abcdef"}': [("assign", 5, 22)],
        "token=short secret:longer": [("assign", 12, 25)],
        f"token={RANDOM_KEY}": [("assign", 0, 34)],
        f"secret=AKIA{'Q7' * 8}": [("assign", 0, 27), ("access", 7, 27)],
        f"passwd={'ab12' * 6}": [("assign", 0, 31), ("hex", 7, 31)],
    }
    rows = (
        corpus(spark, enumerate(expected))
        .select("text", scanner.spans("text"))
        .collect()
    )
    assert_same_rows(
        [(text, [tuple(span) for span in spans]) for text, spans in rows],
        expected.items(),
    )


@pytest.mark.parametrize(
    "letters",
    [string.ascii_letters, string.ascii_lowercase, string.ascii_uppercase, "ABCDEF"],
)
def test_unseen_random_keys_are_flagged(scanner, letters):
    rng = Random(letters)
    keys = ["".join(rng.choices(letters + string.digits, k=36)) for _ in range(500)]
    assert (
        np.mean([scanner.log_ratio(key) >= scanner.min_log_ratio for key in keys])
        >= 0.97
    )


@pytest.mark.parametrize(
    "name",
    [
        "internationalization_settings",
        "AbstractSingletonProxyFactoryBean",
        "MAXIMUM_CONNECTION_TIMEOUT",
        "usr/local/share/applications",
        "quarterly-report-2024-final",
        "Donaudampfschifffahrtsgesellschaft",
        "-" * 60,
        "sk-" + "X" * 40,
    ],
)
def test_unseen_identifiers_are_not_flagged(scanner, name):
    assert scanner.log_ratio(name) < scanner.min_log_ratio


def test_redaction_replaces_each_secret_once(spark, scanner):
    redactions = {
        None: None,
        "": "",
        f"é token = \"{'ab12' * 10}\" and {RANDOM_KEY}.": 'é token = "[SECRET]" and [SECRET].',
        "passwd: short, order 123456789012345678901": "passwd: short, order 123456789012345678901",
    }
    docs_df = corpus(spark, enumerate(redactions))
    assert_same_rows(
        docs_df.select("text", scanner.redact(scanner.redact("text"))),
        redactions.items(),
    )


def test_untrained_scanner_uses_only_patterns(spark):
    docs_df = corpus(spark, [(1, f"secret:hunter22 {RANDOM_KEY}"), (None, None)])
    untrained_scanner = fit_secret_scanner(generate_training_samples(docs_df))
    assert_same_rows(
        docs_df.select(untrained_scanner.spans("text").kind), [(["assign"],), ([],)]
    )


def test_document_secrets_counts_and_hashes_pattern_spans(spark, sample_folder):
    def build_expected_row(doc: dict) -> tuple:
        spans = reference_secret_spans(doc["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS)
        return (
            doc["doc_id"],
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    assert_same_rows(
        document_secrets(spark, sample_folder),
        map(build_expected_row, read_rows(DOCUMENTS, sample_folder)),
    )
