"""Test benchmark decontamination and check positional index searches against a brute-force scan."""

import re
from random import Random

import pytest

from tests.llm.support import corpus, edge_case_documents, generate_text
from tests.support import assert_same_rows
from tillstone.llm import inverted_index
from tillstone.llm.decontamination import (
    compute_benchmark_overlap,
    drop_contaminated,
    compute_index_overlap,
)
from tillstone.llm.inverted_index import build_index, find_phrases
from tillstone.llm.tables import BENCHMARK

RANDOM = Random(1)
SMALL_VOCABULARY = ["a", "A", "b", "c,", "É", "é", "7", "rare"]
DOCS = [
    (
        doc_id,
        " ".join(
            RANDOM.choices(SMALL_VOCABULARY, range(8, 0, -1), k=RANDOM.randrange(40))
        ),
    )
    for doc_id in range(60)
]
ITEMS = [
    (item_id, "-".join(RANDOM.choices(SMALL_VOCABULARY, k=RANDOM.randrange(7))))
    for item_id in range(25)
]


def terms(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_matches(window: int | None, slop: int) -> list[tuple]:
    matches = []
    for item_id, item_terms in (
        (item_id, terms(text)) for item_id, text in ITEMS if terms(text)
    ):
        phrase_length = min(window or len(item_terms), len(item_terms))
        for phrase in {
            tuple(item_terms[i : i + phrase_length])
            for i in range(len(item_terms) - phrase_length + 1)
        }:
            for doc_id, doc_terms in ((doc_id, terms(text)) for doc_id, text in DOCS):
                for start in (
                    position
                    for position, term in enumerate(doc_terms)
                    if term == phrase[0]
                ):
                    candidates = enumerate(
                        doc_terms[start : start + phrase_length + slop], start + 1
                    )
                    ends = [
                        next(
                            (end for end, term in candidates if term == query_term),
                            None,
                        )
                        for query_term in phrase
                    ]
                    matches += (
                        [(str(item_id), doc_id, start, ends[-1])] if ends[-1] else []
                    )
    return matches


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    return build_index(
        corpus(spark, DOCS),
        str(tmp_path_factory.mktemp("index") / "segments"),
        segment_bytes=300,
    )


@pytest.mark.parametrize(("window", "slop"), [(None, 0), (3, 0), (None, 3), (2, 1)])
def test_phrase_and_proximity_search_match_brute_force(
    spark, index, monkeypatch, window, slop
):
    monkeypatch.setattr(inverted_index, "CANDIDATES_AT_ONCE", 40)
    matches_df = find_phrases(
        index, corpus(spark, ITEMS, BENCHMARK), window, slop, block_bytes=150
    )
    assert_same_rows(matches_df.drop("row_key"), brute_force_matches(window, slop))


def test_empty_benchmark_flags_no_documents(spark, index):
    expected = [(doc_id, len(terms(text)), 0, [], False) for doc_id, text in DOCS]
    assert_same_rows(
        compute_index_overlap(index, corpus(spark, [], BENCHMARK)), expected
    )


def test_overlap_counts_words_once_and_threshold_is_inclusive(spark):
    long_item = generate_text(1, 15)
    short_item = "Two words"
    null_id_item = generate_text(2, 13)
    items = [
        (10, long_item),
        (10, long_item),
        (9, short_item),
        (None, null_id_item),
        (3, None),
        (4, "?!"),
    ]
    cases = {
        (1, f"{generate_text(3, 285)} {long_item.upper()}"): (300, 15, ["10"], True),
        (2, f"{generate_text(3, 286)} {long_item}"): (301, 15, ["10"], False),
        (3, " ".join(long_item.split()[:12])): (12, 0, [], False),
        (4, f"two_words {long_item} TWO, words"): (19, 19, ["10", "9"], True),
        (None, null_id_item): (13, 13, [], True),
    }
    expected_edge_cases = [
        (doc_id, len(terms(text)), 0, [], False)
        for doc_id, text in edge_case_documents()
    ]
    overlap_df = compute_benchmark_overlap(
        corpus(spark, [*cases, *edge_case_documents()]), corpus(spark, items, BENCHMARK)
    )
    assert_same_rows(
        overlap_df,
        [
            *((doc_id, *result) for (doc_id, _), result in cases.items()),
            *expected_edge_cases,
        ],
    )


def test_only_contaminated_rows_are_dropped(spark):
    item = generate_text(1, 20)
    clean_rows = [(1, generate_text(2, 30)), (None, generate_text(3, 30)), (2, None)]
    docs = corpus(spark, [*clean_rows, (1, item), (None, item), (5, item), (5, item)])
    assert_same_rows(
        drop_contaminated(docs, corpus(spark, [(0, item)], BENCHMARK)),
        corpus(spark, clean_rows),
    )
