"""Repeated passages found with the De Bruijn graph match a brute-force sliding-window reference."""

from random import Random

import pytest

from tests.llm.support import corpus, edge_case_documents, generate_text
from tests.support import assert_same_rows
from tillstone.llm.de_bruijn import (
    PASSAGE_WINDOWS,
    compact_nonbranching_paths,
    find_repeated_edges,
)
from tillstone.llm.repeated_passages import remove_repeated_passages


def reference_remove_repeats(docs: list[tuple], window: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(docs), key=lambda doc: (doc[0] is None, doc[0] or 0)
    ):
        words, removed = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            removed.update(range(start, start + window) if ngram in seen else ())
            seen.add(ngram)
        remaining_words = [
            word for index, word in enumerate(words) if index not in removed
        ]
        results[doc_id, text] = (
            doc_id,
            len(words),
            len(removed),
            None if text is None else remaining_words,
        )
    return [results[doc] for doc in docs]


def spark_remove_repeats(spark, docs: list[tuple], **options) -> list[tuple]:
    rows = remove_repeated_passages(corpus(spark, docs), **options).collect()
    return [
        (*row[:3], None if row.text is None else row.text.encode().split())
        for row in rows
    ]


@pytest.mark.usefixtures("tiny_groups_are_hot")
@pytest.mark.parametrize(("window", "fingerprint_bits"), [(11, 63), (9, 7)])
def test_branching_repeats_are_exact_even_if_fingerprints_collide(
    spark, window, fingerprint_bits
):
    rng = Random(window)
    docs = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(60))))
        for doc_id in rng.sample(range(99), 50)
    ]
    docs += [(100, "a " * 700), (101, "b a c " * 300)]
    actual = spark_remove_repeats(
        spark, docs, window=window, fingerprint_bits=fingerprint_bits
    )
    assert_same_rows(actual, reference_remove_repeats(docs, window))


@pytest.mark.usefixtures("tiny_groups_are_hot")
def test_handles_duplicates_shared_passages_and_edge_cases(spark):
    passage = generate_text(1, 60)
    long_text = generate_text(2, 3 * PASSAGE_WINDOWS)
    words = passage.split()
    docs = [
        *(
            (doc_id, f"{generate_text(doc_id, 30)} {passage}")
            for doc_id in range(100, 140)
        ),
        (7, long_text),
        (3, long_text.replace("\n", " \t")),
        (200, " ".join(words[:19])),
        (201, " ".join(words[:20])),
        (202, passage.upper()),
        (None, passage),
        *edge_case_documents(),
    ]
    assert_same_rows(
        spark_remove_repeats(spark, docs), reference_remove_repeats(docs, 20)
    )


def test_preserves_whitespace_in_remaining_text(spark):
    docs_df = corpus(spark, [(1, "a b c"), (2, " x\na  b c\ny\tz\n")])
    result_df = remove_repeated_passages(docs_df, window=3).selectExpr(
        "text", "repeats.start", "repeats.end"
    )
    assert_same_rows(result_df, [("a b c", [], []), (" x\ny\tz\n", [1], [4])])


def test_paths_end_where_the_graph_branches(spark):
    """Three passages traverse the edge sequences (1 2 3 4 5), (1 2 3 4 6) and (7 3 4)."""
    walks = {
        0: [1, 2, 3, 4, 5],
        PASSAGE_WINDOWS: [1, 2, 3, 4, 6],
        2 * PASSAGE_WINDOWS: [7, 3, 4],
    }
    occurrences = [
        (kmer, [-start, *walk][offset], start + offset)
        for start, walk in walks.items()
        for offset, kmer in enumerate(walk)
    ]
    paths_df = compact_nonbranching_paths(
        find_repeated_edges(
            spark.createDataFrame(occurrences, "kmer long, before long, at long")
        )
    )
    assert_same_rows(
        paths_df.select("kmer", "uses", "origin", "length"),
        [(1, 2, 0, 2), (3, 3, 2, 2)],
    )
