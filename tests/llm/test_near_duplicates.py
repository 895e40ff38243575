"""Near-duplicate groups from LSH bands and sketches match a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import corpus, edge_case_documents, generate_text
from tests.support import assert_same_rows
from tillstone.llm import near_duplicates
from tillstone.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tillstone.llm.odd_sketches import SimilarityConfig, sketch_distance


def shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def mutate_text(text: str, num_edits: int, rng: Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def brute_force_groups(docs: list[tuple]) -> list[tuple]:
    shingle_sets, groups = [shingles(text) for _, text in docs], list(range(len(docs)))
    for a, b in combinations(range(len(docs)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            groups = [groups[a] if group == groups[b] else group for group in groups]
    ids = [
        [
            doc[0]
            for doc, other in zip(docs, groups)
            if other == group and doc[0] is not None
        ]
        for group in groups
    ]
    min_ids = [min(members, default=None) for members in ids]
    return [
        (doc_id, len(doc_shingles), min_id, doc_id == min_id)
        for (doc_id, _), doc_shingles, min_id in zip(docs, shingle_sets, min_ids)
    ]


@pytest.mark.usefixtures("tiny_groups_are_hot")
def test_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_TEXTS", 16)
    rng, passage = Random(7), generate_text(3, 90)
    chain = [generate_text(4, 120)]
    for _ in range(25):
        chain.append(mutate_text(chain[-1], 2, rng))
    prefix_specs = ((5, 104), (5, 84), (6, 104), (6, 83))
    boundary_texts = [
        " ".join(generate_text(seed, 104).split()[:length])
        for seed, length in prefix_specs
    ]
    texts = [
        *[generate_text(1, 100)] * 40,
        *(mutate_text(generate_text(1, 100), rng.randrange(4), rng) for _ in range(60)),
        # Variants without their source text; most pairs fall just below the similarity threshold.
        *(mutate_text(generate_text(2, 150), 2, rng) for _ in range(70)),
        *(f"{passage} {generate_text(100 + i // 2, 25)} {i}" for i in range(60)),
        *chain,
        *boundary_texts,
        *("One  two", "one\nTWO", "one two three", "É", "é"),
    ]
    docs = [
        *zip(rng.sample(range(800), len(texts)), texts),
        (None, "ONE two"),
        *edge_case_documents(),
    ]
    assert_same_rows(
        find_near_duplicate_groups(corpus(spark, docs)).drop("digest"),
        brute_force_groups(docs),
    )


def test_prunes_templated_documents_that_cannot_match(spark, monkeypatch):
    """The template has 80 shingles, so two documents match if they add at most 20 words in total."""
    node_counts = []
    original_seats = near_duplicates._seats

    def seats_spy(sides_df, store):
        node_counts.append(sides_df.select("node").distinct().count())
        return original_seats(sides_df, store)

    monkeypatch.setattr(near_duplicates, "_seats", seats_spy)
    matched_lengths = [8, *[12] * 30]
    unmatched_lengths = [13, 14] * 200
    docs = [
        (i, f"{generate_text(1, 84)} {generate_text(2 + i, length)}")
        for i, length in enumerate(unmatched_lengths + matched_lengths)
    ]
    expected = brute_force_groups(docs)
    assert (
        sum(is_canonical for *_, is_canonical in expected) == len(unmatched_lengths) + 1
    )
    assert_same_rows(
        find_near_duplicate_groups(corpus(spark, docs)).drop("digest"), expected
    )
    assert node_counts[-1] < 2 * len(matched_lengths)


def test_odd_sketches_estimate_high_similarities_accurately(spark):
    rng, config = Random(8), SimilarityConfig()
    pairs = [
        (generate_text(seed, 400), mutate_text(generate_text(seed, 400), seed % 9, rng))
        for seed in range(180)
    ]
    distance = sketch_distance(
        *(config.fingerprint(side).sketch for side in ("a", "b"))
    )
    distances_df = spark.createDataFrame(pairs, "a string, b string").withColumn(
        "distance", distance
    )
    errors = {True: [], False: []}
    for a, b, hamming_distance, estimate in distances_df.select(
        "*", config.estimate(F.col("distance"))
    ).collect():
        jaccard = len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
        errors[jaccard > 0.94].append(abs(estimate - jaccard))
        assert hamming_distance <= config.distance_limit()
    assert (
        sum(errors[True]) / len(errors[True]) < 0.01
        and sum(errors[False]) / len(errors[False]) < 0.025
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 200)
    expected = [
        (2, text, "en"),
        (5, generate_text(2, 50)),
        (None, generate_text(3, 50)),
        (8, None),
        (9, ""),
    ]
    duplicates = [
        (7, text),
        (None, text),
        (3, mutate_text(text, 1, Random(9))),
        (5, generate_text(2, 50)),
    ]
    assert_same_rows(
        drop_near_duplicates(corpus(spark, duplicates + expected)),
        corpus(spark, expected),
    )
