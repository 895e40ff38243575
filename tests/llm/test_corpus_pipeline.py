"""Test each pipeline stage on the output of the previous one. The texts and the password are synthetic."""

from collections import defaultdict

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import (
    corpus,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, assert_same_rows
from tillstone.llm.tables import BENCHMARK, CORPUS_TABLES, DOCUMENTS
from tillstone.llm.tokenizer import Tokenizer
from tillstone.sources.files import write_and_read

BENCHMARK_TEXT = generate_text(1, 30)
DROPPED_BY_STAGE = {
    "toxicity": [(1, f"{generate_text(2, 200)} You are an idiot and I will hurt you.")],
    "near_duplicates": [
        (3, f"{generate_text(2, 200)} More."),
        (905, generate_text(905, 70)),
        (905, generate_text(905, 70)),
    ],
    "decontamination": [(4, f"{generate_text(3, 100)} {BENCHMARK_TEXT}")],
    "secrets": [(5, "Log in with password=hunter2345 today.")],
}
# The toxic near-duplicate has the lower ID, but it is filtered out before deduplication.
DOCS = [
    (2, generate_text(2, 200)),
    *(rows[0] for rows in DROPPED_BY_STAGE.values()),
    *edge_case_documents(),
]
REDACTED = (5, "Log in with password=[SECRET] today.")


def write_corpus(folder, rows_by_table) -> str:
    for table in CORPUS_TABLES:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table, [])),
            table.path(str(folder)),
        )
    return str(folder)


def test_each_stage_changes_only_expected_rows(spark, tmp_path):
    folder = write_corpus(tmp_path, {DOCUMENTS: DOCS, BENCHMARK: [(1, BENCHMARK_TEXT)]})
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    docs, expected = corpus(spark, DOCS), list(DOCS)
    for name, stage in cleaning_stages:
        docs = write_and_read(
            stage(spark, with_conflicting_columns(docs), folder), str(tmp_path / name)
        )
        for row in DROPPED_BY_STAGE[name]:
            expected.remove(row)
        expected += [REDACTED] * (name == "secrets")
        assert docs.dtypes == DOCUMENTS.empty(spark).dtypes
        assert_same_rows(docs.select("doc_id", "text"), expected)
    assert docs.filter("NOT n_chars <=> length(text)").isEmpty()
    assert_same_rows(
        pack(spark, with_conflicting_columns(docs), folder)
        .filter("piece = 0")
        .select("doc_id"),
        docs.select("doc_id"),
    )


def test_end_to_end_output_decodes_to_cleaned_texts(spark, tmp_path):
    folder = write_corpus(
        tmp_path,
        {
            DOCUMENTS: [*DOCS[:5], (6, generate_text(6, 3_000))],
            BENCHMARK: [(1, BENCHMARK_TEXT)],
        },
    )
    tokens_by_doc = defaultdict(list)
    for sequence in sorted(corpus_pipeline.run(spark, folder).collect()):
        tokens_by_doc[sequence.doc_id] += sequence.token_ids
    decode = Tokenizer().encoding.decode
    assert [
        (doc_id, decode(token_ids[:-1])) for doc_id, token_ids in tokens_by_doc.items()
    ] == [DOCS[0], REDACTED, (6, generate_text(6, 3_000))]


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, {})).isEmpty()
