"""Test CommonMark block parsing on synthetic Markdown documents."""

from datetime import datetime

from tests.support import assert_same_rows, make_dataframe
from tillstone.operators.reports import queries
from tillstone.operators.reports.blocks import markdown_blocks
from tillstone.sources.tables import INSIGHT_LOG, REPORT_DOCUMENTS

# Map each input to its expected blocks: (kind, list depth, quote depth, item number, text).
OUTLINE_CASES = {
    None: [],
    " \n\t\n": [],
    "3. a\n\n3. b\nlazy\n\n   more\n3) c\n-\n- d": [
        ("paragraph", 1, 0, 1, "a"),
        ("paragraph", 1, 0, 2, "b lazy"),
        ("paragraph", 1, 0, 2, "more"),
        ("paragraph", 1, 0, 1, "c"),
        ("paragraph", 1, 0, 2, "d"),
    ],
    "In\r2025. we\r    grew\r***": [
        ("paragraph", 0, 0, None, "In 2025. we grew"),
        ("rule", 0, 0, None, None),
    ],
    "> - a\n>\t- > b\n>\n> c": [
        ("paragraph", 1, 1, 1, "a"),
        ("paragraph", 2, 2, 1, "b"),
        ("paragraph", 0, 1, None, "c"),
    ],
    "![Fig. [2]](a [b].png) [note [3]](c) [[4](d)]": [
        ("paragraph", 0, 0, None, "note [3] [4]")
    ],
    "- " * 40 + "deep": [("paragraph", 40, 0, 1, "deep")],
    "\ta\n\n\t\tb\n\n  ~~~\n   c\t*d*\n\n": [
        ("code", 0, 0, None, "a\n\n\tb"),
        ("code", 0, 0, None, " c\t*d*\n"),
    ],
    "> ```\n> a\nb": [("code", 0, 1, None, "a"), ("paragraph", 0, 0, None, "b")],
    "a\nb | c\n--|--\nd\n\n![only (1)](my chart (2).png)": [
        ("paragraph", 0, 0, None, "a"),
        ("table", 0, 0, None, None),
        ("paragraph", 0, 0, None, ""),
    ],
    "[A][1] [b] [c] `[b] &lt;` <https://example.org/a_b_>\n\n[1]: /x\n[B]: <y z> 'Why'": [
        ("paragraph", 0, 0, None, "A b [c] [b] &lt; https://example.org/a_b_")
    ],
    "**Margin:** 1 < 2 & &eacute;&#x1F4E6;&#0;&amp;lt; &no; \\&lt; \\! `` a`b ``  \n**cut": [
        ("paragraph", 0, 0, None, "Margin: 1 < 2 & é📦�&lt; &no; &lt; ! a`b **cut")
    ],
}


def test_parses_block_nesting_and_text(spark):
    reports = make_dataframe(
        spark,
        REPORT_DOCUMENTS,
        [(doc_id, "/", text) for doc_id, text in enumerate(OUTLINE_CASES)],
    )
    rows = sorted(markdown_blocks(reports, INSIGHT_LOG.empty(spark)).collect())
    for doc_id, expected in enumerate(OUTLINE_CASES.values()):
        assert [
            (row.kind, *row[5:9]) for row in rows if row.doc_id == doc_id
        ] == expected


def test_assigns_sections_and_deduplicates_documents(spark):
    entry = (
        7,
        None,
        "2026-01-31",
        None,
        "Intro\n\n*Top*\nline\n===\n[x]: y\n### \ntext",
        None,
        datetime(2026, 1, 31),
    )
    blocks = markdown_blocks(
        REPORT_DOCUMENTS.empty(spark), make_dataframe(spark, INSIGHT_LOG, [entry] * 2)
    )
    assert_same_rows(
        blocks.filter("source = 'insight' AND doc_id = 7").select(
            "position", "level", "text", "section"
        ),
        [
            (1, None, "Intro", None),
            (2, 1, "Top line", None),
            (3, 3, "", "Top line"),
            (4, None, "text", ""),
        ],
    )


def test_positions_are_consecutive_from_one_per_document(spark, folder):
    documents = (
        queries.markdown_blocks(spark, folder)
        .groupBy("source", "doc_id")
        .agg({"position": "collect_list"})
    )
    assert all(
        sorted(positions) == list(range(1, len(positions) + 1))
        for _, _, positions in documents.collect()
    )
