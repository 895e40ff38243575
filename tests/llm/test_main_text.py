"""Test main-text extraction on pages not seen during training. All pages are synthetic."""

import html
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import corpus, generate_text
from tests.support import assert_same_rows, read_rows
from tillstone.llm.html_tokens import tokenize
from tillstone.llm.main_text import (
    ExtractionModel,
    find_max_subarray,
    fit_extraction_model,
    label_from_article_tags,
)
from tillstone.llm.queries import page_main_texts
from tillstone.llm.tables import PAGES

FIRST = generate_text(1, 20)
SECOND = generate_text(2, 20)
BOTH_PARAGRAPHS = f"{FIRST}\n\n{SECOND}"
PAGE_TEXTS = {
    None: "",
    "": "",
    "<html><head><title>Only a title</title></head><body> </body>": "",
    "plain 1 < 2 text": "plain 1 < 2 text",
    "<P>Caf&eacute; &amp;amp;\t\n <B>bo</B>ld&#33;<br>next &#x1F4E6;": "Café &amp; bold! next 📦",
    f'<p title="a > b">{FIRST}<script>"</p><p>no"</script><!-- <p>no</p> --><style>p {{}}</style><p>{SECOND}': BOTH_PARAGRAPHS,
    f'<p>{FIRST}</p><div class="ad-slot"><p>Buy {generate_text(3, 9)}</div><p>{SECOND}</p>': BOTH_PARAGRAPHS,
    f'<header>Site</header><p>{FIRST}<form>Your name</form><p>{SECOND}<div id="comments"><p>{generate_text(4, 90)}': BOTH_PARAGRAPHS,
    f'<body class="sidebar"><div class="has-comments"><p class="notice">Cookies<p>{FIRST}<p>{SECOND}</div>': BOTH_PARAGRAPHS,
    f"<form><nav>Home</nav><main><p>{FIRST}<p>{SECOND}</main></form>": BOTH_PARAGRAPHS,
    f"<form><nav>Home</nav><h1>{FIRST}</h1><p>{SECOND}</p><footer>Imprint</footer></form>": BOTH_PARAGRAPHS,
    f'<form><div class="content-sidebar-wrap"><h1>{FIRST}</h1><p>{SECOND}<div class="sidebar">More': BOTH_PARAGRAPHS,
    f'<div id="masthead"><h1>Site</h1></div><p>{FIRST}<div id="comments"><p>{generate_text(4, 90)}</div>': FIRST,
    "<header><div><h1>Only the name of the site</h1></div></header>": "",
    f"<p>{FIRST}</i></table><!-- never closed <p>no": FIRST,
    f"<p>&#{'9' * 5_000}; {FIRST}<a href='{'<' * 50_000}": f"� {FIRST}",
    "<div>" * 20_000 + FIRST: FIRST,
    f"<p>{FIRST}</p>" * 10_000: "\n\n".join([FIRST] * 10_000),
}


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    sums = [
        sum(scores[start:end])
        for start in range(len(scores) + 1)
        for end in range(start, len(scores) + 1)
    ]
    assert sum(scores[find_max_subarray(scores)]) == max(sums)


def test_max_subarray_returns_first_on_tie():
    assert find_max_subarray([-1, 2, -9, 2]) == slice(1, 2)


def test_extracts_text_from_edge_case_and_malformed_html(spark):
    pages = corpus(spark, [(None, None, page) for page in PAGE_TEXTS] * 2, PAGES)
    model = fit_extraction_model(label_from_article_tags(pages))
    assert model == ExtractionModel()
    assert_same_rows(
        pages.select("html", model.extract("html")), [*PAGE_TEXTS.items()] * 2
    )


def test_article_with_boilerplate_like_class_is_used_for_training_and_extracted(spark):
    page = f'<nav>Home</nav><article class="comments-open"><header><h1>{FIRST}</h1></header><p>{SECOND}</article>'
    pages = corpus(spark, [(1, None, page)], PAGES)
    model = fit_extraction_model(label_from_article_tags(pages))
    assert model.counts["furniture"] == (0, 1)
    assert_same_rows(pages.select(model.extract("html")), [(BOTH_PARAGRAPHS,)])


def test_trained_model_extracts_article_without_markup_hints(spark):
    """No markup identifies the menu or the longer comment section, and the held-out page has no article tag."""

    def build_page(seed: int, tag: str) -> str:
        menu = "".join(
            f"<li><a href=/>{word}</a></li>" for word in generate_text(seed, 8).split()
        )
        comments = "".join(
            f"<tr><td>{generate_text(seed + i, 24)}</td></tr>" for i in range(5)
        )
        article = f"<h1>Title</h1><p>{FIRST}</p><p>{SECOND}</p><p>End.</p>"
        return f"<ul>{menu}</ul><div>{generate_text(seed, 9)}</div><{tag}>{article}</{tag}><table>{comments}</table>"

    train_df = label_from_article_tags(
        corpus(
            spark,
            [(seed, None, build_page(seed, "article")) for seed in range(10, 40)],
            PAGES,
        )
    )
    model = fit_extraction_model(train_df, max_examples=20)
    held_out = build_page(99, "section")
    (text,) = (
        corpus(spark, [(1, None, held_out)], PAGES)
        .select(model.extract("html"))
        .first()
    )
    assert text == f"Title\n\n{BOTH_PARAGRAPHS}\n\nEnd."
    assert all(
        (model.score(token) < 0) == (token.text is None) for token in tokenize(held_out)
    )


def test_extracts_article_from_every_sample_page(spark, sample_folder):
    def extract_article_text(page: str) -> str:
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        return "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    expected = [
        (page["page_id"], page["url"], extract_article_text(page["html"]))
        for page in read_rows(PAGES, sample_folder)
    ]
    assert_same_rows(
        page_main_texts(spark, sample_folder), [(*row, len(row[2])) for row in expected]
    )
