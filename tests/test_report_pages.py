"""Tests for rendering reports as HTML pages, using synthetic Markdown inputs."""

import re
from collections import Counter
from html.parser import HTMLParser

from tests.support import assert_same_rows, make_dataframe, read_rows
from tillstone.operators.reports.pages import html_pages
from tillstone.operators.reports.queries import (
    report_image_references,
    store_report_sections,
)
from tillstone.plans.publishing import (
    CURRENT_VERSION_FILE,
    write_html_pages,
    write_self_contained_reports,
)
from tillstone.plans.queries import report_html_conversion, store_report_pages
from tillstone.sources.tables import MEMBERS, REPORT_DOCUMENTS, REPORT_FILES, STORES

CONVERSIONS = {
    None: "",
    "one\r\ntwo  \nthree\n\n<b>&": "<p>one two<br>three</p><p>&lt;b&gt;&amp;</p>",
    "# Café *floor* #\ntext\n## Café floor\n### ?": (
        '<h1 id="café-floor">Café <em>floor</em></h1><p>text</p>'
        '<h2 id="café-floor_1">Café floor</h2><h3 id="section">?</h3>'
    ),
    "[TOC]\n\n# A & B": '<nav><ul><li><a href="#a-b">A &amp; B</a></li></ul></nav><h1 id="a-b">A &amp; B</h1>',
    "**a *b* c** ***d*** __e__ _f_ snake_case_name 2 * 3 * 4 \\*g\\*": (
        "<p><strong>a <em>b</em> c</strong> <strong><em>d</em></strong> <strong>e</strong> <em>f</em> "
        "snake_case_name 2 * 3 * 4 *g*</p>"
    ),
    "`*a* <b> [c](d)`": "<p><code>*a* &lt;b&gt; [c](d)</code></p>",
    '**[the _notes_](_a_/b.txt "Old")** ![*x*](01_a_b.png)': (
        '<p><strong><a href="_a_/b.txt" title="Old">the <em>notes</em></a></strong> '
        '<img alt="*x*" src="01_a_b.png"></p>'
    ),
    '[a](https://example.org/?q="1") [b](javascript:alert`1`)': (
        '<p><a href="https://example.org/?q=&quot;1&quot;">a</a> [b](javascript:alert`1`)</p>'
    ),
    "Visits\n| Week | *n* |\n| :-: | --: |\n| 1 | `a|b` |\n| 2 |\n\nafter": (
        "<p>Visits</p><table>"
        '<thead><tr><th class="center">Week</th><th class="right"><em>n</em></th></tr></thead><tbody>'
        '<tr><td class="center">1</td><td class="right"><code>a|b</code></td></tr>'
        '<tr><td class="center">2</td><td class="right"></td></tr></tbody></table><p>after</p>'
    ),
    "[a](javascript&#58;x\\() [b](javascript&colon;x\\()": "<p>[a](javascript&#58;x() [b](javascript&colon;x()</p>",
    "**a **b** c** **"
    + "d" * 50_000: f"<p><strong>a <strong>b</strong> c</strong> **{'d' * 50_000}</p>",
    "a | b\nno ruler": "<p>a | b no ruler</p>",
    "```sql\n# *kept*\n\n1 < 2\n```\n~~~\n~~~\n```\nopen": (
        '<pre><code class="language-sql"># *kept*\n\n1 &lt; 2</code></pre>'
        "<pre><code></code></pre><pre><code>open</code></pre>"
    ),
    "* a\n  more\n  1. b\n  2. c\n     - d\n* e\n\n* * *": (
        "<ul><li>a more<ol><li>b</li><li>c<ul><li>d</li></ul></li></ol></li><li>e</li></ul><hr>"
    ),
    "> said\n> **twice**": "<blockquote><p>said <strong>twice</strong></p></blockquote>",
    "".join(f"{'  ' * depth}- {depth}\n" for depth in range(6)): (
        "<ul><li>0<ul><li>1<ul><li>2<ul><li>3<ul><li>4<ul><li>5" + "</li></ul>" * 6
    ),
    "1. one\n\n2. two\n\n   again\n\n3. three\n\nStop\n\n7) seven": (
        '<ol><li>one</li><li>two<p>again</p></li><li>three</li></ol><p>Stop</p><ol start="7"><li>seven</li></ol>'
    ),
    "````md\n```\ninner\n```\n````": '<pre><code class="language-md">```\ninner\n```</code></pre>',
    "Title\n=====\nPart\n---\n    x < 1\n\n": (
        '<h1 id="title">Title</h1><h2 id="part">Part</h2><pre><code>x &lt; 1</code></pre>'
    ),
    "- run\n  ```\n  - ls\n  ```\n-": "<ul><li>run<pre><code>- ls</code></pre></li><li></li></ul>",
    "> # Said\n> - a\n> - b\n\n> c": (
        '<blockquote><h1 id="said">Said</h1><ul><li>a</li><li>b</li></ul></blockquote><blockquote><p>c</p></blockquote>'
    ),
    '[The notes][N] ![logo][] &amp; &copy; `&amp;`\n\n[n]: notes.txt "Old"\n[logo]: a.png': (
        '<p><a href="notes.txt" title="Old">The notes</a> <img alt="logo" src="a.png"> '
        "&amp; &copy; <code>&amp;amp;</code></p>"
    ),
    "line\n" * 20_000: f"<p>{' '.join(['line'] * 20_000)}</p>",
    "|a|\n|-|\n"
    + "|b|\n"
    * 20_000: (
        f"<table><thead><tr><th>a</th></tr></thead><tbody>{'<tr><td>b</td></tr>' * 20_000}</tbody></table>"
    ),
    "- item\n" * 20_000: f"<ul>{'<li>item</li>' * 20_000}</ul>",
}


class TagChecker(HTMLParser):
    """HTML parser that asserts tags are properly nested and collects anchor IDs and image sources."""

    def __init__(self, html: str):
        super().__init__()
        self.open, self.anchors, self.sources = [], [], []
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        self.anchors += [value for name, value in attrs if name == "id"]
        self.sources += [value for name, value in attrs if name == "src"]
        if tag not in ("meta", "img", "br", "hr"):
            self.open.append(tag)

    def handle_endtag(self, tag):
        assert self.open.pop() == tag


def test_converts_markdown_to_html(spark):
    documents = make_dataframe(
        spark,
        REPORT_DOCUMENTS,
        [(report_id, "/", text) for report_id, text in enumerate(CONVERSIONS)],
    )
    for page, expected in zip(
        sorted(html_pages(documents).collect()), CONVERSIONS.values(), strict=True
    ):
        assert (
            re.sub(
                r"(?<=>)\n+|\n+(?=<)",
                "",
                re.search("(?s)<body>(.*)</body>", page.html)[1].strip(),
            )
            == expected
        )


def test_renders_each_report_as_well_formed_html_with_inlined_images(spark, folder):
    pages = report_html_conversion(spark, folder).collect()
    documents = read_rows(REPORT_DOCUMENTS, folder)
    assert sorted(page.report_id for page in pages) == sorted(
        document["report_id"] for document in documents
    )
    parsed_pages = [TagChecker(page.html) for page in pages]
    assert all(
        not page.open and len(set(page.anchors)) == len(page.anchors)
        for page in parsed_pages
    )
    inlined_images = [
        source
        for page in parsed_pages
        for source in page.sources
        if source.startswith("data:")
    ]
    assert (
        len(inlined_images)
        == report_image_references(spark, folder).filter("found").count()
    )


def test_rerun_replaces_published_pages_atomically(
    spark, awkward_folder, tmp_path, stop_at
):
    documents = REPORT_DOCUMENTS.read(spark, awkward_folder)
    files = REPORT_FILES.read(spark, awkward_folder)

    def read_published_pages() -> list[tuple]:
        version_dir = (
            tmp_path / "pages" / (tmp_path / "pages" / CURRENT_VERSION_FILE).read_text()
        )
        return [
            (file.name, file.read_bytes().decode()) for file in version_dir.iterdir()
        ]

    pages = write_html_pages(documents, files, str(tmp_path)).select(
        "file_name", "html"
    )
    with stop_at(CURRENT_VERSION_FILE):
        write_html_pages(documents.limit(1), files, str(tmp_path))
    assert_same_rows(read_published_pages(), pages)
    write_html_pages(documents.filter("report_id <> 2"), files, str(tmp_path))
    assert_same_rows(
        [*read_published_pages(), *pages.filter("file_name = '2.html'").collect()],
        pages,
    )


def test_missing_images_are_listed_with_their_report(spark, awkward_folder, tmp_path):
    documents = REPORT_DOCUMENTS.read(spark, awkward_folder)
    files = REPORT_FILES.read(spark, awkward_folder)
    missing_df = (
        report_image_references(spark, awkward_folder)
        .filter("NOT found")
        .select("report_id", "resolved_path")
    )
    assert_same_rows(
        write_self_contained_reports(documents, files, str(tmp_path)).missing_images,
        missing_df.distinct(),
    )


def test_each_store_has_a_page_with_its_metrics_and_sections(spark, folder):
    pages = store_report_pages(spark, folder).collect()
    assert sorted(page.store_id for page in pages) == sorted(
        store["store_id"] for store in read_rows(STORES, folder)
    )
    member_counts = Counter(
        member["home_club_id"] for member in read_rows(MEMBERS, folder)
    )
    sections = sorted(store_report_sections(spark, folder).collect())
    for page in pages:
        assert not TagChecker(page.html).open
        assert (
            f"<dt>Total Customers</dt><dd>{member_counts[page.store_id]:,}</dd>"
            in page.html
        )
        actual = [
            ("<img" in figure, "<figcaption>" in figure)
            for figure in page.html.split("<figure>")[1:]
        ]
        assert actual == [
            (row.available, row.commentary is not None)
            for row in sections
            if row[0] == page.store_id
        ]
