"""Render Markdown reports as styled, self-contained HTML pages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstone.functions import markdown
from tillstone.functions.text import escape_html
from tillstone.operators.reports.blocks import blocks_of

STYLE = """
body { max-width: 60rem; margin: 2rem auto; padding: 0 1rem; font: 16px/1.55 system-ui, sans-serif; color: #23282d; }
h1, h2, h3 { line-height: 1.2; break-after: avoid; }
h2 { margin-top: 2.2rem; }
img { max-width: 100%; }
table { border-collapse: collapse; }
th, td { padding: .35rem .8rem; border-bottom: 1px solid #d5d9dd; text-align: left; }
.right { text-align: right; }
.center { text-align: center; }
pre { padding: .8rem; overflow-x: auto; background: #f2f4f5; }
blockquote, figcaption, .note { color: #5a636b; }
table, figure, pre { margin: 1.2rem 0; break-inside: avoid; }
.cards { display: flex; flex-wrap: wrap; gap: .8rem; }
.cards div { flex: 1 1 11rem; padding: .9rem; border: 1px solid #d5d9dd; }
.cards dd { margin: 0; font-size: 1.7rem; font-weight: 600; }
"""

TOC_MARKER = "<p>[TOC]</p>"


def render_styled_page(title: Column, body: Column) -> Column:
    """Wrap ``title`` and ``body`` in a complete styled page. Both must already be HTML."""
    return F.format_string(
        '<!DOCTYPE html>\n<html lang="en">\n<head>\n<meta charset="utf-8">\n<title>%s</title>\n<style>%s</style>\n'
        "</head>\n<body>\n%s\n</body>\n</html>\n",
        title,
        F.lit(STYLE),
        body,
    )


def html_pages(documents: DataFrame) -> DataFrame:
    """Render each report as an ``html`` page, using its first heading as the ``title``.

    Reports are parsed into blocks, which are rendered individually. Headings get anchors that are
    unique within the page, and a '[TOC]' paragraph becomes a table of contents linking to them. All
    steps are partitioned by report, so at most one shuffle is needed.
    """
    block, inner_html = F.col("block"), F.col("html")
    heading = F.when(block.kind == "heading", F.col("wording"))
    blocks = blocks_of(documents.repartition("report_id"), "report_id").withColumn(
        "heading", heading
    )
    slug_index = (
        F.count("heading").over(
            Window.partitionBy("report_id", "slug").orderBy("place")
        )
        - 1
    )
    starts_list_item = F.expr(
        "block.continued < size(block.containers) AND try_element_at(block.containers, -1).item_no > 0"
    )
    next_block = F.lead(block.dropFields("body")).over(
        Window.partitionBy("report_id").orderBy("place")
    )
    block_html = (
        F.when(
            block.kind == "heading",
            F.format_string(
                '<h%d id="%s">%s</h%1$d>', block.level, "anchor", inner_html
            ),
        )
        .when(
            (block.kind == "paragraph") & ~starts_list_item.eqNullSafe(True),
            F.concat(F.lit("<p>"), inner_html, F.lit("</p>")),
        )
        .when(block.kind == "code", markdown.render_code_html(block))
        .when(block.kind == "rule", "<hr>")
        .otherwise(inner_html)
    )
    rendered_blocks = (
        blocks.withColumns(
            {"slug": _slugify(F.col("heading")), "heading": escape_html("heading")}
        )
        .withColumn("anchor", F.concat_ws("_", "slug", F.nullifzero(slug_index)))
        .withColumn("following", next_block)
        .withColumn(
            "html", markdown.wrap_in_containers(block_html, block, F.col("following"))
        )
        .withColumn(
            "link",
            F.expr("""concat('<li><a href="#', anchor, '">', heading, '</a></li>')"""),
        )
    )
    reports = rendered_blocks.groupBy("report_id").agg(
        F.sort_array(
            F.collect_list(F.struct("place", "html", "heading", "link"))
        ).alias("blocks")
    )
    title = F.expr(
        "coalesce(get(array_compact(blocks.heading), 0), concat('Report ', report_id))"
    )
    toc_html = F.expr(r"concat_ws('\n', '<nav><ul>', blocks.link, '</ul></nav>')")
    body = F.replace(F.concat_ws("\n", "blocks.html"), F.lit(TOC_MARKER), toc_html)
    return reports.select(
        "report_id", title.alias("title"), render_styled_page(title, body).alias("html")
    )


def _slugify(title: Column) -> Column:
    """Convert a title to an anchor slug of lowercase letters and digits, with hyphens between words."""
    words = F.trim(F.regexp_replace(F.lower(title), r"[^\p{L}\p{N}\s_-]+", ""))
    return F.coalesce(
        F.nullif(F.regexp_replace(words, r"[\s_-]+", "-"), F.lit("")), F.lit("section")
    )
