"""Parse Markdown documents into one row per block."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstone.functions import markdown
from tillstone.functions.markdown_outline import parse_blocks


def blocks_of(documents: DataFrame, *key_cols: str) -> DataFrame:
    """Explode ``markdown`` into one row per ``block``, indexed by ``place``.

    A document with no blocks yields one row of nulls. Headings, paragraphs and tables include their
    inner ``html``; headings and paragraphs also include their plain text as ``wording``.
    """
    block = F.col("block")
    parsed = documents.select(*key_cols, parse_blocks("markdown").alias("blocks"))
    definitions = F.filter("blocks", lambda b: b.kind == "definition").alias(
        "definitions"
    )
    exploded = parsed.select(*key_cols, "blocks", definitions).select(
        *key_cols, "definitions", F.posexplode_outer("blocks").alias("place", "block")
    )
    resolved_body = markdown.resolve_references(block.body, F.col("definitions"))
    inline = F.when(
        block.kind.isin("heading", "paragraph", "table"),
        markdown.escape_and_mask_literals(resolved_body),
    )
    return (
        exploded.select(*key_cols, "place", "block", inline.alias("html"))
        .withColumn("html", markdown.render_block_html(block, F.col("html")))
        .withColumn(
            "wording", F.when(block.kind != "table", markdown.wording(F.col("html")))
        )
    )


def markdown_blocks(reports: DataFrame, insights: DataFrame) -> DataFrame:
    """Return each block of every report and insight with its kind, nesting depth, plain text and preceding heading."""
    key_cols = ("source", "doc_id")
    documents = reports.selectExpr(
        "'report' AS source", "report_id AS doc_id", "markdown"
    ).union(insights.selectExpr("'insight'", "insight_id", "insights"))
    blocks = blocks_of(documents.dropDuplicates(list(key_cols)), *key_cols).filter(
        "block.kind NOT IN ('definition', 'empty')"
    )
    doc_window = Window.partitionBy(*key_cols).orderBy("place")
    block = F.col("block")
    item_numbers = F.array_compact("block.containers.item_no")
    heading = F.when(block.kind == "heading", F.col("wording"))
    return blocks.select(
        *key_cols,
        F.row_number().over(doc_window).alias("position"),
        "block.kind",
        "block.level",
        F.size(item_numbers).alias("list_depth"),
        (F.size(block.containers) - F.size(item_numbers)).alias("quote_depth"),
        F.try_element_at(item_numbers, F.lit(-1)).alias("item_no"),
        F.when(block.kind == "code", markdown.extract_code_text(block))
        .otherwise(F.col("wording"))
        .alias("text"),
        F.last(heading, ignorenulls=True)
        .over(doc_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("section"),
    )
