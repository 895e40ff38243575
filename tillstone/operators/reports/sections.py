"""Chart sections and HTML pages for the chain-wide and per-store executive reports.

A report is a row containing the summary columns, the latest insight log entry, and an ``images``
array with the content of each of the seven charts (null if unavailable).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.business import REPORT_CHARTS, ReportPeriod
from tillstone.functions.text import (
    base64_unchunked,
    escape_html,
    file_name,
    line_feeds_to_html,
    fill_null,
)
from tillstone.operators.dashboard.headlines import cards
from tillstone.operators.frames import as_struct
from tillstone.operators.insights.log import (
    ENTRY_ORDER,
    NO_INSIGHTS,
    NO_MODEL,
    extract_chart_comments,
    get_latest_entries,
    default_if_no_entry,
)
from tillstone.operators.reports.images import PNG_DATA_PREFIX
from tillstone.operators.reports.pages import render_styled_page

CHART_FILES = [chart.file for chart in REPORT_CHARTS]
ENTRY_COLUMNS = ("insight_id", "model_used", "insights")


def _filter_readable_charts(files: DataFrame) -> DataFrame:
    readable_files = files.filter("content IS NOT NULL AND contains(path, '/')")
    return readable_files.withColumn("chart_file", file_name("path")).filter(
        F.col("chart_file").isin(CHART_FILES)
    )


def _latest_images_aggregate() -> Column:
    latest_image_sql = (
        "max_by(content, struct(modified_at, path)) FILTER (WHERE chart_file = '{}')"
    )
    return F.expr(
        f"array({', '.join(map(latest_image_sql.format, CHART_FILES))}) AS images"
    )


def _explode_charts(reports: DataFrame) -> DataFrame:
    """Explode to one row per chart, adding ``position``, ``chart_file`` and the ``commentary`` from ``insights``."""
    charts = F.arrays_zip(
        F.sequence(F.lit(1), F.lit(len(CHART_FILES))).alias("position"),
        F.lit(CHART_FILES).alias("chart_file"),
        extract_chart_comments("insights").alias("commentary"),
    )
    return reports.select("*", F.inline(charts))


def chain_report(
    summary: DataFrame, insight_log: DataFrame, files: DataFrame, charts_folder: str
) -> DataFrame:
    """Build the chain-wide report using the charts directly under ``charts_folder``."""
    chain_files = files.filter(
        F.col("path").isin([f"{charts_folder}/{name}" for name in CHART_FILES])
    )
    latest_entry = (
        insight_log.filter("store_id IS NULL")
        .orderBy(*map(F.desc, ENTRY_ORDER))
        .limit(1)
        .select(*ENTRY_COLUMNS)
    )
    report_cols = {
        "entry": as_struct(latest_entry),
        "images": _filter_readable_charts(chain_files)
        .agg(_latest_images_aggregate())
        .scalar(),
    }
    return summary.withColumns(report_cols).select(
        *summary.columns, "entry.*", "images"
    )


def store_reports(
    summaries: DataFrame, insight_log: DataFrame, files: DataFrame
) -> DataFrame:
    """Build a report for each store in ``summaries``, using its latest readable file for each chart."""
    images = (
        _filter_readable_charts(files)
        .groupBy("store_id")
        .agg(_latest_images_aggregate())
    )
    return summaries.join(
        get_latest_entries(insight_log, ENTRY_COLUMNS), "store_id", "left"
    ).join(images, "store_id", "left")


def report_sections(report: DataFrame) -> DataFrame:
    """Return one row per chart for a single report, with the source log entry, base64 image and commentary."""
    return _explode_charts(report).select(
        "position",
        "chart_file",
        "insight_id",
        default_if_no_entry(F.col("model_used"), NO_MODEL).alias("model_used"),
        base64_unchunked(F.element_at("images", F.col("position"))).alias(
            "image_base64"
        ),
        "commentary",
    )


def store_report_sections(
    stores: DataFrame, insight_log: DataFrame, files: DataFrame
) -> DataFrame:
    """Return, per known store and chart, whether a readable file exists and the latest log entry's commentary."""
    available_charts = (
        _filter_readable_charts(files)
        .groupBy("store_id")
        .agg(F.collect_set("chart_file").alias("present"))
    )
    outlines = stores.join(available_charts, "store_id", "left").join(
        get_latest_entries(insight_log, ["insights"]), "store_id", "left"
    )
    return _explode_charts(outlines).selectExpr(
        "store_id",
        "position",
        "chart_file",
        "array_contains(present, chart_file) IS TRUE AS available",
        "commentary",
    )


def render_report_page(title: Column, period: ReportPeriod) -> Column:
    """Render a report as a self-contained HTML page. All text from the data is HTML-escaped."""

    def render_card(card: Column) -> Column:
        return F.format_string(
            "<div><dt>%s</dt><dd>%s</dd></div>",
            card["label"],
            fill_null(card["display"], "n/a"),
        )

    def render_figure(comment: Column, index: Column) -> Column:
        chart_title = F.lit([chart.title for chart in REPORT_CHARTS])[index]
        image = F.get("images", index)
        img_tag = F.format_string(
            f'<img alt="%s" src="{PNG_DATA_PREFIX}%s">',
            chart_title,
            base64_unchunked(image),
        )
        chart_html = F.when(image.isNotNull(), img_tag).otherwise(
            '<p class="note">(chart not available)</p>'
        )
        caption = fill_null(
            F.concat(
                F.lit("<figcaption>"), escape_html(comment), F.lit("</figcaption>")
            ),
            "",
        )
        return F.format_string(
            "<h2>%s</h2>\n<figure>%s%s</figure>", chart_title, chart_html, caption
        )

    body = F.format_string(
        f'<h1>%s</h1>\n<p class="note">As of {period.as_of}. Commentary by model: %s.</p>\n'
        '<dl class="cards">\n%s\n</dl>\n<h2>Commentary</h2>\n<p>%s</p>\n%s',
        escape_html(title),
        escape_html(fill_null("model_used", NO_MODEL)),
        F.concat_ws("\n", F.transform(cards(period.year), render_card)),
        line_feeds_to_html(escape_html(fill_null("insights", NO_INSIGHTS))),
        F.concat_ws(
            "\n", F.transform(extract_chart_comments("insights"), render_figure)
        ),
    )
    return render_styled_page(escape_html(title), body)
