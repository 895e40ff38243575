"""The fifth reporting stage, which writes executive reports as self-contained HTML pages."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.business import ReportPeriod
from tillstone.operators.dashboard.headlines import store_summaries
from tillstone.operators.reports.sections import (
    chain_report,
    render_report_page,
    report_sections,
    store_reports,
)
from tillstone.plans.analysis import EXECUTIVE_SUMMARY
from tillstone.plans.insights import read_insight_log
from tillstone.plans.publishing import publish_pages
from tillstone.sources.catalog import Schema
from tillstone.sources.files import read_files
from tillstone.sources.folders import Folder
from tillstone.sources.scratch import materialize
from tillstone.sources.tables import MEMBERS, REPORT_FILES, SALES

log = logging.getLogger(__name__)

REPORT_NAME = "executive_report.html"

# Path prefix of the chain-wide charts in the report files table.
STORED_CHARTS_FOLDER = "/reports"


class WrittenReport(NamedTuple):
    """The report's ``sections``, and the ``listing`` of its folder with file sizes in bytes."""

    sections: DataFrame
    listing: dict[str, int]


def write_executive_report(
    schema: Schema, reports_folder: str, period: ReportPeriod
) -> WrittenReport:
    """Overwrite the chain-wide report using the saved summary, the latest insight and the charts.

    Charts are read from the schema's report files table if it exists, and otherwise from
    ``reports_folder``.
    """
    folder = Folder(schema.spark, reports_folder).create()
    if schema.has(REPORT_FILES.name):
        files = schema.read(REPORT_FILES.name)
        charts_folder = STORED_CHARTS_FOLDER
    else:
        files = read_files(schema.spark, folder.uri, "*.png", recursive=False)
        charts_folder = folder.uri

    report = materialize(
        chain_report(
            schema.read(EXECUTIVE_SUMMARY),
            read_insight_log(schema),
            files,
            charts_folder,
        )
    )
    folder.write_text(
        REPORT_NAME,
        report.select(render_report_page(F.lit("Executive report"), period)).first()[0],
    )
    file_sizes = folder.sizes()
    log.info("%s holds, in bytes: %s", folder.uri, file_sizes)
    return WrittenReport(report_sections(report), file_sizes)


def write_store_reports(
    schema: Schema,
    stores: DataFrame,
    files: DataFrame,
    reports_folder: str,
    period: ReportPeriod,
) -> DataFrame:
    """Publish each store's executive report as ``<store_id>.html`` in a new version under ``store_reports``."""
    summaries = store_summaries(
        stores, schema.read(SALES.name), schema.read(MEMBERS.name), period
    )
    reports = store_reports(summaries, read_insight_log(schema), files)
    pages = reports.select(
        "store_id",
        "insight_id",
        render_report_page(F.col("store_name"), period).alias("html"),
    )
    return publish_pages(pages, "store_id", f"{reports_folder}/store_reports")
