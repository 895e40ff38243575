"""Publish self-contained reports that can be read without access to the report folders."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.operators.reports.images import embed_images
from tillstone.operators.reports.pages import html_pages
from tillstone.sources.files import write_and_read, write_text_files
from tillstone.sources.folders import Folder

log = logging.getLogger(__name__)

CURRENT_VERSION_FILE = "current.txt"


class IncompleteVersionError(RuntimeError):
    """Raised when pages written by executors are missing from the folder, e.g. because it is not on shared storage."""


@dataclass(frozen=True)
class SelfContainedReports:
    """The written ``reports``, and the ``missing_images`` with their report ID and path."""

    reports: DataFrame
    missing_images: DataFrame


def write_self_contained_reports(
    documents: DataFrame, files: DataFrame, folder: str
) -> SelfContainedReports:
    """Write the Markdown reports with their images inlined, and the list of images that were not found."""
    reports = write_and_read(
        embed_images(documents, files), f"{folder}/self_contained_reports.parquet"
    )
    missing_paths = reports.selectExpr(
        "report_id", "explode(array_distinct(missing_paths)) AS path"
    )
    missing_images = write_and_read(missing_paths, f"{folder}/missing_images.parquet")
    return SelfContainedReports(reports.drop("missing_paths"), missing_images)


def write_html_pages(documents: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """Publish each Markdown report, with images inlined, as ``<report_id>.html`` in a new version under ``pages``."""
    return publish_pages(
        html_pages(embed_images(documents, files)), "report_id", f"{folder}/pages"
    )


def publish_pages(pages: DataFrame, id_col: str, folder: str) -> DataFrame:
    """Publish each page's ``html`` as a file named after its ``id_col`` value, and return the table of pages.

    Each run writes a new version to its own subfolder. ``CURRENT_VERSION_FILE`` is updated only once that version
    is complete, so readers never see partial output or pages of deleted reports. If any page is not visible on the
    session's file system, ``IncompleteVersionError`` is raised and the previous version stays current.
    """
    root_folder = Folder(pages.sparkSession, folder).create()
    version = f"{max((int(name) for name in root_folder.names() if name.isdigit()), default=0) + 1:06d}"
    named_pages = pages.withColumn("file_name", F.format_string("%d.html", id_col))
    saved_pages = write_and_read(named_pages, root_folder.path(f"{version}.parquet"))
    version_folder = Folder(pages.sparkSession, root_folder.path(version))
    written_count = write_text_files(
        saved_pages.selectExpr("file_name AS name", "html AS text"), version_folder
    )
    expected_count = saved_pages.select("file_name").distinct().count()
    actual_count = version_folder.file_count()
    if actual_count < expected_count:
        raise IncompleteVersionError(
            f"{version_folder.uri} holds {actual_count} of {expected_count} pages; all executors must share it"
        )
    root_folder.write_text(CURRENT_VERSION_FILE, version)
    log.info("published %d pages in %s", written_count, root_folder.path(version))
    return saved_pages
