"""Entry points that list report files, images and sections from the tables in a folder."""

from pyspark.sql import DataFrame, SparkSession

from tillstone.operators.reports import blocks, files, images, sections
from tillstone.sources.tables import INSIGHT_LOG, REPORT_DOCUMENTS, REPORT_FILES, STORES


def report_file_listing(spark: SparkSession, folder: str) -> DataFrame:
    """List every report file with its size and the number of files in its folder."""
    return files.report_file_listing(REPORT_FILES.read(spark, folder))


def encode_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Base64-encode every stored PNG for embedding in a page."""
    return files.encode_report_files(REPORT_FILES.read(spark, folder))


def report_image_references(spark: SparkSession, folder: str) -> DataFrame:
    """List every image reference and whether its file exists, to catch broken links before publishing."""
    return images.report_image_references(
        REPORT_DOCUMENTS.read(spark, folder), REPORT_FILES.read(spark, folder)
    )


def store_report_sections(spark: SparkSession, folder: str) -> DataFrame:
    """List the sections of each store's report, with each chart's availability and caption."""
    return sections.store_report_sections(
        STORES.read(spark, folder),
        INSIGHT_LOG.read(spark, folder),
        REPORT_FILES.read(spark, folder),
    )


def markdown_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Parse reports and insights into rows of headings, list items, quotes and code, searchable by section."""
    return blocks.markdown_blocks(
        REPORT_DOCUMENTS.read(spark, folder), INSIGHT_LOG.read(spark, folder)
    )
