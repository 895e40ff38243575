"""List and encode report files, given as rows of ``path`` and ``content``. Null content marks an unreadable file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.functions.text import base64_unchunked, file_name, parent_folder
from tillstone.operators.ordering import group_size, with_window_measures
from tillstone.sources.files import read_files

BYTES_PER_KB = 1_024


def report_file_listing(files: DataFrame) -> DataFrame:
    """Return each file's folder, name and size, with the folder's file count (excluding subfolders)."""
    file_sizes = files.select(
        "path",
        parent_folder("path").alias("folder"),
        F.expr("bigint(length(content)) AS size_bytes"),
    )
    return with_window_measures(
        file_sizes, ["path"], by=["folder"], folder_files=group_size()
    ).select(
        "path",
        "folder",
        file_name("path").alias("file_name"),
        "size_bytes",
        (F.col("size_bytes") / BYTES_PER_KB).alias("size_kb"),
        "folder_files",
    )


def encode_report_files(files: DataFrame) -> DataFrame:
    """Base64-encode each '.png' file. ``available`` is false for unreadable files."""
    return files.filter(F.col("path").endswith(".png")).select(
        "path",
        F.isnotnull("content").alias("available"),
        base64_unchunked("content").alias("image_base64"),
    )


def encode_image_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Run ``encode_report_files`` on PNG files read recursively from a folder instead of a table."""
    return encode_report_files(read_files(spark, folder, "*.png"))
