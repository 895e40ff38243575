"""Distributed file readers and writers for Parquet, CSV, binary files and HTML pages."""

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstone.session import register_pickle_by_value
from tillstone.sources.folders import Folder
from tillstone.sources.scratch import materialize

# RFC 4180 quoting. An explicit line separator preserves line breaks embedded in field values.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_and_read(
    rows: DataFrame, path: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to Parquet, overwriting any existing output, and read the result back."""
    rows.write.parquet(path, mode="overwrite")
    return (spark or rows.sparkSession).read.schema(rows.schema).parquet(path)


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV with headers, overwriting existing output. Nulls become empty fields; empty strings become ""."""
    rows.write.options(**CSV_DIALECT).csv(path, mode="overwrite")


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files in the ``write_csv`` dialect, failing on a header mismatch or malformed value."""
    # Spark also reads "" as null unless nullValue is a sentinel that never occurs in the data.
    return spark.read.options(**CSV_DIALECT).csv(
        path,
        schema,
        nullValue=uuid.uuid4().hex,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )


def read_files(
    spark: SparkSession, folder: str, pattern: str = "*", recursive: bool = True
) -> DataFrame:
    """Read the files whose names match ``pattern`` into ``path``, ``modified_at`` and ``content`` columns.

    Unreadable files have null content, as in the ``report_files`` table. Spark's reader skips unreadable and
    empty files, so they are added back from its file listing, which has no timestamps. Content is never shuffled.
    """
    files = _read_binary_files(spark, folder, pattern, recursive)
    files = files.selectExpr(
        "path", "CAST(modificationTime AS TIMESTAMP_NTZ) AS modified_at", "content"
    )
    skipped = _listing(files).join(
        files.filter("content IS NOT NULL").select("path"), "path", "left_anti"
    )
    skipped = skipped.join(files.drop("content"), "path", "left")
    return files.filter("content IS NOT NULL").union(
        skipped.selectExpr("*", "IF(modified_at IS NULL, X'', NULL)")
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every file in a folder, including empty files."""
    return _listing(_read_binary_files(spark, folder, "*", recursive=True))


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read UTF-8 files into one row per line, with ``path``, 1-based ``line_no`` and ``text``.

    Lines end at LF, CRLF or CR. Large files are read by multiple tasks, so lines are numbered within each
    input split and then offset by the line counts of the preceding splits.
    """
    text_df = spark.read.options(recursiveFileLookup=True).text(folder)
    split = F.struct(
        _normalize_file_uri("_metadata.file_path").alias("path"),
        "_metadata.file_block_start",
    ).alias("split")
    lines = materialize(
        text_df.select(
            split,
            F.monotonically_increasing_id().alias("id"),
            F.col("value").alias("text"),
        )
    )
    split_stats = lines.groupBy("split").agg(
        F.max("id").alias("last_id"), F.count("*").alias("lines")
    )
    last_line = F.sum("lines").over(
        Window.partitionBy("split.path").orderBy("split.file_block_start")
    )
    lines_with_offsets = lines.join(
        split_stats.withColumn("last_line", last_line), "split"
    )
    return lines_with_offsets.selectExpr(
        "split.path", "last_line - (last_id - id) AS line_no", "text"
    )


def _read_binary_files(
    spark: SparkSession, folder: str, pattern: str, recursive: bool
) -> DataFrame:
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=recursive
    )
    return reader.options(ignoreCorruptFiles=True).load(folder)


def _listing(files: DataFrame) -> DataFrame:
    """Return a scan's input file paths as a DataFrame, built in the JVM to avoid transferring them to Python."""
    spark = files.sparkSession
    uris = getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        files._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uris, getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).select(
        _normalize_file_uri("value").alias("path")
    )


def _normalize_file_uri(uri_column: str) -> Column:
    """Normalize a file URI to match the paths returned by the ``binaryFile`` reader."""
    return F.regexp_replace(
        F.url_decode(F.replace(uri_column, F.lit("+"), F.lit("%2B"))),
        r"^(\w+):///",
        "$1:/",
    )


def write_text_files(rows: DataFrame, folder: Folder) -> int:
    """Write each row's ``text`` to a UTF-8 file called ``name`` from the executors, and return the file count.

    Spark's built-in writers do not support custom file names. A retried task overwrites the same files.
    """
    uri = re.sub("^s3[an]:", "s3:", folder.create().uri)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = fs.FileSystem.from_uri(uri.removeprefix("file:"))
        for batch in batches:
            for name, text in zip(batch["name"].to_pylist(), batch["text"]):
                with file_system.open_output_stream(f"{base_path}/{name}") as file:
                    file.write(text.as_buffer())
            yield pa.record_batch({"files": [len(batch)]})

    register_pickle_by_value()
    file_counts = rows.select("name", "text").mapInArrow(write_batches, "files bigint")
    return file_counts.agg(F.zeroifnull(F.sum("files"))).first()[0]
