"""Resolve and embed the images referenced in Markdown reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.functions.text import base64_unchunked, replace_matches, resolve_path
from tillstone.operators.joins import salted_join

# Matches a Markdown image. Group 1 is the alt text and group 2 is the target.
IMAGE_PATTERN = r"!\[([^\]]*)\]\(([^)]+)\)"

PNG_DATA_PREFIX = "data:image/png;base64,"


def _extract_image_references(documents: DataFrame) -> DataFrame:
    matches = F.regexp_extract_all("markdown", F.lit(IMAGE_PATTERN), 0)
    exploded = documents.select(
        "report_id", "folder", F.posexplode(matches).alias("index", "image")
    )
    target = F.regexp_extract("image", IMAGE_PATTERN, 2)
    return exploded.select(
        "report_id",
        F.expr("index + 1 AS position"),
        F.regexp_extract("image", IMAGE_PATTERN, 1).alias("alt_text"),
        target.alias("target"),
        resolve_path(F.col("folder"), target).alias("resolved_path"),
    )


def _join_referenced_files(
    references: DataFrame, files: DataFrame, *columns: str
) -> DataFrame:
    """Left join references to readable files, adding ``columns``. Widely shared images are salted to avoid skew."""
    readable_files = files.filter("content IS NOT NULL").selectExpr(
        "path AS resolved_path", *columns
    )
    return salted_join(
        references, readable_files, "resolved_path", ["report_id", "position"], "left"
    )


def report_image_references(documents: DataFrame, files: DataFrame) -> DataFrame:
    """Return each image reference with its position, its resolved path, and whether a readable file exists there."""
    references = _extract_image_references(documents)
    return _join_referenced_files(references, files, "true AS found").selectExpr(
        *references.columns, "found IS TRUE AS found"
    )


def embed_images(documents: DataFrame, files: DataFrame) -> DataFrame:
    """Inline each report's available images as data URIs, adding embedded and missing counts and ``missing_paths``.

    Only the image references are joined to the files, which keeps the report text out of that shuffle.
    """
    resolved_images = _join_referenced_files(
        _extract_image_references(documents), files, "content"
    )
    images_per_report = resolved_images.groupBy("report_id").agg(
        F.expr(
            "sort_array(collect_list(struct(position, alt_text, target, resolved_path, content))) AS images"
        )
    )

    def render_image(image: Column) -> Column:
        data_uri = F.concat(F.lit(PNG_DATA_PREFIX), base64_unchunked(image["content"]))
        return F.concat(
            F.lit("!["),
            image["alt_text"],
            F.lit("]("),
            F.coalesce(data_uri, image["target"]),
            F.lit(")"),
        )

    return (
        documents.join(images_per_report, "report_id", "left")
        .withColumn("images", F.coalesce("images", F.array()))
        .withColumn(
            "missing_paths",
            F.expr("filter(images, image -> image.content IS NULL).resolved_path"),
        )
        .select(
            "report_id",
            replace_matches(
                "markdown", IMAGE_PATTERN, F.transform("images", render_image)
            ).alias("markdown"),
            (F.size("images") - F.size("missing_paths")).alias("embedded"),
            F.size("missing_paths").alias("missing"),
            "missing_paths",
        )
    )
