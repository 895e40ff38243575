"""Column expressions for strings, file paths and file contents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITE_SPACE = " \t\n\x0b\f\r"
ASCII_LETTERS = "abcdefghijklmnopqrstuvwxyz"

# HTML special characters and their entities. The ampersand must come first to avoid double escaping.
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"}


def trim_ascii(text: Column | str) -> Column:
    """Strip leading and trailing ASCII whitespace, including line breaks."""
    return F.btrim(text, F.lit(ASCII_WHITE_SPACE))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ASCII_LETTERS.upper(), ASCII_LETTERS)


def fill_null(text: Column | str, default: str) -> Column:
    """Replace nulls with ``default``."""
    return F.coalesce(text, F.lit(default))


def truncate_text(text: Column | str, max_length: int) -> Column:
    """Truncate text to ``max_length`` code points, appending '...' if it was longer. Null becomes an empty string."""
    truncated = F.concat(F.substring(text, 1, max_length), F.lit("..."))
    return F.when(F.length(text) > max_length, truncated).otherwise(fill_null(text, ""))


def replace_matches(text: Column | str, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match of ``pattern`` with the n-th element of the ``replacements`` array."""
    parts = F.zip_with(
        F.split(text, pattern),
        replacements,
        lambda part, repl: F.concat_ws("", part, repl),
    )
    return F.array_join(parts, "")


def escape_html(text: Column | str) -> Column:
    """Escape text for use in an HTML element or a double-quoted attribute."""
    for character, entity in HTML_ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def line_feeds_to_html(text: Column | str) -> Column:
    """Replace every line feed with ``<br>``."""
    return F.replace(text, F.lit("\n"), F.lit("<br>"))


def base64_unchunked(content: Column | str) -> Column:
    """Encode as standard padded base64, without the line breaks Spark inserts every 76 characters."""
    return F.replace(F.base64(content), F.lit("\r\n"))


def file_name(path: Column | str) -> Column:
    """Return the part of a path after the last slash."""
    return F.substring_index(path, "/", -1)


def parent_folder(path: Column | str) -> Column:
    """Return the part of a path before the last slash, or an empty string if there is no slash."""
    return F.left(path, F.length(path) - F.length(file_name(path)) - 1)


def resolve_path(folder: Column, target: Column) -> Column:
    """Resolve ``target`` against ``folder`` to an absolute path, normalizing '.', '..' and '//'."""
    joined = F.when(target.startswith("/"), target).otherwise(
        F.concat_ws("/", folder, target)
    )

    def apply_segment(path: Column, segment: Column) -> Column:
        return (
            F.when(segment.isin("", "."), path)
            .when(segment == "..", parent_folder(path))
            .otherwise(F.concat_ws("/", path, segment))
        )

    normalized = F.aggregate(
        F.split(joined, "/"),
        F.lit(""),
        apply_segment,
        lambda path: F.when(path == "", "/").otherwise(path),
    )
    return F.when(joined.rlike(r"^[^/]|/\.{0,2}(/|\z)"), normalized).otherwise(joined)
