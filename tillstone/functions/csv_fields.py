"""Strict CSV line parsing: validate the whole line against one regex, then split it into fields.

Spark's CSV reader is too permissive for ingestion validation: it accepts '1e3', ' 7' and 'NaN' as
numbers, and does not distinguish a line with too few fields from one with an invalid value.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a quoted field (quotes escaped by doubling), or a field with no leading quote up to the next comma.
ANY_FIELD_PATTERN = r'(?>"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'

# Regex for each supported value format.
_YEAR = "(?!0000)[0-9]{4}"
VALUE_PATTERNS = {
    "int": "-?[0-9]++",
    "bigint": "-?[0-9]++",
    "double": r"-?0*[0-9]{1,308}+(?:\.[0-9]++)?",
    "date": _YEAR + "-[0-9]{2}-[0-9]{2}",
    "month": _YEAR + "-[0-9]{2}",
}


def field_pattern(field_type: str, required: bool = False) -> str:
    """Build a regex for an optionally quoted field.

    ``field_type`` is 'string' or a key of ``VALUE_PATTERNS``. Only required non-string fields must be non-empty.
    """
    if field_type == "string":
        return ANY_FIELD_PATTERN
    value_pattern = (
        VALUE_PATTERNS[field_type] if required else f"(?:{VALUE_PATTERNS[field_type]})?"
    )
    return f'(?>"{value_pattern}"|{value_pattern})'


def line_pattern(field_patterns: Sequence[str]) -> str:
    """Build a regex that matches a whole line with exactly the given fields."""
    return rf"\A{','.join(field_patterns)}\z"


def split_raw_fields(line_col: str) -> Column:
    """Split a line that matches a ``line_pattern`` into raw fields, preserving quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line_col, F.lit(",")), F.lit(f"({ANY_FIELD_PATTERN}),")
    )
    return F.when(F.col(line_col).contains('"'), quote_aware_fields).otherwise(
        F.split(line_col, ",")
    )


def split_fields(line_col: str) -> Column:
    """Split a line that matches a ``line_pattern`` into unquoted, untrimmed fields. Empty fields become null."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return (
            F.when(field.isin("", '""'), None)
            .when(field.startswith('"'), unescaped)
            .otherwise(field)
        )

    return F.transform(split_raw_fields(line_col), unquote)
