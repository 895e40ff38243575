"""Expressions for parsing possibly truncated or malformed JSON strings, and for serializing to JSON."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstone.functions.binding import let

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(text: Column | str, fields_ddl: str) -> Column:
    """Parse the fields in ``fields_ddl`` from a JSON object into a struct; null unless the whole string is valid.

    Spark's parser tolerates some errors and ignores trailing content. To detect these, the text is wrapped
    in an array and followed by a sentinel. The array must parse to the end and have exactly two elements.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(',{"_sound":true}]'))
    parsed = F.from_json(
        wrapped, f"array<struct<{fields_ddl}, _sound boolean>>", STRICT_JSON_OPTIONS
    )
    validated = F.when(F.json_array_length(wrapped) == 2, parsed)
    return let(validated, lambda pair: F.when(F.get(pair, 1)["_sound"], pair[0]))


def json_number(value: Column) -> Column:
    """Cast a variant to double if it is a JSON number. Other types, including strings and booleans, become null."""
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, value.try_cast("double"))


def json_integer(value: Column) -> Column:
    """Cast a variant to bigint if it is a JSON number without a fraction or exponent; otherwise return null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def to_json_object(*fields: Column | str) -> Column:
    """Serialize the fields to a JSON object, including null fields."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
