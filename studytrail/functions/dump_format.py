"""Parsing for the line format of the platform's table dumps.

Each line is a record of tab-separated fields. A field that starts with a quote extends to the
closing quote, may contain tabs, and escapes embedded quotes by doubling them. Whitespace is not
trimmed and backslash is not an escape character. Spark's CSV reader silently repairs malformed
quoting and supports only one null marker, so lines are read as text and parsed here.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from studytrail.functions.times import parse_timestamp

# The source system's null marker, and other values that have historically been loaded as null.
NULL_MARKER = r"\N"
EXTRA_NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Maps catalog types to Spark types. Columns declared as bigint are ids and are loaded as
# strings, as are all unlisted types.
SPARK_TYPE_MAPPING = {
    "varchar": "string",
    "guid": "string",
    "text": "string",
    "bigint": "string",
    "boolean": "boolean",
    "timestamp": "timestamp_ntz",
    "datetime": "timestamp_ntz",
    "int": "bigint",
}

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_UNCLOSED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'{_UNCLOSED_FIELD_PATTERN}"|(?!")[^\t]*+'
_UNCLOSED_LINE_PATTERN = rf"\A(?:(?:{_FIELD_PATTERN})\t)*+{_UNCLOSED_FIELD_PATTERN}\z"
_WELL_QUOTED_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:\t(?:{_FIELD_PATTERN}))*+\z"
_FIELD_AND_TAB_PATTERN = rf"\G({_FIELD_PATTERN})\t"

# Temporary field delimiter for unquoting. It contains a line feed, so it can't occur in a line.
_FIELD_SENTINEL = "\n\N{OBJECT REPLACEMENT CHARACTER}"

# Within a quoted field, matches from the opening quote or the previous match to the next quote,
# and captures the second quote of an escaped pair.
_QUOTED_SEGMENT_PATTERN = (
    rf'(?:(?<=\A|{_FIELD_SENTINEL})"|\G(?<=")(?!{_FIELD_SENTINEL}))([^"]*+)"("?)'
)


def strip_carriage_return(text: Column) -> Column:
    """Strip the trailing carriage return left by splitting a CRLF file on line feeds."""
    # Slice as binary to avoid counting the line's characters.
    stripped = F.substring(text.cast("binary"), 1, F.octet_length(text) - 1).cast(
        "string"
    )
    return F.when(text.endswith("\r"), stripped).otherwise(text)


def normalize_nulls(
    text: Column, extra_nulls: Sequence[str] = EXTRA_NULL_MARKERS
) -> Column:
    """Replace null markers with null, leaving other values unchanged."""
    # Using a single literal keeps query plans for wide tables small and fast to build.
    markers = F.from_json(
        F.lit(json.dumps([NULL_MARKER, *extra_nulls])), "array<string>"
    )
    return F.when(~F.array_contains(markers, text), text)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed.

    Quotes are removed from the whole line at once. A per-field lambda would be simpler, but Spark
    has no codegen support for it, so parsing would take twice as long.
    """
    delimited = F.regexp_replace(line, _FIELD_AND_TAB_PATTERN, f"$1{_FIELD_SENTINEL}")
    unquoted = F.split(
        F.regexp_replace(delimited, _QUOTED_SEGMENT_PATTERN, "$1$2"), _FIELD_SENTINEL
    )
    has_no_quotes = ~line.contains('"')
    is_well_quoted = line.rlike(_WELL_QUOTED_LINE_PATTERN)
    return F.when(has_no_quotes, F.split(line, "\t")).when(is_well_quoted, unquoted)


def ends_inside_quotes(line: Column, separator: str = "\t") -> Column:
    """Check whether the first line of a record ends inside an unclosed quoted field."""
    return line.contains('"') & line.rlike(
        _UNCLOSED_LINE_PATTERN.replace(r"\t", separator)
    )


def split_record(record: Column, separator: str = "\t") -> Column:
    """Split a record whose quoted fields may contain line breaks. Slower than ``split_fields``."""

    def unquote(field: Column) -> Column:
        inner = F.substr(field, F.lit(2), F.length(field) - 2)
        unescaped = F.replace(inner, F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    pattern = F.lit(_FIELD_AND_TAB_PATTERN.replace(r"\t", separator))
    fields = F.regexp_extract_all(F.concat(record, F.lit(separator)), pattern)
    is_well_quoted = record.rlike(_WELL_QUOTED_LINE_PATTERN.replace(r"\t", separator))
    return F.when(is_well_quoted, F.transform(fields, unquote))


def parse_field(text: Column, spark_type: str) -> Column:
    """Parse a field as ``spark_type``, or return null if the value is invalid for that type."""
    match spark_type:
        case "string":
            return text
        case "timestamp_ntz":
            return parse_timestamp(text)
        case "boolean":
            return F.when(
                text.rlike(r"(?i)\A(?:true|false)\z"), text.try_cast("boolean")
            )
        case "bigint":
            return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))
        case _:
            return text.try_cast(spark_type)
