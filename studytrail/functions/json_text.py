"""Strict parsers for JSON text that may be truncated, be an error page or not match the schema.

Each function parses one level of nesting. Values are returned as strings, and nested values as
JSON, so ids lose no precision and one unexpected field doesn't affect the others.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Captures everything up to the next number outside a string literal, then the number itself.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)([0-9-][0-9.eE+-]*+)'


def parse_json_object(text: Column) -> Column:
    """Parse a JSON object into a map of its top-level fields; return null for any other input."""
    return _parse_json_strict(text, "map<string, string>")


def parse_json_array(text: Column) -> Column:
    """Parse a JSON array into its elements; return null for any other input."""
    return _parse_json_strict(text, "array<string>")


def extract_json_fields(text: Column, names: Sequence[str]) -> Column:
    """Extract the named top-level fields as a struct, or null if the input isn't a JSON object."""
    fields = ", ".join(f"`{name}`: string" for name in names)
    return _parse_json_strict(text, f"struct<{fields}>")


def extract_json_field_text(text: Column, name: str) -> Column:
    """Extract a top-level field of a JSON object, preserving a numeric value exactly as written."""

    def restore_number_literal(value: Column) -> Column:
        # Spark round-trips numbers with a fraction or exponent through a double. Re-parse those
        # from a copy of the JSON in which every number is quoted.
        quoted = F.regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"')
        reparsed = extract_json_fields(quoted, [name])[name]
        return F.when(
            value.rlike(r'\A(?:-?[0-9]+\.|"-?Infinity")'), reparsed
        ).otherwise(value)

    return F.transform(
        F.array(extract_json_fields(text, [name])[name]), restore_number_literal
    )[0]


def _parse_json_strict(text: Column, schema: str) -> Column:
    """Parse text that contains exactly one JSON value matching ``schema``.

    ``from_json`` ignores trailing content and accepts an object as a single-element array. It does
    neither for array elements, so the input is wrapped in an array. Input that closes the wrapper
    early is detected because appending another element doesn't change the array's length.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(", null]"))
    parsed = F.array(F.from_json(wrapped, f"array<{schema}>", _STRICT_JSON_OPTIONS))
    is_single_value = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    # Bind the parsed array to a lambda variable so it can be used twice without parsing twice.
    return F.transform(
        parsed, lambda arr: F.when((F.size(arr) == 2) & is_single_value, arr[0])
    )[0]
