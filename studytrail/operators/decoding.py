"""Parse raw dump lines into typed rows and identify invalid lines."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studytrail.functions.dump_format import (
    EXTRA_NULL_MARKERS,
    normalize_nulls,
    parse_field,
    split_fields,
    split_record,
)

ERROR_COLUMN = "_fault"


class DumpColumn(NamedTuple):
    """A dump column's name and target Spark type."""

    name: str
    loaded_type: str


Catalog = Mapping[str, Sequence[DumpColumn]]


def validate_lines(
    lines: DataFrame,
    catalog: Catalog,
    extra_nulls: Sequence[str] = EXTRA_NULL_MARKERS,
    multi_line: bool = False,
) -> DataFrame:
    """Split each non-empty ``raw_line`` into ``fields`` and apply ``validate_records``."""
    fields = _optimizer_barrier(
        (split_record if multi_line else split_fields)(F.col("raw_line"))
    )
    records = lines.filter(F.col("raw_line") != "").withColumn("fields", fields)
    return validate_records(records, catalog, extra_nulls)


def validate_records(
    records: DataFrame,
    catalog: Catalog,
    extra_nulls: Sequence[str] = EXTRA_NULL_MARKERS,
) -> DataFrame:
    """Validate each record's ``fields`` against the schema for its ``table_name``.

    Adds ``is_short``, ``reason`` (null for valid rows) and, when the reason is ``bad_value``,
    the ``column_name`` of the first type mismatch.
    """
    table = F.col("table_name")
    n_columns, mismatch = F.lit(None).cast("int"), F.lit(None).cast("string")
    for name, columns in catalog.items():
        n_columns = F.when(table == name, len(columns)).otherwise(n_columns)
        mismatch = F.when(
            table == name, _first_type_mismatch(columns, extra_nulls)
        ).otherwise(mismatch)
    # Spark codegen would put all type checks in one method, and the JVM runs an oversized method
    # ten times slower. Wrapping them in a lambda bypasses codegen.
    mismatch = F.transform(F.array(table), lambda _: mismatch)[0]
    has_valid_length = F.size("fields") <= n_columns
    reason = (
        F.when(n_columns.isNull(), "unknown_table")
        .when(F.isnull("fields"), "broken_quoting")
        .when(~has_valid_length, "too_many_fields")
        .when(F.isnotnull("column_name"), "bad_value")
    )
    validated = records.withColumn(
        "column_name", _optimizer_barrier(F.when(has_valid_length, mismatch))
    )
    return validated.withColumns(
        {"reason": reason, "is_short": F.size("fields") < n_columns}
    )


def bad_lines(validated: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with the failure reason."""
    return validated.filter(F.isnotnull("reason")).drop("fields", "is_short")


def filter_valid_lines(validated: DataFrame, strict: bool = False) -> DataFrame:
    """Return the lines that passed validation. If ``strict``, any invalid line fails the job."""
    is_valid = F.isnull("reason")
    if strict:
        message = F.concat_ws(
            " ", F.lit("Bad line in"), "file_name", "reason", "column_name"
        )
        is_valid = F.assert_true(is_valid, message).isNull()
    return validated.filter(is_valid)


def field_text(
    position: int | Column, extra_nulls: Sequence[str] = EXTRA_NULL_MARKERS
) -> Column:
    """Return the text at a zero-based position in ``fields``; null if missing or a null marker."""
    return normalize_nulls(F.get("fields", position), extra_nulls)


def apply_schema(
    records: DataFrame,
    columns: Sequence[DumpColumn],
    overrides: Mapping[str, str] | None = None,
    keep: Sequence[str] = (),
    extra_nulls: Sequence[str] = EXTRA_NULL_MARKERS,
) -> DataFrame:
    """Parse ``fields`` into named, typed columns by position; missing trailing fields are null.

    ``overrides`` maps column names to alternative Spark types; values that can't be parsed as that
    type become null. ``keep`` lists the columns of ``records`` to pass through.
    """
    overrides = overrides or {}
    values = (
        parse_field(
            field_text(position, extra_nulls), overrides.get(name, loaded_type)
        ).alias(name)
        for position, (name, loaded_type) in enumerate(columns)
    )
    return records.select(*values, *keep)


def apply_schema_with_errors(
    validated: DataFrame,
    columns: Sequence[DumpColumn],
    keep: Sequence[str] = (),
    extra_nulls: Sequence[str] = EXTRA_NULL_MARKERS,
) -> DataFrame:
    """Parse all lines into typed rows, with error details for invalid lines in ``ERROR_COLUMN``."""
    error = F.struct("file_name", "raw_line", "column_name", "reason")
    flagged = validated.withColumn(ERROR_COLUMN, F.when(F.isnotnull("reason"), error))
    return apply_schema(
        flagged, columns, keep=[*keep, ERROR_COLUMN], extra_nulls=extra_nulls
    )


def validate_table_lines(
    lines: DataFrame,
    catalog: Catalog,
    table: str,
    extra_nulls: Sequence[str] = EXTRA_NULL_MARKERS,
    multi_line: bool = False,
) -> DataFrame:
    """Apply ``validate_lines`` to the lines of one table, which must be in the catalog."""
    if table not in catalog:
        raise ValueError(f"the catalog has no table {table}")
    table_lines = lines.filter(F.col("table_name") == table)
    return validate_lines(table_lines, {table: catalog[table]}, extra_nulls, multi_line)


def _optimizer_barrier(value: Column) -> Column:
    """Explode a single-element array so Spark can't inline ``value`` into downstream filters."""
    return F.explode(F.array(value))


def _first_type_mismatch(
    columns: Sequence[DumpColumn], extra_nulls: Sequence[str]
) -> Column:
    mismatches = []
    for position, (name, loaded_type) in enumerate(columns):
        if loaded_type != "string":
            unparsed = parse_field(F.get("fields", position), loaded_type).isNull()
            mismatches.append(
                F.when(unparsed & field_text(position, extra_nulls).isNotNull(), name)
            )
    return F.coalesce(*mismatches, F.lit(None).cast("string"))
