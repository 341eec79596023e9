"""Snapshot column definitions for the seven dimension tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytrail.operators.decoding import Catalog

# Columns selected from each dump for its snapshot, in output order.
SNAPSHOT_COLUMNS = {
    "user_dim": ("id", "local_id", "global_id", "name", "sortable_name"),
    "pseudonym_dim": (
        "id",
        "local_id",
        "user_id",
        "sis_user_id",
        "unique_name",
        "last_request_at",
        "last_login_at",
        "current_login_at",
    ),
    "role_dim": ("id", "local_id", "name"),
    "enrollment_term_dim": (
        "id",
        "local_id",
        "name",
        "date_start",
        "date_end",
        "sis_source_id",
    ),
    "course_dim": (
        "id",
        "local_id",
        "account_id",
        "enrollment_term_id",
        "name",
        "code",
        "sis_source_id",
    ),
    "course_section_dim": (
        "id",
        "local_id",
        "course_id",
        "enrollment_term_id",
        "name",
        "sis_source_id",
    ),
    "enrollment_dim": (
        "id",
        "local_id",
        "course_section_id",
        "role_id",
        "type",
        "workflow_state",
        "course_id",
        "user_id",
        "last_activity_at",
    ),
}


def project_dimension(rows: DataFrame, table: str) -> DataFrame:
    """Select the table's snapshot columns, failing if any is missing."""
    return rows.select(*SNAPSHOT_COLUMNS[table])


def require_snapshot_columns(catalog: Catalog) -> None:
    """Raise ``ValueError`` if any snapshot column is missing from the catalog."""
    missing = [
        f"{table}.{name}"
        for table, required_columns in SNAPSHOT_COLUMNS.items()
        for name in required_columns
        if name not in {column.name for column in catalog.get(table, ())}
    ]
    if missing:
        raise ValueError(f"the catalog lacks {', '.join(missing)}")


def cast_ids_to_string(rows: DataFrame, but: Sequence[str] = ()) -> DataFrame:
    """Cast ``id`` and ``*_id`` columns not listed in ``but`` to string, matching loaded dumps."""
    id_cols = [name for name in rows.columns if name == "id" or name.endswith("_id")]
    return rows.withColumns(
        {name: F.col(name).cast("string") for name in id_cols if name not in but}
    )
