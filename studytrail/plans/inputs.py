"""Readers for the input tables shared across reports."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from studytrail.operators.dimensions import cast_ids_to_string, project_dimension
from studytrail.operators.enrollments import term_enrollments
from studytrail.sources.snapshots import scan_snapshot, scan_snapshots

_TERM_TABLES = ("enrollment_dim", "course_section_dim", "enrollment_term_dim")


class Dimensions(NamedTuple):
    """The five dimension snapshots used by the student activity report."""

    enrollments: DataFrame
    sections: DataFrame
    terms: DataFrame
    users: DataFrame
    logins: DataFrame

    def term_enrollments(self, term: str) -> DataFrame:
        """Return the active student enrollments for a term."""
        return term_enrollments(self.enrollments, self.sections, self.terms, term)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read stored tables, casting their join keys to a common type.

    Ids from dumps are strings and may be non-numeric. If any table has string ids, those of the
    other tables are cast to string too. Accounts come only from exports, so their ids stay numeric.
    """
    tables = scan_snapshots(spark, data_dir, *names)
    # A request's own id is always a string, so check user_id first to detect the id type.
    schemas = (dict(table.dtypes) for table in tables)
    if any(schema.get("user_id", schema.get("id")) == "string" for schema in schemas):
        return [
            (
                table
                if name == "accounts"
                else cast_ids_to_string(table, but=["account_id"])
            )
            for name, table in zip(names, tables)
        ]
    return tables


def read_dimensions(spark: SparkSession, data_dir: str) -> Dimensions:
    """Read the five dimension snapshots, failing if any is missing a required column."""
    tables = (*_TERM_TABLES, "user_dim", "pseudonym_dim")
    return Dimensions(
        *map(project_dimension, read_tables(spark, data_dir, *tables), tables)
    )


def read_term_enrollments(spark: SparkSession, data_dir: str, term: str) -> DataFrame:
    """Read the active student enrollments for a term."""
    return term_enrollments(*read_tables(spark, data_dir, *_TERM_TABLES), term)


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the request log without deduplicating it: one row per delivery of a request."""
    return scan_snapshot(spark, data_dir, "requests")
