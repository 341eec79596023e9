"""Incrementally updates the archive of request counts per user, course and day from request dumps.

There are two merge rules, and an archive must always use the same one. The established rule needs
only the counts but can be inaccurate; the exact rule tracks every request and the dumps that
delivered it. Both read only the days affected by a dump and upsert only its keys.
"""

import logging
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studytrail.functions.dump_format import EXTRA_NULL_MARKERS
from studytrail.functions.times import parse_date
from studytrail.operators.dimensions import cast_ids_to_string
from studytrail.operators.nulls import drop_null_keys
from studytrail.operators.ordering import sort_by_group_keys
from studytrail.operators.request_log import (
    FINGERPRINT_COLUMNS,
    FINGERPRINT_SCHEMA,
    SUMMARY_KEYS,
    count_per_day,
    merge_summaries,
    summary_columns,
    prepare_summary_input,
)
from studytrail.operators.shapes import StageShape, observe_shape
from studytrail.scratch import materialize
from studytrail.session import session_settings
from studytrail.sources import files
from studytrail.sources.catalog import read_catalog
from studytrail.sources.daily import DELETED_COLUMN, REWRITTEN, KeyedTable
from studytrail.sources.dumps import (
    QUARANTINE,
    LandedDump,
    list_landed_dumps,
    get_latest_dump_seq,
)
from studytrail.sources.ledger import Ledger
from studytrail.sources.sinks import publish_csv
from studytrail.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

REQUESTS = "requests"

_KEY_SCHEMA = "user_id string, course_id string, timestamp_day string"
SUMMARY_SCHEMA = f"{_KEY_SCHEMA}, requests bigint"
CORRECTIONS_SCHEMA = f"{_KEY_SCHEMA}, requests_before bigint, requests_after bigint"
_COUNTED_SCHEMA = f"{_KEY_SCHEMA}, has_id boolean, {FINGERPRINT_SCHEMA}"

# Table subdirectories within an archive.
_COUNTS = "counts"
_COUNTED = "counted"
CORRECTIONS = "corrections"

# The cached rows are mostly ids and fingerprints, which compress poorly.
_UNCOMPRESSED_CACHE_CONF = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}


def open_summary_table(spark: SparkSession, archive: str) -> KeyedTable:
    """Open an archive's counts table. Raises if the directory contains unexpected entries."""
    unexpected = set(files.list_names(spark, archive)) - {
        _COUNTS,
        _COUNTED,
        CORRECTIONS,
        QUARANTINE,
    }
    if unexpected:
        raise ValueError(
            f"{archive} is not a request archive: it holds {min(unexpected)}"
        )
    return KeyedTable(
        spark,
        f"{archive}/{_COUNTS}",
        SUMMARY_SCHEMA,
        SUMMARY_KEYS,
        _parse_request_day(),
    )


def scan_archive_or_empty(spark: SparkSession, archive: str) -> DataFrame:
    """Read the archived counts (empty before the first run). Raises on an unreadable archive."""
    return open_summary_table(spark, archive).read()


def merge_batch(batch: DataFrame, archive: str, dump_seq: int) -> None:
    """Merge a dump's daily counts using the established rule, unless already merged."""
    spark = batch.sparkSession
    if files.exists(spark, f"{archive}/{_COUNTED}"):
        raise ValueError(f"{archive} is kept by the exact rule")
    summary = open_summary_table(spark, archive)
    if not summary.log.has_reached(dump_seq):
        archived = summary.lookup(batch.select(*SUMMARY_KEYS))
        summary.upsert(merge_summaries(archived, batch), dump_seq)


class ExactArchive:
    """A ledger of counted requests and the summary table derived from it.

    The ledger is written first, so the next run can complete an interrupted update.
    """

    def __init__(self, spark: SparkSession, archive: str):
        self.summary = open_summary_table(spark, archive)
        self.corrections = VersionedTable(
            spark, f"{archive}/{CORRECTIONS}", CORRECTIONS_SCHEMA
        )
        ledger_path = f"{archive}/{_COUNTED}"
        self._counted = Ledger(
            spark,
            ledger_path,
            _COUNTED_SCHEMA,
            FINGERPRINT_COLUMNS,
            _parse_request_day(),
            implied=SUMMARY_KEYS,
        )
        if (
            self._counted.log.version() is None
            and self.summary.log.version() is not None
        ):
            raise ValueError(f"{archive} is kept by the established rule")

    def count(
        self,
        summary_input: DataFrame,
        dump_seq: int | None = None,
        is_cached: bool = False,
    ) -> None:
        """Add the requests in ``summary_input`` to the counts, skipping those already counted.

        See ``Ledger.record`` for ``dump_seq`` and ``is_cached``.
        """
        self._catch_up()
        self._counted.record(summary_input, dump_seq, is_cached)
        self._catch_up()

    def withdraw(self, dump_seq: int) -> None:
        """Remove the requests that were delivered only by this dump."""
        self._catch_up()
        self._counted.withdraw(dump_seq)
        self._catch_up()

    def _catch_up(self) -> None:
        if self.summary.log.version() == self._counted.log.version():
            return
        version, kind, _ = self._counted.log.commits()[-1]
        changes = (
            self._corrected(version) if kind == REWRITTEN else self._increased(version)
        )
        self.summary.upsert(changes, version)

    def _increased(self, version: int) -> DataFrame:
        """Return the counts updated by new requests. Only days with stored counts are looked up."""

        def count_pending(days: set[str]) -> DataFrame:
            return count_per_day(self._counted.unreflected(self.summary, days))

        changed_days = self._counted.log.days_changed_by(version)
        existing_days = changed_days & self.summary.log.pieces().keys()
        new_counts = count_pending(changed_days - existing_days)
        return (
            new_counts.unionByName(self.summary.plus(count_pending(existing_days)))
            if existing_days
            else new_counts
        )

    def _corrected(self, version: int) -> DataFrame:
        """Recount the days affected by a withdrawal, then store and return the corrections."""
        before = F.col("requests_before")
        after = F.col("requests_after")
        if not self.corrections.has_reached(version):
            days = self._counted.log.days_changed_by(version)
            old_counts = self.summary.read(days).withColumnRenamed(
                "requests", "requests_before"
            )
            new_counts = count_per_day(self._counted.rows(days).distinct())
            new_counts = new_counts.withColumnRenamed("requests", "requests_after")
            joined = old_counts.join(new_counts, list(SUMMARY_KEYS), "left")
            self.corrections.append(joined.filter(~before.eqNullSafe(after)), version)
        corrections = self.corrections.read(after=version - 1)
        return corrections.withColumns(
            {"requests": after, DELETED_COLUMN: after.isNull()}
        )


def merge_requests_exact(requests: DataFrame, archive: str) -> None:
    """Add uncounted ``requests`` to the exact archive, regardless of how they were delivered."""
    dump_columns = {"dump_seq"}.intersection(requests.columns)
    # Cast ids to strings so that raw dump lines and typed rows produce the same fingerprint.
    summary_input = prepare_summary_input(cast_ids_to_string(requests), *dump_columns)
    ExactArchive(requests.sparkSession, archive).count(summary_input)


def get_current_term(term_rows: DataFrame) -> tuple[str, str]:
    """Return the ``term`` and ``year`` from the first row of the college's current-term table."""
    first_row = term_rows.select("term", "year").first()
    if first_row is None or None in first_row:
        raise ValueError("the current-term table names no term and year")
    return str(first_row.term), str(first_row.year)


def export_requests_csv(
    summary: DataFrame, out: str, term: str, year: str
) -> StageShape:
    """Write the full summary in key order and return its shape. The term only names the export."""
    name = f"{term}{year}_requests"
    if not re.fullmatch(r"\w[\w. -]*", name):
        raise ValueError(f"{name!r} can't name an export")
    sorted_summary, get_shape = observe_shape(
        sort_by_group_keys(summary, SUMMARY_KEYS), "archive"
    )
    publish_csv(sorted_summary, f"{out}/{name}")
    return get_shape()


def update_request_summary(
    spark: SparkSession,
    landing: str,
    catalog: str,
    archive: str,
    term_rows: DataFrame,
    out: str,
    *,
    through_dump: int | None = None,
    extra_nulls: Sequence[str] = EXTRA_NULL_MARKERS,
    multi_line: bool = False,
) -> list[StageShape]:
    """Merge new request dumps using the established rule, then export the full archive.

    The rule is not idempotent, so each write records the last merged dump as a high-water mark.
    Only later dumps are merged: usually just the latest, or each in order after missed runs. A dump
    that lands after a later one was merged is skipped. ``through_dump`` is the last dump to
    consider, ``extra_nulls`` lists additional null markers, and ``multi_line`` allows line breaks
    in quoted fields.

    Returns an empty ``skipped dump <n>`` shape for every skipped dump, followed by the shapes of
    each merged dump, its daily counts and the archive.
    """
    term, year = get_current_term(term_rows)
    columns = read_catalog(spark, catalog)
    summary = open_summary_table(spark, archive)
    commit_log = summary.log
    shapes = []
    for dump_seq in commit_log.lacks(
        list_landed_dumps(spark, landing, REQUESTS, through_dump)
    ):
        if commit_log.has_reached(dump_seq):
            log.warning(
                "Dump %d landed after later ones were merged and is not counted",
                dump_seq,
            )
            shapes.append(StageShape(f"skipped dump {dump_seq}", 0, 0))
            continue
        dump = LandedDump(
            spark, landing, columns, REQUESTS, dump_seq, extra_nulls, multi_line
        )
        with _load_dump_requests(spark, dump, archive) as (summary_input, dump_shape):
            batch, get_batch_shape = observe_shape(
                count_per_day(summary_input.distinct()), f"batch {dump_seq}"
            )
            merge_batch(materialize(batch), archive, dump_seq)
        shapes += [dump_shape, get_batch_shape()]
    return [*shapes, export_requests_csv(summary.read_in_ranges(), out, term, year)]


def update_request_summary_exact(
    spark: SparkSession,
    landing: str,
    catalog: str,
    archive: str,
    term_rows: DataFrame,
    out: str | None = None,
    *,
    dump_seq: int | None = None,
    extra_nulls: Sequence[str] = EXTRA_NULL_MARKERS,
    multi_line: bool = False,
) -> list[StageShape]:
    """Merge a request dump (the latest by default) into the exact archive, and export the archive.

    The merge is idempotent and accepts dumps in any order. Omit ``out`` to skip the export, e.g.
    during a backfill. Returns the shapes of the dump and of the exported archive.
    """
    term, year = get_current_term(term_rows)
    if dump_seq is None:
        dump_seq = get_latest_dump_seq(spark, landing, REQUESTS)
    columns = read_catalog(spark, catalog)
    exact_archive = ExactArchive(spark, archive)
    dump = LandedDump(
        spark, landing, columns, REQUESTS, dump_seq, extra_nulls, multi_line
    )
    with _load_dump_requests(spark, dump, archive) as (summary_input, shape):
        exact_archive.count(summary_input, dump_seq, is_cached=True)
    if out is None:
        return [shape]
    return [
        shape,
        export_requests_csv(exact_archive.summary.read_in_ranges(), out, term, year),
    ]


def withdraw_request_dump(
    spark: SparkSession, archive: str, dump_seq: int
) -> DataFrame:
    """Roll back a faulty dump from an exact archive and return the corrected counts.

    Requests also delivered by another dump are kept, and the landed files aren't needed. A key with
    no remaining requests has a null ``requests_after``. The corrections are also appended to
    ``<archive>/corrections``. A fixed version of the dump can be merged afterwards.
    """
    exact_archive = ExactArchive(spark, archive)
    previous_version = exact_archive.summary.log.version()
    exact_archive.withdraw(dump_seq)
    return exact_archive.corrections.read(after=previous_version)


@contextmanager
def _load_dump_requests(
    spark: SparkSession, dump: LandedDump, archive: str
) -> Iterator[tuple[DataFrame, StageShape]]:
    """Yield a dump's summary input rows and its shape, quarantining malformed lines."""
    decoded = dump.decoded(summary_columns(dump.columns), f"{archive}/{QUARANTINE}")
    with session_settings(spark, _UNCOMPRESSED_CACHE_CONF), decoded as (df, shape):
        yield drop_null_keys(df, SUMMARY_KEYS), shape


def _parse_request_day() -> Column:
    return parse_date(F.col("timestamp_day"))
