"""Change tracking for dimensions: snapshot diffs, upserts with soft deletes and SCD Type 2 history.

Each dump with valid rows is a full snapshot of a dimension. Rows with a null id are dropped, and
each dump is deduplicated by id, keeping the last line.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studytrail.functions.text import names_where
from studytrail.operators.decoding import (
    Catalog,
    apply_schema,
    validate_table_lines,
    filter_valid_lines,
)
from studytrail.operators.dimensions import (
    SNAPSHOT_COLUMNS,
    cast_ids_to_string,
    project_dimension,
)
from studytrail.operators.nulls import drop_null_keys
from studytrail.operators.ordering import latest_per_key
from studytrail.scratch import new_scratch_path
from studytrail.sources.catalog import read_current_catalog
from studytrail.sources.daily import KeyedTable
from studytrail.sources.dumps import QUARANTINE, quarantine_dump
from studytrail.sources.sinks import publish_table
from studytrail.sources.snapshots import scan_snapshots, open_snapshot_table
from studytrail.sources.versioned import VersionedTable

HISTORY_SCHEMA = (
    "id string, version int, workflow_state string, course_section_id string, "
    "valid_from_seq int, valid_to_seq int"
)

_TRACKED_COLUMNS = ("workflow_state", "course_section_id")
_LINE_ORDER = ("file_name", "line_no")


class DimensionDumps:
    """Reader for one dimension's dumps in a table of numbered raw lines.

    ``seed_version`` is the sequence number of the dump that the stored snapshot was loaded from,
    or one less than the earliest dump's if that is unknown.
    """

    def __init__(
        self, lines: DataFrame, catalog: Catalog, table: str, snapshot_seq: int | None
    ):
        self.table = table
        self._catalog = catalog
        self._lines = lines.filter(F.col("table_name") == table)
        seq_rows = self._lines.select("dump_seq").distinct().collect()
        self.numbers = sorted(row.dump_seq for row in seq_rows)
        default_version = min(self.numbers, default=0) - 1
        self.seed_version = default_version if snapshot_seq is None else snapshot_seq

    def checked(self, dump_seq: int) -> DataFrame:
        """Return one dump's lines with their validation results."""
        lines = self._lines.filter(F.col("dump_seq") == dump_seq)
        return validate_table_lines(lines, self._catalog, self.table)

    def pictures(self, dump_seqs: Sequence[int]) -> Iterator[tuple[int, DataFrame]]:
        """Yield ``(dump_seq, snapshot)``, deduplicated by id, skipping dumps with no valid rows."""
        for dump_seq in dump_seqs:
            valid_lines = filter_valid_lines(self.checked(dump_seq))
            if valid_lines.isEmpty():
                continue
            parsed = apply_schema(
                valid_lines, self._catalog[self.table], keep=_LINE_ORDER
            )
            records = drop_null_keys(parsed, ["id"]).select(
                *SNAPSHOT_COLUMNS[self.table], *_LINE_ORDER
            )
            yield dump_seq, latest_per_key(records, ["id"], _LINE_ORDER).drop(
                *_LINE_ORDER
            )

    def after(self, version: int) -> list[int]:
        """Return the sequence numbers of the dumps not yet applied to a table at ``version``."""
        return [dump_seq for dump_seq in self.numbers if dump_seq > version]


def diff_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each changed ``id`` with its ``change``, ``changed_columns``, ``old`` and ``new``."""
    joined = old.select("id", F.struct(*old.columns).alias("old")).join(
        new.select("id", F.struct(*old.columns).alias("new")), "id", "full"
    )
    is_matched = F.isnotnull("old") & F.isnotnull("new")
    changed_columns = names_where(
        {
            name: is_matched & ~F.col("old")[name].eqNullSafe(F.col("new")[name])
            for name in old.columns
        }
    )
    change_type = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    return joined.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        "id",
        change_type.alias("change"),
        changed_columns.alias("changed_columns"),
        "old",
        "new",
    )


def upsert_dumps(
    table: VersionedTable,
    snapshot: DataFrame,
    dumps: DimensionDumps,
    quarantine_path: str,
) -> None:
    """Upsert pending dumps into ``table``, seeding it from ``snapshot`` if it is new.

    Rows are never deleted. ``last_dump_seq`` and ``in_latest_dump`` identify source deletions.
    """

    def with_dump_metadata(df: DataFrame, dump_seq: int | None) -> DataFrame:
        last_dump_seq = F.lit(dump_seq).cast("int")
        return df.withColumns(
            {
                "last_dump_seq": last_dump_seq,
                "in_latest_dump": last_dump_seq.isNotNull(),
            }
        )

    if table.version() is None:
        table.replace(with_dump_metadata(snapshot, None), dumps.seed_version)
    pending_seqs = dumps.after(table.version())
    for dump_seq in pending_seqs:
        quarantine_dump(dumps.checked(dump_seq), quarantine_path, dumps.table, dump_seq)
    for dump_seq, dump_snapshot in dumps.pictures(pending_seqs):
        existing = table.read().withColumn("in_latest_dump", F.lit(False))
        combined = existing.unionByName(with_dump_metadata(dump_snapshot, dump_seq))
        table.replace(latest_per_key(combined, ["id"], ["in_latest_dump"]), dump_seq)


def update_scd2_history(
    history: KeyedTable, snapshot: DataFrame, dumps: DimensionDumps
) -> None:
    """Apply pending dumps to ``history``, seeding it from ``snapshot`` if it is new."""
    if history.log.version() is None:
        initial_records = snapshot.withColumns(
            {
                "version": F.lit(1),
                "valid_from_seq": F.lit(None),
                "valid_to_seq": F.lit(None),
            }
        )
        history.upsert(initial_records, dumps.seed_version)
    for dump_seq, dump_snapshot in dumps.pictures(dumps.after(history.log.version())):
        history.upsert(
            _compute_scd2_changes(history.read(), dump_snapshot, dump_seq), dump_seq
        )


def enrollment_snapshot_changes(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Publish the inserts, updates and deletes that the latest dump would make to the enrollments.

    The stored snapshot is not modified, so a dump can be reviewed before it is applied.
    """
    snapshot, dumps = _read_dimension(spark, data_dir, "enrollment_dim")
    _, latest_snapshot = next(dumps.pictures(dumps.numbers[::-1]), (None, snapshot))
    changes = diff_snapshots(snapshot, latest_snapshot).select(
        "id",
        "change",
        "changed_columns",
        F.col("old.workflow_state").alias("old_state"),
        F.col("new.workflow_state").alias("new_state"),
    )
    return publish_table(
        changes, f"{out or new_scratch_path(spark, 'changes')}/enrollment_changes"
    )


def login_snapshot_upsert(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Upsert logins into a cumulative table, flagging those deleted from the source."""
    out = out or new_scratch_path(spark, "logins")
    logins = VersionedTable(spark, f"{out}/all_logins")
    upsert_dumps(
        logins,
        *_read_dimension(spark, data_dir, "pseudonym_dim"),
        f"{out}/{QUARANTINE}",
    )
    return logins.read()


def enrollment_state_history(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of each enrollment's state and section.

    ``valid_from_seq`` is null for records seeded from the stored snapshot. ``valid_to_seq`` is
    exclusive, and null for current records.
    """
    path = f"{out or new_scratch_path(spark, 'history')}/enrollment_history"
    history = KeyedTable(spark, path, HISTORY_SCHEMA, keys=["id", "version"])
    update_scd2_history(history, *_read_dimension(spark, data_dir, "enrollment_dim"))
    return history.read()


def _read_dimension(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[DataFrame, DimensionDumps]:
    snapshot, lines = scan_snapshots(spark, data_dir, table, "dump_lines")
    snapshot_seq = open_snapshot_table(spark, data_dir, table).version()
    dumps = DimensionDumps(
        lines, read_current_catalog(spark, data_dir), table, snapshot_seq
    )
    return cast_ids_to_string(project_dimension(snapshot, table)), dumps


def _compute_scd2_changes(
    history: DataFrame, snapshot: DataFrame, dump_seq: int
) -> DataFrame:
    """Return the SCD2 records to close and to insert for a new snapshot."""
    latest_records = latest_per_key(history, ["id"], ["version"])
    joined = latest_records.join(
        snapshot.select("id", F.struct(*_TRACKED_COLUMNS).alias("now")), "id", "full"
    )
    is_current = F.isnotnull("version") & F.isnull("valid_to_seq")
    closed_record = F.struct(
        "version",
        *_TRACKED_COLUMNS,
        "valid_from_seq",
        F.lit(dump_seq).alias("valid_to_seq"),
    )
    new_record = F.struct(
        (F.zeroifnull("version") + 1).alias("version"),
        *(F.col("now")[name].alias(name) for name in _TRACKED_COLUMNS),
        F.lit(dump_seq).alias("valid_from_seq"),
        F.lit(None).cast("int").alias("valid_to_seq"),
    )
    changes = F.array_compact(
        F.array(
            F.when(is_current, closed_record), F.when(F.isnotnull("now"), new_record)
        )
    )
    is_unchanged = is_current & F.struct(*_TRACKED_COLUMNS).eqNullSafe(F.col("now"))
    return joined.filter(~is_unchanged).select("id", F.inline(changes))
