"""Landed dumps: headerless tab-separated files in ``<landing>/table_name=<t>/dump_seq=<n>/``.

A higher ``dump_seq`` is a later dump. Producers must make a dump's directory visible only once it
is complete. Files may be compressed, but gzip isn't splittable, so land many part files.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from studytrail.functions.dump_format import EXTRA_NULL_MARKERS, strip_carriage_return
from studytrail.operators.decoding import (
    ERROR_COLUMN,
    Catalog,
    DumpColumn,
    apply_schema,
    bad_lines,
    validate_table_lines,
    filter_valid_lines,
    apply_schema_with_errors,
)
from studytrail.operators.shapes import StageShape
from studytrail.scratch import cached
from studytrail.sources import files
from studytrail.sources.sinks import publish
from studytrail.sources.text_files import (
    file_name,
    number_lines,
    scan_lines,
    scan_records,
    unescaped,
)

log = logging.getLogger(__name__)

# Subdirectory of a job's output that holds invalid lines.
QUARANTINE = "quarantine"

LINES_SCHEMA = (
    "file_name string, line_no bigint, table_name string, dump_seq int, raw_line string"
)

_DUMP_PREFIX = "dump_seq="


def get_table_dir(root: str, table: str) -> str:
    """Return a table's directory under a landing or quarantine root."""
    return f"{root}/table_name={table}"


def get_dump_dir(root: str, table: str, dump_seq: int) -> str:
    """Return a dump's directory under a landing or quarantine root."""
    return f"{get_table_dir(root, table)}/{_DUMP_PREFIX}{dump_seq}"


def list_landed_dumps(
    spark: SparkSession, landing: str, table: str, through_dump: int | None = None
) -> list[int]:
    """List a table's ``dump_seq`` values in ascending order, through ``through_dump`` if given."""
    names = files.list_names(spark, get_table_dir(landing, table))
    if not names and not files.exists(spark, landing):
        raise FileNotFoundError(f"there is no landing folder {landing}")
    dump_seqs = (
        int(n.removeprefix(_DUMP_PREFIX)) for n in names if n.startswith(_DUMP_PREFIX)
    )
    return sorted(
        seq for seq in dump_seqs if through_dump is None or seq <= through_dump
    )


def get_latest_dump_seq(spark: SparkSession, landing: str, table: str) -> int:
    """Return a table's latest ``dump_seq``. Raises ``FileNotFoundError`` if it has no dumps."""
    dump_seqs = list_landed_dumps(spark, landing, table)
    if not dump_seqs:
        raise FileNotFoundError(f"no dump of {table} in {landing}")
    return dump_seqs[-1]


class LandedDump:
    """Reader for a single dump of a table. No other dump's files are listed or read.

    See ``scan_tsv`` for ``extra_nulls`` and ``multi_line``.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        catalog: Catalog,
        table: str,
        dump_seq: int,
        extra_nulls: Sequence[str] = EXTRA_NULL_MARKERS,
        multi_line: bool = False,
    ):
        self.table = table
        self.dump_seq = dump_seq
        dump_dir = get_dump_dir(landing, table, dump_seq)
        validated_df = _scan_validated(
            spark, dump_dir, catalog, table, extra_nulls, multi_line
        )
        self._typed = apply_schema_with_errors(
            validated_df, catalog[table], extra_nulls=extra_nulls
        )
        self.columns = [column.name for column in catalog[table]]

    @contextmanager
    def decoded(
        self, columns: Sequence[str | Column], quarantine_dir: str
    ) -> Iterator[tuple[DataFrame, StageShape]]:
        """Quarantine invalid lines, then yield ``columns`` of the valid rows and the dump's shape.

        The files are read and decoded once; only the selected columns are cached for the block.
        """
        with cached(self._typed.select(*columns, ERROR_COLUMN)) as df:
            errors_df = df.select(f"{ERROR_COLUMN}.*")
            n_rows = quarantine_dump(
                errors_df, quarantine_dir, self.table, self.dump_seq
            )
            shape = StageShape(f"dump {self.dump_seq}", n_rows, len(self.columns))
            yield df.filter(F.isnull(ERROR_COLUMN)).drop(ERROR_COLUMN), shape


def scan_table_lines(spark: SparkSession, landing: str, table: str) -> DataFrame:
    """Read the raw lines of all of a table's dumps, with ``place`` as a per-file sort key."""
    dump_dirs = [
        get_dump_dir(landing, table, seq)
        for seq in list_landed_dumps(spark, landing, table)
    ]
    return spark.read.text(dump_dirs, lineSep="\n").select(
        file_name(),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "place"
        ),
        *_parse_dump_path(F.col("_metadata.file_path")),
        strip_carriage_return(F.col("value")).alias("raw_line"),
    )


def scan_numbered_lines(spark: SparkSession, landing: str) -> DataFrame:
    """Read the raw lines of all landed files, with a per-file ``line_no``.

    Lines may end in LF, CR or CRLF. A zero-byte file yields one null line.
    Files whose names start with a dot or an underscore are markers, not data.
    """
    lines = number_lines(spark.read.text(landing, recursiveFileLookup=True))
    lines = lines.select(
        "file_name", "line_no", *_parse_dump_path(F.col("file_path")), "value"
    )
    empty_file_rows = []
    for path in files.list_empty_files(
        spark, f"{get_table_dir(landing, '*')}/{_DUMP_PREFIX}*/[^._]*"
    ):
        *_, table, dump_dir, name = path.split("/")
        table = unquote(table.partition("=")[2])
        empty_file_rows.append(
            (name, 1, table, int(dump_dir.removeprefix(_DUMP_PREFIX)), None)
        )
    return (
        spark.createDataFrame(empty_file_rows, LINES_SCHEMA)
        .coalesce(1)
        .union(lines.dropna())
    )


def scan_tsv(
    spark: SparkSession,
    path: str,
    columns: Sequence[DumpColumn],
    strict: bool = False,
    overrides: Mapping[str, str] | None = None,
    extra_nulls: Sequence[str] = EXTRA_NULL_MARKERS,
    multi_line: bool = False,
) -> DataFrame:
    """Read dump-format files as typed rows. Invalid lines are skipped, or raise if ``strict``.

    ``extra_nulls`` lists strings to treat as null in addition to the source's own marker. With
    ``multi_line``, quoted fields may contain line breaks, at the cost of two shuffles.
    """
    validated_df = _scan_validated(
        spark, path, {path: columns}, path, extra_nulls, multi_line
    )
    return apply_schema(
        filter_valid_lines(validated_df, strict),
        columns,
        overrides,
        extra_nulls=extra_nulls,
    )


def scan_latest_dump(
    spark: SparkSession,
    landing: str,
    catalog: Catalog,
    table: str,
    strict: bool = False,
    dump_seq: int | None = None,
    extra_nulls: Sequence[str] = EXTRA_NULL_MARKERS,
    multi_line: bool = False,
) -> DataFrame:
    """Read a table's latest dump, or ``dump_seq`` if given, with its full catalog schema."""
    if dump_seq is None:
        dump_seq = get_latest_dump_seq(spark, landing, table)
    dump_dir = get_dump_dir(landing, table, dump_seq)
    return scan_tsv(
        spark, dump_dir, catalog[table], strict, None, extra_nulls, multi_line
    )


def quarantine_dump(
    validated_df: DataFrame, quarantine_dir: str, table: str, dump_seq: int
) -> int:
    """Overwrite a dump's quarantine with its invalid lines and return the valid line count."""
    counts = Observation()
    valid_count = F.count_if(F.isnull("reason")).alias("good")
    invalid_count = F.count("reason").alias("bad")
    invalid_df = bad_lines(
        validated_df.observe(counts, valid_count, invalid_count)
    ).drop("table_name", "dump_seq")
    publish(
        validated_df.sparkSession,
        get_dump_dir(quarantine_dir, table, dump_seq),
        invalid_df.write.parquet,
    )
    if counts.get["bad"]:
        log.warning(
            "Quarantined %d lines of %s dump %d", counts.get["bad"], table, dump_seq
        )
    return counts.get["good"]


def _parse_dump_path(file_path: Column) -> tuple[Column, Column]:
    """Extract ``table_name`` and ``dump_seq`` from a path. The latter is null if it's malformed."""
    pattern = f"{get_table_dir('', '([^/]*)')}/{_DUMP_PREFIX}([^/]+)/[^/]+$"
    table, dump_seq = (
        unescaped(F.regexp_extract(file_path, pattern, n)) for n in (1, 2)
    )
    # The table name is URL-encoded twice: in the directory name, and again in Spark's file URI.
    return unescaped(table).alias("table_name"), dump_seq.try_cast("int").alias(
        "dump_seq"
    )


def _scan_validated(
    spark: SparkSession,
    path: str,
    catalog: Catalog,
    table: str,
    extra_nulls: Sequence[str],
    multi_line: bool,
) -> DataFrame:
    records = scan_records(spark, path) if multi_line else scan_lines(spark, path)
    table_lines = records.select(
        "file_name", "raw_line", F.lit(table).alias("table_name")
    )
    return validate_table_lines(table_lines, catalog, table, extra_nulls, multi_line)
