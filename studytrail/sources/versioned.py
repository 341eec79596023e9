"""Versioned Parquet tables that jobs update atomically across runs.

Spark can't safely overwrite a table it is reading, and an interrupted overwrite loses the table.
Each write therefore goes to its own directory and is committed by creating an empty marker of the
same name in ``_commits``. Commits carry a version, such as a dump sequence number or batch ID, so
a restarted job can skip completed work. A table supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from studytrail.sources import files

FULL, ADDED = "full", "added"

# Initial version for tables not sourced from a dump. Lower than any dump sequence number.
NO_DUMP_SEQ = -(2**32)

_COMMITS_DIR = "_commits"
_METADATA_FILE = "_note.json"


class Commit(NamedTuple):
    """A single write, containing either the whole table (``full``) or appended rows (``added``)."""

    version: int
    kind: str
    token: str

    @property
    def name(self) -> str:
        return f"v{self.version}.{self.kind}.{self.token}"

    @classmethod
    def parse(cls, name: str) -> "Commit":
        version, kind, token = name.removeprefix("v").split(".")
        return cls(int(version), kind, token)


class CommitLog:
    """Tracks a table's committed writes."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def commits(self, through: int | None = None) -> list[Commit]:
        """Return commits in version order. Raise if the path contains unversioned data."""
        marker_names = files.list_names(self.spark, f"{self.path}/{_COMMITS_DIR}")
        if not marker_names:
            entries = files.list_names(self.spark, self.path)
            if entries and _COMMITS_DIR not in entries:
                raise ValueError(f"{self.path} exists but is not a versioned table")
        commits = sorted(map(Commit.parse, marker_names))
        return [
            commit for commit in commits if through is None or commit.version <= through
        ]

    def version(self) -> int | None:
        """Return the highest committed version, or None if there are no commits."""
        commits = self.commits()
        return commits[-1].version if commits else None

    def next_version(self, initial_version: int = 0) -> int:
        """Return the next version for a table with sequential version numbers."""
        current_version = self.version()
        return initial_version if current_version is None else current_version + 1

    def has_reached(self, version: int) -> bool:
        """Return whether ``version`` or a later one has been committed."""
        current_version = self.version()
        return current_version is not None and current_version >= version

    def lacks(self, versions: Sequence[int]) -> list[int]:
        """Return the versions that are neither committed nor covered by a later full commit."""
        commits = self.commits()
        committed_versions = {commit.version for commit in commits}
        full_versions = [commit.version for commit in commits if commit.kind == FULL]
        return [
            v
            for v in versions
            if v not in committed_versions
            and not (full_versions and v < full_versions[-1])
        ]

    def begin(self, version: int, kind: str) -> Commit:
        """Create a pending commit with a unique directory name."""
        files.make_dirs(self.spark, f"{self.path}/{_COMMITS_DIR}")
        return Commit(version, kind, uuid.uuid4().hex)

    def add_note(self, pending_commit: Commit, metadata: dict) -> None:
        """Attach JSON metadata to a pending commit."""
        files.write_text(
            self.spark,
            f"{self.path}/{pending_commit.name}/{_METADATA_FILE}",
            json.dumps(metadata),
        )

    def note(self, commit: Commit) -> dict:
        """Read a commit's metadata."""
        return json.loads(
            files.read_text(self.spark, f"{self.path}/{commit.name}/{_METADATA_FILE}")
        )

    def commit(self, pending_commit: Commit) -> None:
        """Commit a staged write, making it visible to readers."""
        files.create_marker(
            self.spark, f"{self.path}/{_COMMITS_DIR}/{pending_commit.name}"
        )

    def needed_folders(self) -> set[str]:
        """Return the names of the commit directories that readers still need."""
        return {commit.name for commit in self.commits()}

    def unused_folders(self) -> list[str]:
        """Return superseded and orphaned directories, safe to delete while no job is running."""
        unused_names = set(files.list_names(self.spark, self.path)) - {
            _COMMITS_DIR,
            *self.needed_folders(),
        }
        return [f"{self.path}/{name}" for name in sorted(unused_names)]


class VersionedTable(CommitLog):
    """A table that supports atomic overwrites and appends.

    If a DDL ``schema`` is provided, a table with no commits reads as an empty DataFrame.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        super().__init__(spark, path)
        self.schema = schema

    def read(self, after: int | None = None) -> DataFrame:
        """Read the table, optionally limited to rows written by versions later than ``after``."""
        live_commits = self.live_commits()
        return self.scan(
            [
                commit
                for commit in live_commits
                if after is None or commit.version > after
            ]
        )

    def scan(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the given commits, inferring the schema from the last one if none is declared."""
        paths = [f"{self.path}/{commit.name}" for commit in commits]
        if paths:
            schema = self.schema or self.spark.read.parquet(paths[-1]).schema
            return self.spark.read.schema(schema).parquet(*paths)
        if self.schema is None:
            raise FileNotFoundError(f"no complete version of {self.path}")
        return self.spark.createDataFrame([], self.schema).limit(0)

    def replace(self, df: DataFrame, version: int) -> None:
        """Overwrite the table with ``df``."""
        self.commit(self.prepare(df, version))

    def append(self, df: DataFrame, version: int) -> None:
        """Append ``df`` to the table."""
        self.commit(self.prepare(df, version, ADDED))

    def prepare(self, df: DataFrame, version: int, kind: str = FULL) -> Commit:
        """Stage ``df``, leaving it invisible to readers until ``commit`` is called.

        Versions must be unique. Only appends may be out of order, and only relative to each other.
        """
        for existing in self.commits():
            if existing.version == version or (
                existing.version > version and FULL in (kind, existing.kind)
            ):
                raise ValueError(f"{self.path} already has version {existing.version}")
        pending_commit = self.begin(version, kind)
        df.write.parquet(f"{self.path}/{pending_commit.name}")
        return pending_commit

    def live_commits(self) -> list[Commit]:
        """Return the latest full commit and all subsequent appends."""
        commits = self.commits()
        start_index = max(
            (i for i, commit in enumerate(commits) if commit.kind == FULL), default=0
        )
        return commits[start_index:]

    def needed_folders(self) -> set[str]:
        """Return the directory names of the live commits."""
        return {commit.name for commit in self.live_commits()}
