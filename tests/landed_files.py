"""Helpers for writing synthetic job inputs and reading job outputs without Spark."""

import csv
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.awkward_tables import DUMP_COLUMNS, make_catalog_document, get_arrow_schema


def write_catalog(directory: Path, tables: dict[str, str] = DUMP_COLUMNS) -> str:
    path = directory / "catalog.json"
    path.write_text(json.dumps(make_catalog_document(tables), indent=1))
    return str(path)


def land_dump(
    landing_dir: Path, table: str, dump_seq: int, rows: list[dict | str]
) -> None:
    """Add a TSV part file to a dump. Each row is a dict of column values or a raw line."""
    column_names = [column.split(":")[0] for column in DUMP_COLUMNS[table].split()]

    def to_tsv_line(row: dict) -> str:
        return "\t".join(
            r"\N" if row.get(name) is None else str(row[name]) for name in column_names
        )

    partition_dir = landing_dir / f"table_name={table}" / f"dump_seq={dump_seq}"
    lines = (row if isinstance(row, str) else to_tsv_line(row) for row in rows)
    _next_part_path(partition_dir, "tsv").write_text(
        "".join(f"{text}\n" for text in lines), encoding="utf-8"
    )


def land_parquet(landing_dir: Path, table: str, rows: list[dict]) -> None:
    pq.write_table(
        pa.Table.from_pylist(rows, get_arrow_schema(table)),
        _next_part_path(landing_dir, "parquet"),
    )


def write_json_lines(path: Path, rows: list[dict]) -> str:
    path.write_text("".join(f"{json.dumps(row)}\n" for row in rows))
    return str(path)


def read_json_lines(directory: Path) -> list[dict]:
    parts = sorted(directory.glob("part-*"))
    return [
        json.loads(line)
        for part in parts
        for line in part.read_text("utf-8").splitlines()
    ]


def read_csv(directory: Path) -> list[list[str]]:
    """Return the header followed by the rows of all part files, in filename order."""
    header, rows = None, []
    for part in sorted(directory.glob("part-*")):
        with part.open(encoding="utf-8", newline="") as file:
            header, *part_rows = csv.reader(file)
        rows += part_rows
    return [header, *rows]


def read_parquet(directory: Path) -> list[dict]:
    """Return the rows of all part files, in filename order."""
    parts = sorted(directory.glob("part-*"))
    return [row for part in parts for row in pq.ParquetFile(part).read().to_pylist()]


def _next_part_path(directory: Path, extension: str) -> Path:
    directory.mkdir(parents=True, exist_ok=True)
    return directory / f"part-{len(list(directory.iterdir())):03}.{extension}"
