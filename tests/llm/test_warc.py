"""Tests for WARC bundles: round trips, file format, and seeking. All pages are synthetic."""

import hashlib
import re
import struct
import uuid
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.sql import functions as F

from studytrail.llm import queries, warc
from studytrail.sql import get_equivalent_sql
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpus import LONG_TEXT, make_random_text

SCHEMA = "page_id bigint, url string, html string"
AT_LIMIT, BELOW_LIMIT = "é" * 50, "x" * 99
PAGES = [
    (1, "http://a.example/", None),
    (2, None, ""),
    (
        3,
        "http://a.example/ä b\r\nWARC-Type: x",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    ),
    *[
        (page_id, f"http://b.example/{page_id}", AT_LIMIT)
        for page_id in (None, 10, 9, 9, 11)
    ],
    *[(page_id, "http://c.example/", BELOW_LIMIT) for page_id in (0, 21)],
    (30, "http://d.example/", LONG_TEXT),
    *[
        (page_id, "http://e.example/", make_random_text(page_id))
        for page_id in range(100, 160)
    ],
]


def write(spark, archive_dir):
    conflicting_columns = dict.fromkeys(
        ("payload", "digest", "record_id", "original"), F.lit("own")
    )
    pages_df = (
        spark.createDataFrame(PAGES, SCHEMA)
        .withColumns(conflicting_columns)
        .coalesce(2)
    )
    captured_at = datetime(2020, 1, 2, tzinfo=UTC)
    warc.write_archive(
        pages_df, str(archive_dir), captured_at, frame_bytes=4000, bundle_bytes=6000
    )
    return archive_dir


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    return write(spark, tmp_path_factory.mktemp("warc"))


def test_archived_pages_match_equivalent_sql(spark, sample_dir):
    summary_df = queries.archived_pages(spark, sample_dir)
    assert_matches_sql(
        summary_df, sample_dir, get_equivalent_sql(queries.archived_pages)
    )


def test_round_trip_preserves_every_payload(spark, archive):
    def make_expected_row(page_id, _, html):
        payload = (html or "").encode()
        type_and_reference = (
            ("revisit", 9) if html == AT_LIMIT and page_id != 9 else ("response", None)
        )
        return (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *type_and_reference,
        )

    summary_df = warc.describe_archive(spark, str(archive))
    assert_same_rows(summary_df, [make_expected_row(*page) for page in PAGES])


def test_bundle_is_valid_zstandard_stream_of_warc_records(archive):
    headers = []
    for bundle in (archive / "bundles").iterdir():
        reader = zstandard.ZstdDecompressor().stream_reader(
            bundle.read_bytes(), 1 << 20, True
        )
        remaining = b"".join(iter(lambda: reader.read(1 << 20), b""))
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            length = int(re.search(rb"\r\nContent-Length: (\d+)", header)[1])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and remaining[length : length + 4] == b"\r\n\r\n"
            )
            headers.append(header.decode())
            remaining = remaining[length + 4 :]
    assert len(headers) == len(PAGES)
    assert sum("identical-payload-digest" in header for header in headers) == 3
    for header in headers:
        assert (
            header.count("\nWARC-Type") == 1
            and "WARC-Date: 2020-01-02T00:00:00Z" in header
        )
        assert uuid.UUID(re.search("Record-ID: <(.*)>", header)[1]).version == 8


def test_seek_table_and_index_locate_every_record(spark, archive):
    frames = {}
    for bundle in (archive / "bundles").iterdir():
        content = bundle.read_bytes()
        n_frames, _, magic = struct.unpack("<IBI", content[-9:])
        assert magic == 0x8F92EAB1
        seek_table = list(struct.iter_unpack("<II", content[-9 - 8 * n_frames : -9]))
        for frame_index, (compressed_size, decompressed_size) in enumerate(seek_table):
            frames[bundle.name, frame_index] = zstandard.decompress(
                content[:compressed_size]
            )
            assert len(frames[bundle.name, frame_index]) == decompressed_size
            content = content[compressed_size:]
        assert struct.unpack("<II", content[:8]) == (0x184D2A5E, len(content) - 8)
    assert 2 < len({name for name, _ in frames}) < len(frames) < len(PAGES)
    for entry in warc.read_index(spark, str(archive)).collect():
        record = frames[entry.bundle, entry.frame][entry.offset :][: entry.length]
        assert (
            record.split(b"\r\n")[2] == f"WARC-Record-ID: <{entry.record_id}>".encode()
        )


def test_lookup_reads_only_target_frame_and_full_scan_detects_corruption(
    spark, tmp_path
):
    archive_dir = str(write(spark, tmp_path))
    entry = (
        warc.read_index(spark, archive_dir)
        .filter("frame > 0 AND page_id >= 100")
        .first()
    )
    # Corrupt the bundle's first frame and simulate a partial file left by a failed task.
    with (tmp_path / "bundles" / entry.bundle).open("r+b") as bundle:
        bundle.seek(40)
        bundle.write(b"damage")
    (tmp_path / "bundles" / "unfinished.warc.zst").write_bytes(b"cut off")
    record_ids_df = spark.createDataFrame([(entry.record_id,)], "record_id string")
    (record,) = warc.read_records(spark, archive_dir, record_ids_df).collect()
    assert record.payload == make_random_text(entry.page_id).encode()
    with pytest.raises(Exception, match="ZstdError"):
        warc.read_records(spark, archive_dir).collect()


def test_empty_archive_has_no_records_and_cannot_be_overwritten(spark, tmp_path):
    warc.write_archive(spark.createDataFrame([], SCHEMA), str(tmp_path))
    assert warc.describe_archive(spark, str(tmp_path)).collect() == []
    with pytest.raises(Exception, match="already exists"):
        warc.write_archive(spark.createDataFrame([], SCHEMA), str(tmp_path))
