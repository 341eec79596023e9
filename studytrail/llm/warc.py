"""Read and write web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive is a directory with ``bundles/*.warc.zst`` and a Parquet ``index`` that maps each record
id to its bundle, frame and offset in that frame. Executors write bundles under unique names, and a
bundle is visible only if the index references it. Spark commits the index, so orphan files from
failed or retried tasks are never read.
"""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studytrail.llm.documents import map_rows
from studytrail.llm.seekable import SeekableReader, SeekableWriter
from studytrail.operators.skew import salted_join, with_group_stats
from studytrail.scratch import materialize
from studytrail.session import get_shuffle_partitions
from studytrail.sources import files
from studytrail.sources.arrow_files import resolve_filesystem

MIN_REVISIT_BYTES = 100
FRAME_BYTES = 256 * 1024
BUNDLE_BYTES = 1024**3

_INDEX_SCHEMA = "record_id string, page_id bigint, bundle string, frame int, offset bigint, length bigint"
_RECORD_SCHEMA = (
    "record_id string, page_id bigint, record_type string, url string, refers_to_record string, "
    "payload_digest string, payload binary"
)

_PAGE_ID_FIELD = "Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DIGEST_LABEL = "sha256:"
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_BLANK_LINE = b"\r\n\r\n"
_FRAMES_PER_READ = 16


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` into a new archive.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest id (nulls last, then by URL)
    becomes a response record and the others become revisit records that refer to it. Record ids are
    derived from the page id, URL and payload, so duplicate rows are written as identical records.
    A null URL becomes ``about:blank``, extra columns are ignored, and empty input produces an
    archive with no bundles.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    records = pages.select("page_id", "url", payload.alias("payload"))
    records = records.withColumn("digest", F.sha2("payload", 256))
    records = records.withColumn("record_id", _record_id())
    revisits = _find_revisits(records.filter(F.length("payload") >= min_revisit_bytes))

    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    files.make_dirs(pages.sparkSession, f"{folder}/bundles")
    bundles_uri = files.to_qualified_uri(pages.sparkSession, f"{folder}/bundles")
    write_partition = partial(
        _write_bundles, bundles_uri, date, frame_bytes, bundle_bytes
    )
    index = map_rows(
        records.join(revisits, "record_id", "left"), write_partition, _INDEX_SCHEMA
    )
    index.write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive index: each record's id, page id, bundle, frame, offset and length."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_records(
    spark: SparkSession, folder: str, lookup_keys: DataFrame | None = None
) -> DataFrame:
    """Read all records, or only those matching ``lookup_keys`` on ``record_id`` or ``page_id``.

    Only the frames containing those records are read. Revisit records have a null payload. A
    payload that doesn't match its digest fails the job.
    """
    index = read_index(spark, folder)
    if lookup_keys is not None:
        index = index.join(lookup_keys, lookup_keys.columns, "left_semi")
    frame_bucket = F.floor(F.col("frame") / _FRAMES_PER_READ)
    locations = (
        index.select("bundle", "frame", "offset", "length")
        .repartition(get_shuffle_partitions(spark), "bundle", frame_bucket)
        .sortWithinPartitions("bundle", "frame", "offset")
    )
    read_partition = partial(
        _read_indexed_records, files.to_qualified_uri(spark, f"{folder}/bundles")
    )
    return map_rows(locations, read_partition, _RECORD_SCHEMA, bulky="payload")


def describe_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read every record and return its payload size and digest, resolving revisits to responses."""
    records = materialize(
        read_records(spark, folder)
        .withColumn("payload_bytes", F.length("payload").cast("bigint"))
        .drop("payload", "url")
    )
    responses = records.filter(F.col("record_type") == "response").select(
        F.col("record_id").alias("holder"),
        F.col("page_id").alias("holder_page"),
        "payload_bytes",
        "payload_digest",
    )
    response_id = F.coalesce("refers_to_record", "record_id").alias("holder")
    references = records.select("record_id", "page_id", "record_type", response_id)
    return salted_join(
        references, responses.distinct(), ["holder"], ["record_id"], "left"
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("holder_page")).alias(
            "refers_to"
        ),
    )


def _record_id() -> Column:
    """Build a name-based version 8 UUID from a SHA-256 hash."""
    name_hash = F.sha2(F.to_json(F.struct("page_id", "url", "digest")), 256)
    pattern = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return F.regexp_replace(name_hash, pattern, "urn:uuid:$1-$2-8$3-8$4-$5")


def _find_revisits(records: DataFrame) -> DataFrame:
    """Return each ``record_id`` with a duplicate payload, and the ``original`` it duplicates."""
    metadata = materialize(records.drop("payload"))
    original = F.min(
        F.struct(F.isnull("page_id").alias("unnamed"), "page_id", "url", "record_id")
    )
    grouped = with_group_stats(
        metadata, ["digest"], [original.alias("original")], ["record_id"]
    )
    duplicates = grouped.filter(F.col("record_id") != F.col("original.record_id"))
    return materialize(duplicates.select("record_id", "original").distinct())


def _write_bundles(
    folder: str, date: str, frame_bytes: int, bundle_bytes: int, pages: Iterator[dict]
) -> Iterator[dict]:
    file_system, path = resolve_filesystem(folder)
    for first_page in pages:
        bundle = f"{uuid.uuid4().hex}.warc.zst"
        with file_system.open_output_stream(
            f"{path}/{bundle}", compression=None
        ) as sink:
            writer = SeekableWriter(sink, frame_bytes)
            for page in chain([first_page], pages):
                record = _encode_record(page, date)
                frame, offset = writer.append(record)
                location = {
                    "bundle": bundle,
                    "frame": frame,
                    "offset": offset,
                    "length": len(record),
                }
                yield {
                    "record_id": page["record_id"],
                    "page_id": page["page_id"],
                    **location,
                }
                if sink.tell() >= bundle_bytes:
                    break
            writer.finish()


def _read_indexed_records(folder: str, places: Iterable[dict]) -> Iterator[dict]:
    file_system, path = resolve_filesystem(folder)
    for bundle, entries in groupby(places, itemgetter("bundle")):
        with file_system.open_input_file(f"{path}/{bundle}") as file:
            reader = SeekableReader(file)
            for entry in entries:
                yield _decode_record(
                    reader.read(entry["frame"], entry["offset"], entry["length"])
                )


def _encode_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": _DIGEST_LABEL + page["digest"],
        _PAGE_ID_FIELD: page["page_id"],
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers)
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{original['record_id']}>",
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _encode_headers("WARC/1.1", fields) + block + _BLANK_LINE


def _decode_record(record: bytes) -> dict:
    header, _, body = record.partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    digest = fields["WARC-Payload-Digest"].removeprefix(_DIGEST_LABEL)
    payload = None
    if fields["WARC-Type"] == "response":
        payload = body[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]
        if hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(
                f"the payload of {fields['WARC-Record-ID']} doesn't match its digest"
            )
    page_id = fields.get(_PAGE_ID_FIELD)
    refers_to = fields.get("WARC-Refers-To")
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "page_id": page_id and int(page_id),
        "record_type": fields["WARC-Type"],
        "url": fields["WARC-Target-URI"],
        "refers_to_record": refers_to and refers_to.strip("<>"),
        "payload_digest": digest,
        "payload": payload,
    }


def _encode_headers(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _target_uri(url: str | None) -> str:
    """Percent-encode any characters in the URL that are unsafe in a header."""
    return quote(url or "about:blank", safe=_URI_SAFE_CHARS)
