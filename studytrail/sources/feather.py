"""Reader for Feather files, the legacy storage format for snapshots and archives.

Executors open the files through PyArrow file systems and each read a subset of the record batches,
so a large file is split across many tasks. Feather V1 files, which Arrow wrote until 2020, have no
record batches. On a local or mounted disk, tasks memory-map a V1 file and access only their own
rows. On any other storage, a single task loads the entire file, which must fit in its memory.
"""

import math
import sys
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.feather
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from studytrail.sources.arrow_files import resolve_filesystem

SPLIT_BYTES = 32 * 1024 * 1024

_SPLIT_SCHEMA = "uri string, split bigint, splits bigint"
_VERSION_1_MAGIC = b"FEA1"
_VERSION_1_BATCH_ROWS = 10_000

# Pickle this module by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def import_feather(
    spark: SparkSession, path: str, schema: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read a Feather file, or all files in a directory, with the given DDL schema.

    Timestamps are truncated to microseconds. A file with mismatched column names or incompatible
    types fails the job instead of being coerced.
    """
    expected = to_arrow_schema(StructType.fromDDL(schema))
    uris = spark.read.format("binaryFile").load(path).inputFiles()
    listing = spark.createDataFrame(pa.table({"uri": pa.array(uris, pa.string())}))
    splits = listing.mapInArrow(partial(_plan_splits, split_bytes), _SPLIT_SCHEMA)
    num_partitions = spark.sparkContext.defaultParallelism
    return splits.repartition(num_partitions).mapInArrow(
        partial(_read_splits, expected), schema
    )


def _plan_splits(
    split_bytes: int, listings: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for listing in listings:
        for uri in listing["uri"].to_pylist():
            with _open_input_file(uri) as file:
                splits = max(1, math.ceil(file.size() / split_bytes))
            yield pa.RecordBatch.from_pylist(
                [
                    {"uri": uri, "split": split, "splits": splits}
                    for split in range(splits)
                ]
            )


def _read_splits(
    expected: pa.Schema, work: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split_batch in work:
        for split in split_batch.to_pylist():
            try:
                yield from _read_split(expected, **split)
            except (ValueError, pa.ArrowException) as error:
                raise ValueError(f"cannot import {split['uri']}: {error}") from error


def _read_split(
    expected: pa.Schema, uri: str, split: int, splits: int
) -> Iterator[pa.RecordBatch]:
    with _open_input_file(uri) as file:
        if file.read(len(_VERSION_1_MAGIC)) == _VERSION_1_MAGIC:
            num_readers = splits if isinstance(file, pa.MemoryMappedFile) else 1
            if split >= num_readers:
                return
            table = pyarrow.feather.read_table(file)
            file_schema, batches = (
                table.schema,
                table.to_batches(_VERSION_1_BATCH_ROWS)[split::num_readers],
            )
        else:
            reader = pa.ipc.open_file(file)
            batch_indices = range(split, reader.num_record_batches, splits)
            file_schema, batches = reader.schema, map(reader.get_batch, batch_indices)
        _validate_schema(file_schema, expected)
        for batch in batches:
            columns = [_cast_array(batch[field.name], field.type) for field in expected]
            yield pa.RecordBatch.from_arrays(columns, schema=expected)


def _validate_schema(actual: pa.Schema, expected: pa.Schema) -> None:
    if sorted(actual.names) != sorted(expected.names):
        raise ValueError(
            f"expected the columns {expected.names} but found {actual.names}"
        )
    for field in expected:
        actual_type = actual.field(field.name).type
        if not pa.types.is_null(actual_type) and _normalize_type(
            actual_type
        ) != _normalize_type(field.type):
            raise ValueError(
                f"expected {field.type} in {field.name} but found {actual_type}"
            )


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    """Map types that differ only in width, unit or encoding to one canonical type."""
    if pa.types.is_dictionary(data_type):
        return _normalize_type(data_type.value_type)
    if pa.types.is_timestamp(data_type):
        return pa.timestamp("us", data_type.tz and "UTC")
    if pa.types.is_integer(data_type):
        return pa.int64()
    return pa.string() if pa.types.is_large_string(data_type) else data_type


def _cast_array(values: pa.Array, target_type: pa.DataType) -> pa.Array:
    drops_nanoseconds = pa.types.is_timestamp(values.type) and values.type.unit == "ns"
    return values.cast(target_type, safe=not drops_nanoseconds)


def _open_input_file(uri: str) -> pa.NativeFile:
    file_system, path = resolve_filesystem(uri)
    if isinstance(file_system, pyarrow.fs.LocalFileSystem):
        return pa.memory_map(path)
    return file_system.open_input_file(path)
