"""File access through PyArrow for executors, which can't use Spark's Hadoop file systems."""

import sys

import pyarrow.fs
from pyspark import cloudpickle

# Pickle this module by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path, mapping ``s3a`` to ``s3``."""
    scheme, _, rest = uri.partition(":")
    return pyarrow.fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)
