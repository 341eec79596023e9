"""Hadoop file system operations that Spark's readers and writers don't provide.

Deletion is deliberately unsupported: the library leaves that to a retention policy.
"""

from contextlib import closing

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.exists(hadoop_path)


def to_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI, for libraries unaware of Spark's default file system."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """List the names of a directory's direct children; empty if the directory doesn't exist."""
    file_system, hadoop_path = _resolve_filesystem(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def list_empty_files(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths of zero-byte files matching a glob pattern. Spark's readers skip these."""
    file_system, hadoop_path = _resolve_filesystem(spark, pattern)
    statuses = file_system.globStatus(hadoop_path) or ()
    return [
        status.getPath().toString()
        for status in statuses
        if status.getLen() == 0 and status.isFile()
    ]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file. Fails if it exists."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return getattr(spark._jvm, "org.apache.commons.io.IOUtils").toString(
            stream, "UTF-8"
        )


def make_dirs(spark: SparkSession, directory: str) -> None:
    """Create a directory and its parents if they don't exist."""
    file_system, hadoop_path = _resolve_filesystem(spark, directory)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"could not create {directory}")


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, which is atomic even on object stores. Fails if it exists."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    file_system.create(hadoop_path, False).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, which must not exist yet."""
    file_system, source_path = _resolve_filesystem(spark, source)
    _, target_path = _resolve_filesystem(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"could not move {source} to {target}")


def _resolve_filesystem(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
