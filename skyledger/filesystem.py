"""File and directory helpers for any Hadoop-compatible file system accessible to Spark."""

import uuid
from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, for code that does not know the default file system."""
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists and is a file."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI as returned by `DataFrame.inputFiles`."""
    fs, hadoop_path = resolve(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def ensure_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create the folder {path}")


def list_directory(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the names of entries directly under `path`, or nothing if it does not exist."""
    fs, hadoop_path = resolve(spark, path)
    if fs.exists(hadoop_path):
        for status in fs.listStatus(hadoop_path):
            yield status.getPath().getName()


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether `path` contains anything other than the hidden entries Spark ignores."""
    return any(not name.startswith((".", "_")) for name in list_directory(spark, path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small control file, such as a parameter file or query, as UTF-8 text."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file, failing if it already exists.

    Writes to a temporary file and renames it, so readers never see a partial write.
    """
    fs, hadoop_path = resolve(spark, path)
    _, temp_path = resolve(
        spark, f"{hadoop_path.getParent().toString()}/.{uuid.uuid4().hex}"
    )
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"cannot create the file {path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 control file using `write_bytes`."""
    write_bytes(spark, path, text.encode())
