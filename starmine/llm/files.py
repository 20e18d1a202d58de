"""Files that tasks write and read themselves, on the storage where Spark keeps its tables."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import SparkSession


def full_uri(spark: SparkSession, path: str) -> str:
    """``path`` with scheme and host, on the file system that Spark itself would look it up on."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.makeQualified(hadoop_path).toString()


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a full URI and the path on it; for use inside tasks."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")
