"""Helpers for directories and small files on any Hadoop-compatible file system."""

import re
import uuid
from contextlib import closing

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _get_hadoop_path_class(spark)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is on a mounted file system rather than HDFS or an object store."""
    fs, _ = get_fs_and_path(spark, path)
    return fs.getUri().getScheme() == "file"


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory and its parents if ``path`` does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def glob_modification_times(
    spark: SparkSession, path: str, pattern: str
) -> dict[str, float]:
    """Map each glob match, relative to ``path``, to its modification time in epoch seconds."""
    escaped_path = re.sub(r"[][*?{}\\]", r"\\\g<0>", path)
    fs, hadoop_path = get_fs_and_path(spark, f"{escaped_path}/{pattern}")
    depth = pattern.count("/") + 1
    return {
        "/".join(
            status.getPath().toString().split("/")[-depth:]
        ): status.getModificationTime()
        / 1000
        for status in fs.globStatus(hadoop_path) or ()
    }


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as text."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, raising ``FileExistsError`` if it already exists."""
    parent_dir, _, name = path.rpartition("/")
    fs, temp_path = get_fs_and_path(spark, f"{parent_dir}/.{name}.{uuid.uuid4().hex}")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    target_path = _get_hadoop_path_class(spark)(path)
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        fs.delete(temp_path, False)
        raise FileExistsError(f"{path} was written by someone else")


def _get_hadoop_path_class(spark: SparkSession) -> JavaClass:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")
