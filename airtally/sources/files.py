"""Hadoop FileSystem helpers that work on any file system Spark can access."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_PATH_CLASS = "org.apache.hadoop.fs.Path"


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, _PATH_CLASS)(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_local_filesystem(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is on the local file system, including network mounts."""
    fs, _ = get_fs_and_path(spark, path)
    return fs.getUri().getScheme() == "file"


def children(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_nested_entries(
    spark: SparkSession, directory: str, parent_glob: str, child_glob: str
) -> list[tuple[str, str]]:
    """Return sorted (parent, child) name pairs matching `parent_glob/child_glob` under a directory."""
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", directory)
    fs, hadoop_path = get_fs_and_path(
        spark, f"{escaped_dir}/{parent_glob}/{child_glob}"
    )
    return sorted(
        tuple(status.getPath().toString().split("/")[-2:])
        for status in fs.globStatus(hadoop_path) or []
    )


def get_file_count_and_size(spark: SparkSession, directory: str) -> tuple[int, int]:
    """Return the number of files under a directory and their total size in bytes."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def get_total_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of all paths matching a glob pattern, including directory contents."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return sum(
        fs.getContentSummary(status.getPath()).getLength()
        for status in fs.globStatus(hadoop_path) or []
    )


def make_dirs(spark: SparkSession, directory: str) -> None:
    fs, hadoop_path = get_fs_and_path(spark, directory)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> bool:
    """Create an empty marker file and return whether it was newly created."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.createNewFile(hadoop_path)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.rename(hadoop_path, get_fs_and_path(spark, new_path)[1]):
        raise OSError(f"could not move {path} to {new_path}")
