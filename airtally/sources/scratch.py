"""Working folders inside the shared folder that the cluster names in `spark.checkpoint.dir`.

What is written here outlives any executor. Folders from `new_folder` are also the only ones in which the library ever
deletes anything, and only in the process that made them.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from airtally.sources import files

_created_folders: set[PurePosixPath] = set()
_folders_to_clean: ContextVar[list[str]] = ContextVar("working folders to tidy")


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder. If none is configured, only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    configured_root = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_root:
        return configured_root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="airtally-"))
    return sc.getCheckpointDir()


def create_unique_folder(
    spark: SparkSession, label: str, parent: str | None = None
) -> str:
    """Create an empty, uniquely named folder: a scratch folder by default, or a persistent one under `parent`."""
    folder = f"{(parent or get_shared_root(spark)).rstrip('/')}/airtally-{label}-{uuid.uuid4().hex}"
    files.make_dirs(spark, folder)
    _created_folders.add(PurePosixPath(folder))
    if parent is None:
        _folders_to_clean.get([]).append(folder)
    return folder


def find_folders(spark: SparkSession, label: str, parent: str) -> list[str]:
    """List the folders under `parent` that any run created with this label."""
    return [
        f"{parent}/{name}"
        for name in files.children(spark, parent)
        if name.startswith(f"airtally-{label}-")
    ]


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to a scratch folder and read them back, so downstream consumers do not recompute them."""
    path = f"{create_unique_folder(rows.sparkSession, label)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def discard(spark: SparkSession, path: str) -> None:
    """Delete `path` if it is, or is inside, a folder created by this process. Any other path is ignored."""
    target = PurePosixPath(path)
    if ".." not in target.parts and any(
        folder in _created_folders for folder in (target, *target.parents)
    ):
        fs, hadoop_path = files.get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)
        _created_folders.discard(target)


@contextmanager
def tidying(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders created in the block. Results must be consumed inside the block."""
    scratch_folders: list[str] = []
    token = _folders_to_clean.set(scratch_folders)
    try:
        yield
    finally:
        _folders_to_clean.reset(token)
        for folder in scratch_folders:
            discard(spark, folder)
