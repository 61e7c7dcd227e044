"""Small helpers for reading and writing DataFrames."""

import math
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import unquote

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, count, lit, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airtally.functions.shapes import union_all
from airtally.sources import files

_ROW_GROUP_BYTES = 32 * 2**20
_ROWS_PER_WRITER = 500_000
_FOLDERS_PER_TASK = 4
_FILES_PER_TASK = 2


def empty(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0")


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the Parquet folder at `path`, or return an empty DataFrame if it does not exist yet."""
    return (
        spark.read.schema(schema).parquet(path)
        if files.exists(spark, path)
        else empty(spark, schema)
    )


def repartition_if_small(rows: DataFrame, path: str, by: str) -> DataFrame:
    """Repartition the data read from `path` across all cores if it has less than one Parquet row group per core.

    Useful when the per-row work, such as encoding or decoding JSON, costs far more than a shuffle.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    is_small = files.get_total_bytes(rows.sparkSession, path) < cores * _ROW_GROUP_BYTES
    return rows.repartition(cores, by) if is_small else rows


def limit_files_per_task(df: DataFrame) -> DataFrame:
    """Re-read `df`, which must be a full scan of a Parquet folder, with only a few files per task.

    Spark packs files into tasks by size. Repetitive rows compress so well that a task could run out of memory.
    """
    spark = df.sparkSession
    paths = sorted(map(unquote, df.inputFiles()))
    chunk_size = _FILES_PER_TASK * spark.sparkContext.defaultParallelism
    if len(paths) <= chunk_size:
        return df
    chunks = (
        paths[start : start + chunk_size] for start in range(0, len(paths), chunk_size)
    )
    return union_all(
        *(spark.read.schema(df.schema).parquet(*chunk) for chunk in chunks)
    )


def write_and_count(rows: DataFrame, write_fn: Callable[[DataFrame], None]) -> int:
    """Run `write_fn` and return the number of rows written, without a second pass over the data."""
    observation = Observation()
    write_fn(rows.observe(observation, count("*").alias("rows")))
    return observation.get["rows"]


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block. Lineage is kept, so partitions on a lost executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def in_few_files(rows: DataFrame, folder: Column) -> Iterator[tuple[DataFrame, int]]:
    """Yield the batch, partitioned to use only as many writers per `folder` value as needed, and its row count.

    The batch is computed at full parallelism. If late rows span many folders, those are split across several tasks.
    """
    with held(rows):
        row_count, folder_count = rows.agg(
            count("*"), approx_count_distinct(folder)
        ).first()
        num_writers = max(math.ceil(row_count / _ROWS_PER_WRITER), 1)
        num_tasks = min(
            folder_count // _FOLDERS_PER_TASK,
            rows.sparkSession.sparkContext.defaultParallelism,
        )
        salt = pmod(F.hash(*rows.columns), lit(num_writers))
        yield (
            rows.repartition(num_tasks, folder, salt)
            if num_tasks > num_writers
            else rows.coalesce(num_writers)
        ), row_count


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent actions concurrently, so each can use the cores left idle by another's final tasks."""
    with ThreadPoolExecutor(len(actions)) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]:
            future.result()
