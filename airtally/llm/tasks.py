"""Run NumPy and Arrow code in Spark tasks on batches of bounded size."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airtally.llm.columns import temp_column_name
from airtally.sources import files
from airtally.sources.scratch import create_unique_folder, get_shared_root

SLICE_BYTES = 2 * 2**20

# One sequence of values for each column of a schema: a list, a NumPy array or an Arrow array.
Columns = Sequence[Sequence]

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).parents[1]
_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Distribute this package to workers, and cap the Arrow batch size unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(4 * SLICE_BYTES))
    _distribute_package(spark)


def _distribute_package(spark: SparkSession) -> None:
    """Ship this package so workers can import it without installing it. A `--py-files` zip is already shipped."""
    sc = spark.sparkContext
    if sc in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(_PACKAGE_DIR.parent)), source.read_bytes()
            )
    path = f"{create_unique_folder(spark, 'library', get_shared_root(spark))}/{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
    fs, hadoop_path = files.get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    sc.addPyFile(path)
    _contexts_with_package.add(sc)


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each slice's first column has at most `max_size` bytes or elements, plus one row."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(batch.column(0).type)
            else pc.binary_length
        )
        sizes = length_fn(batch.column(0)).fill_null(0).to_numpy().astype(np.int64)
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // max_size, prepend=-1)
        )
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)
        pa.default_memory_pool().release_unused()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields column values instead of record batches."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_to_record_batch(columns, arrow_schema) for columns in func(batches))

    return df.mapInArrow(process_batches, schema)


def with_computed_columns(
    df: DataFrame, inputs: Sequence[Column], func: Callable[..., Columns], schema: str
) -> DataFrame:
    """Add the columns of `schema` to `df` using an Arrow UDF.

    Only `inputs` are sent to Python, and the first must be a binary or array column. `func` is called once per slice
    with an Arrow array per input, and returns one value per row for each new column.
    """
    prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(map(pa.RecordBatch.from_struct_array, batches)):
            yield _to_record_batch(func(*batch.columns), arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in every filter on its result.
    udf = arrow_udf(compute_columns, spark_schema).asNondeterministic()
    result_col = temp_column_name("result")
    input_struct = struct(
        *(column.alias(f"input{i}") for i, column in enumerate(inputs))
    )
    result_df = df.withColumn(result_col, udf(input_struct))
    return result_df.withColumns(
        {name: col(result_col)[name] for name in spark_schema.names}
    ).drop(result_col)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
