"""Helpers for building small test inputs and comparing results."""

import io
import json
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airtally import schemas
from airtally.operators.skew import BROADCAST_BYTES_CONF_KEY, GROUP_ROWS_CONF_KEY
from airtally.plans.common_sql import READINGS_CTE
from airtally.sources.dataset import TABLE_SCHEMAS

# Thresholds low enough that small inputs trigger the hot-key and non-broadcast join plans.
LOW_THRESHOLD_CONF = {GROUP_ROWS_CONF_KEY: "4", BROADCAST_BYTES_CONF_KEY: "400"}

START = datetime(2024, 1, 1, tzinfo=UTC)
NAN = float("nan")
INFINITY = float("inf")
DEFAULT_READING = {
    "sensor_id": "s1",
    "location": "north",
    "latitude": 45.0,
    "longitude": 25.0,
    "temperature": 20.0,
    "humidity": 60.0,
    "co2_ppm": 420.0,
    "pm2_5": 17.7,
    "pm10": 30.0,
    "aqi": 75.0,
}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def reading(reading_id: int, seconds: float, **changes) -> dict:
    """Build a default archive row with event and arrival times `seconds` after `START`."""
    return (
        DEFAULT_READING
        | {
            "reading_id": reading_id,
            "event_time": at(seconds),
            "arrived_at": at(seconds),
        }
        | changes
    )


def make_raw_message(offset: int, payload: bytes | None, arrived: float = 0) -> dict:
    return {
        "msg_offset": offset,
        "msg_partition": 0,
        "arrived_at": at(arrived),
        "msg_key": None,
        "payload": payload,
    }


def make_message(
    offset: int, seconds: float, arrived: float | None = None, **changes
) -> dict:
    """Build a message containing a default reading with an event time `seconds` after `START`."""
    payload = json.dumps(
        DEFAULT_READING | {"timestamp": at(seconds).isoformat()} | changes
    ).encode()
    return make_raw_message(offset, payload, seconds if arrived is None else arrived)


def make_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark, rows: list[dict], schema: str) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def make_archive_df(spark, rows: list[dict]) -> DataFrame:
    return make_df(spark, rows, schemas.READINGS_SCHEMA)


def make_messages_df(spark, rows: list[dict]) -> DataFrame:
    return make_df(spark, rows, schemas.MESSAGES_SCHEMA)


def write_data_folder(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows as tuples, or as scalars for a single column. Timestamps are in UTC."""
    table = df.select(*(columns or df.columns)).toArrow()
    sorted_table = table.sort_by([(name, "ascending") for name in table.column_names])
    rows = [tuple(row.values()) for row in sorted_table.to_pylist()]
    return [row[0] for row in rows] if table.num_columns == 1 else rows


def query(data_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(statement).to_arrow_table()


def to_pandas(data: DataFrame | pa.Table) -> pd.DataFrame:
    """Convert to pandas with timezone-naive UTC timestamps, matching the SQL results."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return pa.table(
        {name: _plain(table[name]) for name in table.column_names}
    ).to_pandas()


def query_current_readings(data_dir: str) -> pd.DataFrame:
    """Return the current readings from the reference SQL, replacing non-finite metrics with NaN."""
    readings = to_pandas(query(data_dir, f"WITH {READINGS_CTE} SELECT * FROM readings"))
    return readings.replace([INFINITY, -INFINITY], NAN)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, absolute: float = 1e-9
) -> None:
    """Assert equal schemas and rows, ignoring row order. Floats are compared with a tolerance; null and NaN are distinct."""
    actual, expected = (_normalise_for_comparison(data) for data in (actual, expected))
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    pd.testing.assert_frame_equal(
        actual.to_pandas(), expected.to_pandas(), rtol=1e-9, atol=absolute
    )
    non_float_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    assert actual.select(non_float_columns).equals(expected.select(non_float_columns))


def _plain(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return (
        column.cast(pa.timestamp("us"))
        if pa.types.is_timestamp(column.type)
        else column
    )


def _normalise_for_comparison(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    columns = {name: _plain(table[name]) for name in table.column_names}
    columns |= {f"{name} is null": pc.is_null(table[name]) for name in float_columns}
    sort_columns = [
        name for name in columns if name not in float_columns
    ] + float_columns
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_columns])
