"""Salted join of group aggregates back to their rows, for skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from airtally.llm.columns import temp_column_name
from airtally.operators.skew import shuffle_parallelism

_ROWS_PER_SALT = 64
_SPLITS_PER_TASK = 4


def join_salted(
    df: DataFrame,
    groups: DataFrame,
    key: str,
    size_col: str,
    salt_by: str,
    how: str = "left",
) -> DataFrame:
    """Join `df` with `groups`, a materialized table with one row per `key` and that key's row count in `size_col`.

    Rows with hot keys are salted by a hash of `salt_by`, and only those keys' rows in `groups` are replicated. At most
    four keys per shuffle task are salted, which bounds the broadcast size; any other key accounts for less than a
    quarter of an average task's rows.
    """
    spark = df.sparkSession
    max_splits = _SPLITS_PER_TASK * shuffle_parallelism(spark)
    n_salts_col = temp_column_name("salts")
    salt_col = temp_column_name("salt")
    largest = (
        groups.filter(col(size_col) > _ROWS_PER_SALT)
        .orderBy(desc(size_col))
        .limit(max_splits)
    )
    largest = largest.select(
        key,
        least(ceil(col(size_col) / _ROWS_PER_SALT), lit(max_splits)).alias(n_salts_col),
    )
    hot_keys_arrow = largest.toArrow()
    if not len(hot_keys_arrow):
        return df.join(groups, key, how)
    hot_keys = broadcast(spark.createDataFrame(hot_keys_arrow, largest.schema))
    n_salts = coalesce(n_salts_col, lit(1))
    salted = df.join(hot_keys, key, "left").withColumn(
        salt_col, pmod(xxhash64(salt_by), n_salts)
    )
    replicated = groups.join(hot_keys, key, "left").withColumn(
        salt_col, explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted.drop(n_salts_col)
        .join(replicated.drop(n_salts_col), [key, salt_col], how)
        .drop(salt_col)
    )
