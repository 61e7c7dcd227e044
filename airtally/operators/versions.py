"""Last-write-wins deduplication of versioned rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, max_by, struct

VERSION_COUNT_COLUMN = "version_count"


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in `rank_col`.

    Spark applies a limit on `row_number` before the shuffle as well as after it, so each input task sends at most
    `n` rows per key, however hot the key is.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def latest(
    df: DataFrame, keys: Sequence[Column | str], version: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version per key. Sorting is fastest if `keys` starts with a time or number."""
    return top_n_per_group(df, keys, [desc(name) for name in version], 1, "_age").drop(
        "_age"
    )


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, assuming its rows are identical. Unlike `distinct`, this allows column pruning."""
    return latest(df, keys, version=keys[:1])


def latest_with_count(
    df: DataFrame,
    keys: Sequence[str],
    version: Sequence[str],
    distinct_cols: Sequence[str],
) -> DataFrame:
    """Return the latest row per key, with the key's number of distinct `distinct_cols` values as `version_count`."""
    value_cols = [
        name for name in df.columns if name not in (*keys, VERSION_COUNT_COLUMN)
    ]
    return (
        latest(df, [*keys, *distinct_cols], version)
        .groupBy(*keys)
        .agg(
            max_by(struct(*value_cols), struct(*version)).alias("_winner"),
            count("*").alias(VERSION_COUNT_COLUMN),
        )
        .select(*keys, "_winner.*", VERSION_COUNT_COLUMN)
    )
