"""Handling of data skew (hot keys) and of lookup tables too large to broadcast.

The thresholds are session settings. They only affect the choice of plan, never the result.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType, DataType, StringType, StructType

from airtally.functions.shapes import union_all
from airtally.functions.values import null_to_zero

GROUP_ROWS_CONF_KEY = "spark.airtally.maxGroupRows"
TASK_ROWS_CONF_KEY = "spark.airtally.rowsPerTask"
BROADCAST_BYTES_CONF_KEY = "spark.airtally.maxBroadcastBytes"
MAX_LISTED_KEYS = 10_000
NUM_SALT_BUCKETS = 32

# A single task processes this many rows faster than Spark could distribute them across several.
_SMALL_GROUP_ROWS = 50_000


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key to sort or collect as a single group."""
    return int(spark.conf.get(GROUP_ROWS_CONF_KEY, "500000"))


def shuffle_parallelism(spark: SparkSession) -> int:
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def rows_per_task(spark: SparkSession) -> int:
    """Return the approximate maximum number of rows that one task should sort or aggregate."""
    return int(spark.conf.get(TASK_ROWS_CONF_KEY, "250000"))


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that respects `rows_per_task`, rounded up to a multiple of the core count for large inputs.

    Spark sizes tasks by compressed shuffle bytes, a small fraction of the memory their rows need when sorted.
    """
    cores = spark.sparkContext.defaultParallelism
    min_tasks = math.ceil(row_count / rows_per_task(spark))
    preferred_tasks = min(
        math.ceil(min_tasks / cores) * cores, math.ceil(row_count / _SMALL_GROUP_ROWS)
    )
    return max(min_tasks, preferred_tasks, 1)


def max_broadcast_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES_CONF_KEY, str(32 * 2**20)))


@dataclass(frozen=True)
class BusyKeys:
    """Hot keys: the values of `keys` with more rows than the per-task average, or more than `max_group_rows`.

    `row_count` is their total row count and `test` is the predicate that matches those rows. If there are too many
    to list, `test` is None and every key is treated as hot. `quiet_count` is the row count of the non-skewed keys.
    """

    keys: tuple[Column | str, ...]
    test: Column | None
    row_count: int
    quiet_count: int = 0

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[Column | str]) -> "BusyKeys":
        """Detect hot keys by counting rows per key. `df` can be a cheap superset of the input, such as the raw scan.

        Keys are stored as hashes to keep the list small; a collision only marks a non-skewed key as hot.
        """
        spark = df.sparkSession
        key_hash = xxhash64(*keys)
        is_large = col("count") > min(max_group_rows(spark), _SMALL_GROUP_ROWS)
        # Every key also rolls up into a null key, which gives the total row count in the same pass.
        rollup_keys = when(is_large, array(lit(None), "key")).otherwise(
            array(lit(None))
        )
        counts_df = (
            df.groupBy(key_hash.alias("key"))
            .count()
            .select(explode(rollup_keys).alias("key"), "count")
        )
        counts_df = counts_df.groupBy("key").agg(F.sum("count").alias("count"))
        top_counts = dict(
            counts_df.orderBy(desc("count")).limit(MAX_LISTED_KEYS + 2).collect()
        )
        total = top_counts.pop(None, 0)
        threshold = min(max_group_rows(spark), total / shuffle_parallelism(spark))
        hot_counts = {
            key: count for key, count in top_counts.items() if count > threshold
        }
        if len(hot_counts) > MAX_LISTED_KEYS:
            return cls(tuple(keys), None, total)
        return cls(
            tuple(keys),
            key_hash.isin(list(hot_counts)),
            sum(hot_counts.values()),
            total - sum(hot_counts.values()),
        )

    def split(self, df: DataFrame) -> tuple[DataFrame | None, DataFrame | None]:
        """Split `df` into non-skewed rows and hot-key rows, returning None for a side that is known to be empty.

        Spark pushes these filters down to the scan, so neither side incurs the other's shuffles.
        """
        if self.row_count == 0:
            return df, None
        if self.test is None:
            return None, df
        return df.filter(~self.test), df.filter(self.test)

    def gather(self, quiet: DataFrame, growth: int = 1) -> DataFrame:
        """Repartition non-skewed rows by key, with enough partitions for each row to expand to `growth` rows."""
        spark = quiet.sparkSession
        row_count = self.quiet_count * growth
        if row_count <= rows_per_task(spark):
            return quiet.repartition(*self.keys)
        return quiet.repartition(estimate_task_count(spark, row_count), *self.keys)

    def route(
        self,
        df: DataFrame,
        quiet: Callable[[DataFrame], DataFrame],
        busy: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply `quiet` to non-skewed keys and `busy` to hot keys, then union the results.

        Both implement the same computation: `quiet` may process a whole key in one task, but `busy` must not.
        """
        branches = zip((quiet, busy), self.split(df), strict=True)
        return union_all(
            *(
                transform(branch_df)
                for transform, branch_df in branches
                if branch_df is not None
            )
        )


def measure_size_bytes(df: DataFrame) -> int:
    """Compute the in-memory size of `df` from its rows rather than its files. Arrays and maps are not supported."""
    return (
        df.agg(F.sum(_value_size_bytes(struct(*df.columns), df.schema))).first()[0] or 0
    )


def _value_size_bytes(value: Column, kind: DataType) -> Column:
    slot_bytes = lit(8)
    if isinstance(kind, StructType):
        return sum(
            (_value_size_bytes(value[field.name], field.dataType) for field in kind),
            slot_bytes,
        )
    return (
        slot_bytes + null_to_zero(octet_length(value))
        if isinstance(kind, StringType | BinaryType)
        else slot_bytes
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Inner- or left-join a large, possibly skewed or streaming input to a lookup table that is no larger.

    The lookup is measured first, so it should be cheap to scan. It is broadcast if it fits. Otherwise hot keys are
    salted across all tasks, and only their lookup rows are replicated. Hot keys are detected in `sized_by` if it is
    given: a cheaper proxy for `df`, or a stream's historical data. Without it, every key of a stream is salted.
    """
    if measure_size_bytes(lookup_df) <= max_broadcast_bytes(lookup_df.sparkSession):
        return df.join(broadcast(lookup_df), list(keys), how)
    # Cast the join keys because hot keys are matched by hash, which depends on the data type.
    typed_keys = [col(key).cast(df.schema[key].dataType.simpleString()) for key in keys]
    sizing_df = df if sized_by is None else sized_by
    max_salts = max(NUM_SALT_BUCKETS, shuffle_parallelism(df.sparkSession))
    is_hot_key = (
        None if sizing_df.isStreaming else BusyKeys.of(sizing_df, typed_keys).test
    )
    num_salts = (
        lit(NUM_SALT_BUCKETS)
        if is_hot_key is None
        else when(is_hot_key, max_salts).otherwise(1)
    )
    salted_df = df.withColumn("_salt", pmod(F.hash(*df.columns), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )
