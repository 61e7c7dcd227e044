"""Exact medians for groups of any size. Spark's `median` buffers a group in memory, so only non-skewed keys use it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, count, least, median

from airtally.functions.shapes import alias_columns
from airtally.operators.ordered import Ordered
from airtally.operators.skew import BusyKeys, join_lookup
from airtally.sources.scratch import materialize


def compute_large_group_medians(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the `median` of the non-null values per key without collecting a whole group in one task.

    Rows are first counted per value. The median averages the values whose ascending and descending cumulative counts
    both reach half of the total.
    """
    counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("weight"))
    )
    weight = col("weight")
    cumulative_asc = col("up_to")
    cumulative_desc = col("down_to")
    ranked = (
        Ordered.by(materialize(counts, "value-counts"), keys, [value_col])
        .running(sums={"up_to": weight})
        .running(sums={"down_to": weight}, backward=True)
    )
    middle_values = ranked.rows.filter(
        2 * least(cumulative_asc, cumulative_desc)
        >= cumulative_asc + cumulative_desc - weight
    )
    return middle_values.groupBy(*keys).agg(avg(value_col).alias("median"))


def with_group_medians(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], skewed_keys: BusyKeys
) -> DataFrame:
    """Add the group's `<column>_median` and non-null `<column>_count` to every row. Keys must not be null."""
    counts = {f"{name}_count": count(name) for name in columns}

    def add_window_medians(non_skewed_df: DataFrame) -> DataFrame:
        aggregates = counts | {f"{name}_median": median(name) for name in columns}
        return non_skewed_df.withColumns(
            {
                name: value.over(Window.partitionBy(*keys))
                for name, value in aggregates.items()
            }
        )

    def add_distributed_medians(skewed_df: DataFrame) -> DataFrame:
        skewed_df = materialize(skewed_df, "large-groups")
        group_stats = skewed_df.groupBy(*keys).agg(*alias_columns(counts))
        for name in columns:
            medians = compute_large_group_medians(
                skewed_df, keys, name
            ).withColumnRenamed("median", f"{name}_median")
            group_stats = group_stats.join(medians, list(keys), "left")
        return join_lookup(skewed_df, materialize(group_stats, "medians"), keys)

    return skewed_keys.route(df, quiet=add_window_medians, busy=add_distributed_medians)
