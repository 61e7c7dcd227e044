"""Skew-tolerant window functions.

A window partitioned by sensor sends all of a sensor's rows through one task. Here the rows of a hot key are split
into consecutive blocks instead, and each block is preceded by a few seed rows that carry the state of earlier blocks.
The same window then runs on all blocks in parallel, and the seeds are dropped. Non-skewed keys use a regular window.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    call_function,
    col,
    collect_set,
    dense_rank,
    desc,
    explode,
    expr,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)

from airtally.functions.shapes import alias_columns, union_all
from airtally.operators.skew import (
    BusyKeys,
    max_group_rows,
    rows_per_task,
    shuffle_parallelism,
    estimate_task_count,
)
from airtally.sources.frames import limit_files_per_task
from airtally.sources.scratch import materialize

_BLOCK_COLUMN = "_block"
_SEED_COLUMN = "_seed"
# Blocks are hash-partitioned, so tasks are balanced only if there are many more blocks than tasks.
_BLOCKS_PER_TASK = 32

Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Ordered:
    """Rows in ascending `order` per key: `whole` holds the non-skewed keys, `cut` the hot keys in numbered blocks.

    A block boundary can fall anywhere, so `order` must have no ties between rows whose sequence matters. The blocks
    are distributed across `block_tasks` tasks.
    """

    keys: tuple[str, ...]
    order: tuple[Column | str, ...]
    whole: DataFrame | None
    cut: DataFrame | None
    block_tasks: int

    @classmethod
    def by(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        hot_keys: BusyKeys | None = None,
        prepare: Step = lambda df: df,
        growth: int = 1,
    ) -> "Ordered":
        """Apply `prepare` to `df` and order the result, splitting hot keys into blocks of roughly equal size.

        `prepare` must process each key of `hot_keys` independently. Non-skewed keys are repartitioned first, so it
        needs no shuffle of its own. The task count is based on the row count times `growth`, the number of rows that
        `prepare` and later steps may produce per input row.
        """
        hot_keys = hot_keys or BusyKeys.of(df, keys)
        non_skewed_df, skewed_df = hot_keys.split(df)
        num_tasks = max(
            shuffle_parallelism(df.sparkSession),
            estimate_task_count(df.sparkSession, hot_keys.row_count * growth),
        )
        if non_skewed_df is not None:
            non_skewed_df = prepare(hot_keys.gather(non_skewed_df, growth))
        if skewed_df is not None:
            skewed_df = _assign_block_ids(
                prepare(skewed_df), [*keys, *order], hot_keys.row_count, num_tasks
            )
        return cls(tuple(keys), tuple(order), non_skewed_df, skewed_df, num_tasks)

    @classmethod
    def in_blocks(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        block_id: Column,
    ) -> "Ordered":
        """Split every key by `block_id`, which must be non-decreasing in `order` and keep block sizes bounded."""
        return cls(
            tuple(keys),
            tuple(order),
            None,
            df.withColumn(_BLOCK_COLUMN, block_id),
            shuffle_parallelism(df.sparkSession),
        )

    @property
    def rows(self) -> DataFrame:
        return union_all(self.whole, self.cut).drop(_BLOCK_COLUMN)

    def transform(self, step: Step, also_by: Sequence[str] = ()) -> "Ordered":
        """Apply a row-wise transformation that preserves the other columns. `also_by` adds partition keys."""
        return replace(self._each(step, step), keys=(*self.keys, *also_by))

    def with_order_columns(self) -> "Ordered":
        """Store the sort keys as columns so successive windows share a sort. Spark re-sorts for an expression."""
        sort_columns = {
            f"_order_{i}": col(key) if isinstance(key, str) else key
            for i, key in enumerate(self.order)
        }
        return replace(
            self.transform(lambda df: df.withColumns(sort_columns)),
            order=tuple(sort_columns),
        )

    def with_previous(self, **columns: Column | str) -> "Ordered":
        """Add each column's value from the previous row under the given name."""
        lags = {name: F.lag(value) for name, value in columns.items()}
        return self._look_back(lags, lambda blocks_df: self._tails(blocks_df, 1))

    def with_history(self, columns: Sequence[str], max_lag: int) -> "Ordered":
        """Add each column's previous non-null values as `<column>_1` to `<column>_<max_lag>`."""
        lags = {
            f"{name}_{offset}": expr(f"lag(`{name}`, {offset}) IGNORE NULLS")
            for name in columns
            for offset in range(1, max_lag + 1)
        }

        def get_seed_rows(blocks_df: DataFrame, name: str) -> DataFrame:
            return self._tails(
                blocks_df.filter(col(name).isNotNull()).drop(*set(columns) - {name}),
                max_lag,
            )

        return self._look_back(
            lags,
            lambda blocks_df: union_all(
                *(get_seed_rows(blocks_df, name) for name in columns)
            ),
        )

    def running(
        self,
        sums: Mapping[str, Column] | None = None,
        maxima: Mapping[str, Column] | None = None,
        nearest: Mapping[str, Column] | None = None,
        backward: bool = False,
        with_own_row: bool = True,
    ) -> "Ordered":
        """Add running sums, running maxima and forward-filled values, computed in reverse order if `backward`."""
        sums, maxima, nearest = (
            dict(sums or {}),
            dict(maxima or {}),
            dict(nearest or {}),
        )
        direction, last_by = (desc, min_by) if backward else (asc, max_by)
        order = [direction(column) for column in self.order]
        commutative_aggs = {name: F.sum(name) for name in sums} | {
            name: F.max(name) for name in maxima
        }
        running_aggs = commutative_aggs | {
            name: last(name, ignorenulls=True) for name in nearest
        }

        def accumulate(
            df: DataFrame, window: WindowSpec, inclusive: bool = with_own_row
        ) -> DataFrame:
            frame = window.rowsBetween(
                Window.unboundedPreceding, Window.currentRow if inclusive else -1
            )
            return df.withColumns(
                {name: agg.over(frame) for name, agg in running_aggs.items()}
            )

        def accumulate_across_blocks(blocks_df: DataFrame) -> DataFrame:
            sort_key = struct(*self.order)
            last_values = {
                name: last_by(name, when(col(name).isNotNull(), sort_key))
                for name in nearest
            }
            block_totals_df = blocks_df.groupBy(*self.keys, _BLOCK_COLUMN).agg(
                *alias_columns(commutative_aggs | last_values)
            )
            seeds_df = accumulate(
                block_totals_df,
                Window.partitionBy(*self.keys).orderBy(direction(_BLOCK_COLUMN)),
                inclusive=False,
            )
            seed_first_window = Window.partitionBy(*self.keys, _BLOCK_COLUMN).orderBy(
                desc(_SEED_COLUMN), *order
            )
            return _drop_seed_rows(
                accumulate(self._seeded(blocks_df, seeds_df), seed_first_window)
            )

        with_inputs = self.transform(lambda df: df.withColumns(sums | maxima | nearest))
        key_window = Window.partitionBy(*self.keys).orderBy(*order)
        return with_inputs._each(
            lambda df: accumulate(df, key_window), accumulate_across_blocks
        )

    def last_rows(self, run_id_col: str) -> DataFrame:
        """Return the last row of each run, with its row count as `length`. `run_id_col` numbers the runs in order.

        Grouping `rows` instead would shuffle the runs of all keys into tasks that Spark sizes by compressed bytes.
        """

        def get_run_ends(df: DataFrame, *block_cols: str) -> DataFrame:
            window = Window.partitionBy(*self.keys, *block_cols).orderBy(*self.order)
            return (
                df.withColumns(
                    {
                        "_place": row_number().over(window),
                        "_next": lead(run_id_col).over(window),
                    }
                )
                .filter(~col(run_id_col).eqNullSafe(col("_next")))
                .withColumn(
                    "length",
                    (col("_place") - F.lag("_place", default=0).over(window)).cast(
                        "long"
                    ),
                )
                .drop("_place", "_next")
            )

        def merge_runs_across_blocks(blocks_df: DataFrame) -> DataFrame:
            run_window = Window.partitionBy(*self.keys, run_id_col)
            return (
                get_run_ends(blocks_df, _BLOCK_COLUMN)
                .repartition(self.block_tasks, *self.keys, run_id_col)
                .withColumns(
                    {
                        "length": F.sum("length").over(run_window),
                        "_last": F.max(_BLOCK_COLUMN).over(run_window),
                    }
                )
                .filter(col(_BLOCK_COLUMN) == col("_last"))
                .drop("_last")
            )

        return self._each(get_run_ends, merge_runs_across_blocks).rows

    def _each(self, non_skewed_step: Step, skewed_step: Step) -> "Ordered":
        non_skewed_df = None if self.whole is None else non_skewed_step(self.whole)
        return replace(
            self,
            whole=non_skewed_df,
            cut=None if self.cut is None else skewed_step(self.cut),
        )

    def _look_back(self, lags: Mapping[str, Column], build_seeds: Step) -> "Ordered":
        def add_lags(df: DataFrame, *block_cols: str) -> DataFrame:
            window = Window.partitionBy(*self.keys, *block_cols).orderBy(*self.order)
            return df.withColumns(
                {name: lag.over(window) for name, lag in lags.items()}
            )

        return self._each(
            add_lags,
            lambda df: _drop_seed_rows(
                add_lags(self._seeded(df, build_seeds(df)), _BLOCK_COLUMN)
            ),
        )

    def _seeded(self, blocks_df: DataFrame, seeds_df: DataFrame) -> DataFrame:
        seeded_df = union_all(
            blocks_df.withColumn(_SEED_COLUMN, lit(False)),
            seeds_df.withColumn(_SEED_COLUMN, lit(True)),
        )
        return seeded_df.repartition(self.block_tasks, *self.keys, _BLOCK_COLUMN)

    def _tails(self, blocks_df: DataFrame, max_lag: int) -> DataFrame:
        """Copy each block's last `max_lag` rows into the next `max_lag` blocks, in case those blocks are very short."""
        reverse_window = Window.partitionBy(*self.keys, _BLOCK_COLUMN).orderBy(
            *(desc(column) for column in self.order)
        )
        tails_df = blocks_df.withColumn(
            "_place", row_number().over(reverse_window)
        ).filter(col("_place") <= max_lag)
        key_window = Window.partitionBy(*self.keys)
        return (
            tails_df.withColumn(
                "_place", dense_rank().over(key_window.orderBy(_BLOCK_COLUMN))
            )
            .withColumn(
                "_next",
                collect_set(_BLOCK_COLUMN).over(
                    key_window.orderBy("_place").rangeBetween(1, max_lag)
                ),
            )
            .withColumn(_BLOCK_COLUMN, explode("_next"))
            .drop("_place", "_next")
        )


def _assign_block_ids(
    df: DataFrame, order: Sequence[Column | str], row_count: int, num_tasks: int
) -> DataFrame:
    """Assign ids to consecutive blocks. Range boundaries are sampled, so the ids are materialised to stay stable."""
    spark = df.sparkSession
    block_size = min(
        math.ceil(row_count / (num_tasks * _BLOCKS_PER_TASK)), max_group_rows(spark)
    )
    sorted_df = df.repartitionByRange(num_tasks, *order).sortWithinPartitions(*order)
    block_id = call_function("div", monotonically_increasing_id(), lit(block_size))
    blocks_df = materialize(sorted_df.withColumn(_BLOCK_COLUMN, block_id), "blocks")
    fits_one_wave = (
        row_count <= rows_per_task(spark) * spark.sparkContext.defaultParallelism
    )
    return blocks_df if fits_one_wave else limit_files_per_task(blocks_df)


def _drop_seed_rows(df: DataFrame) -> DataFrame:
    return df.filter(~col(_SEED_COLUMN)).drop(_SEED_COLUMN)
