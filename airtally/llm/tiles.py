"""Pairwise comparison of the rows in each cell, without requiring a whole cell to fit in one task.

An oversized cell is split into blocks, and each pair of blocks forms a tile that any task can process. Each pair of
rows in a cell is compared in exactly one tile. Pairs exist only within a task, which reduces them before emitting output.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sign,
    xxhash64,
)

from airtally.llm.joins import join_salted
from airtally.llm.tasks import Columns, map_batches
from airtally.operators.skew import shuffle_parallelism
from airtally.sources.scratch import materialize


@dataclass(frozen=True)
class Tiles:
    """A batch of complete tiles, stored contiguously.

    In tile `t`, each row in `starts[t]:left_stops[t]` is compared with the later rows in `right_starts[t]:stops[t]`.
    The two ranges are identical when a block is compared with itself.
    """

    rows: pa.RecordBatch
    starts: np.ndarray
    left_stops: np.ndarray
    right_starts: np.ndarray
    stops: np.ndarray

    def with_pairs(self) -> Iterator[tuple[int, pa.RecordBatch, int, int]]:
        """Yield the start, rows, and tile-relative left stop and right start of each tile with pairs to compare."""
        for start, left_stop, right_start, stop in zip(
            self.starts, self.left_stops, self.right_starts, self.stops, strict=True
        ):
            if start < left_stop and max(start + 1, right_start) < stop:
                yield start, self.rows[
                    start:stop
                ], left_stop - start, right_start - start


def map_tiles(
    df: DataFrame,
    block_size: int,
    compare: Callable[[Tiles], Columns],
    schema: str,
    max_growth: int = 1,
) -> DataFrame:
    """Apply `compare` to the tiles of `df`, which must have `cell` and `node` columns.

    Blocks hold about `block_size` rows. Each row is replicated once per block, so once a cell has enough tiles for all
    tasks, its block size grows by up to a factor of `max_growth` before more blocks are added.
    """
    num_partitions = shuffle_parallelism(df.sparkSession)
    cell_sizes_df = df.groupBy("cell").agg(count("*").alias("cell_size"))
    oversized_df = materialize(
        cell_sizes_df.filter(col("cell_size") > block_size), "crowded-cells"
    )
    base_blocks = coalesce(ceil(col("cell_size") / block_size), lit(1))
    num_blocks = greatest(
        least(base_blocks, lit(math.isqrt(8 * num_partitions))),
        ceil(base_blocks / max_growth),
    )
    block_id = pmod(xxhash64("node", "cell"), num_blocks)
    partner_id = col("partner")
    tiled_df = (
        join_salted(df, oversized_df, "cell", "cell_size", "node")
        .withColumn("partner", explode(sequence(lit(0), num_blocks - 1)))
        .withColumn(
            "tile",
            least(block_id, partner_id) * num_blocks + greatest(block_id, partner_id),
        )
        .withColumn("side", sign(block_id - partner_id).cast("byte"))
        .drop("cell_size", "partner")
        .repartition(num_partitions, "cell", "tile")
        .sortWithinPartitions("cell", "tile", "side")
    )
    return map_batches(
        tiled_df, lambda batches: map(compare, _iter_complete_tiles(batches)), schema
    )


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Tiles]:
    """Yield complete tiles, buffering the last tile of each batch because it may continue in the next."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        is_boundary = pc.or_(
            *(
                pc.not_equal(rows[name][1:], rows[name][:-1])
                for name in ("cell", "tile")
            )
        )
        starts = np.append(
            0, np.flatnonzero(is_boundary.to_numpy(zero_copy_only=False)) + 1
        )
        pending = [rows.slice(starts[-1])]
        if len(starts) > 1:
            yield _build_tiles(rows.slice(0, starts[-1]), starts[:-1])
    for rows in pending:
        yield _build_tiles(rows, np.array([0]))


def _build_tiles(batch: pa.RecordBatch, starts: np.ndarray) -> Tiles:
    side = batch["side"].to_numpy()
    left_stops, right_starts = (
        starts + np.add.reduceat(mask, starts) for mask in (side <= 0, side < 0)
    )
    return Tiles(
        batch, starts, left_stops, right_starts, np.append(starts[1:], len(batch))
    )
