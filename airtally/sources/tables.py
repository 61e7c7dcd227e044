"""Keyed tables: time-partitioned Parquet tables in which the highest version of each key is the current row.

Upserts are append-only, so their cost is proportional to the input, they do not touch other partitions, and they can be
replayed safely. Versions are merged on read. One job may upsert while others run compaction or expiration.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from airtally.functions.clock import DAY, Span, bucket_index
from airtally.functions.shapes import union_all
from airtally.operators.versions import VERSION_COUNT_COLUMN, latest, latest_with_count
from airtally.sources import files, periods, scratch
from airtally.sources.frames import write_and_count, empty, held, in_few_files
from airtally.sources.generations import SUPERSEDED, GenerationFolder, GenerationManager
from airtally.sources.periods import PARTITION_NAMES

WRITE_ORDER = ("writer", "write_number")
MAINTENANCE_INTERVAL_BATCHES = 120

_COMPACTION_FILE_THRESHOLD = 4
_SMALL_FILE_BYTES = 2**20


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, primary key, version columns and the timestamp column it is partitioned by.

    With `WRITE_ORDER` as the version, the last write wins. `period` is the partition granularity, a day or an hour.
    A key is treated as deleted if its highest version matches the SQL predicate `deleted_when`. If `counted` lists the
    leading version columns, compaction stores in `version_count` how many distinct values of them each key has had.
    """

    schema: str
    key: tuple[str, ...]
    version: tuple[str, ...]
    time: str
    period: timedelta = DAY
    deleted_when: str = "false"
    counted: tuple[str, ...] = ()

    @property
    def keys_span_periods(self) -> bool:
        """Whether versions of the same key can be in different partitions."""
        return self.time not in self.key

    @property
    def stored_schema(self) -> str:
        return self.schema + "".join(
            f", {name} bigint" for name in WRITE_ORDER if name in self.version
        )


class KeyedTable:
    """A table with the given layout at `path`, which does not have to exist yet.

    Reads are pruned to the partitions that overlap `span`, or any of the `first` to `last` intervals in `ranges`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableSpec,
        tidy_every: int = MAINTENANCE_INTERVAL_BATCHES,
    ) -> None:
        self.spark = spark
        self.layout = layout
        self.tidy_every = tidy_every
        self.columns = StructType.fromDDL(layout.stored_schema)
        self.generations = GenerationManager(spark, path)
        self._writer, self._writes = None, 0

    def upsert(self, df: DataFrame, period: timedelta | None = None) -> int:
        """Append the rows of `df` as new versions and return the row count. Missing version columns are set to null."""
        if self.layout.version == WRITE_ORDER:
            self._writer, self._writes = (
                self.generations.writer_number(self._writer),
                self._writes + 1,
            )
            df = df.withColumns(
                dict(
                    zip(
                        WRITE_ORDER, map(lit, (self._writer, self._writes)), strict=True
                    )
                )
            )
        return self._append(df, period)

    def upsert_batch(self, df: DataFrame, batch_id: int) -> int:
        """Upsert a micro-batch with only as many write tasks as it needs, and run `tidy` every `tidy_every` batches."""
        with in_few_files(df, bucket_index(self.layout.time, self.layout.period)) as (
            repartitioned_df,
            row_count,
        ):
            if row_count:
                self.upsert(repartitioned_df)
        if (batch_id + 1) % self.tidy_every == 0:
            self.tidy()
        return row_count

    def fill_in(self, df: DataFrame) -> int:
        """Insert rows with new keys from `df`, a stored table with unique keys. Any later upsert overrides them."""
        layout = self.layout
        existing_df = self.versions(ranges=periods.to_time_ranges(df, layout.time))
        new_df = df.drop(*layout.version).join(
            existing_df, list(layout.key), "left_anti"
        )
        return self._append(
            new_df, periods.choose_partition_granularity(df, layout.time)
        )

    def replace(self, df: DataFrame, period: timedelta | None = None) -> None:
        """Overwrite the whole table with `df`, which must have unique keys."""
        with self._rewriting(clears_through=date.max) as (path, _):
            self._write(self._conform(df), path, period)

    def versions(
        self, span: Span | None = None, ranges: DataFrame | None = None
    ) -> DataFrame:
        """Return every stored version, with its `version_count` if compaction has recorded one."""
        return self._scan(self._folders(span, ranges), span)

    def read(
        self, span: Span | None = None, ranges: DataFrame | None = None
    ) -> DataFrame:
        """Return the current row for each key. Partitions with no upserts since their last rewrite need no shuffle."""
        layout = self.layout
        groups = self._rival_groups(self._folders(span, ranges))
        current_df = self._scan(
            [folder for group in groups if _is_compacted(group) for folder in group],
            span,
        )
        if uncompacted := [
            folder for group in groups if not _is_compacted(group) for folder in group
        ]:
            current_df = union_all(
                current_df,
                latest(self._scan(uncompacted, span), layout.key, layout.version),
            )
        return current_df.filter(f"NOT ({layout.deleted_when})").drop(
            VERSION_COUNT_COLUMN, *WRITE_ORDER
        )

    def resolve(self, versions_df: DataFrame) -> DataFrame:
        """Return the current rows in `versions_df`, which may have been filtered or repartitioned by key columns."""
        current_df = latest(versions_df, self.layout.key, self.layout.version)
        return current_df.filter(f"NOT ({self.layout.deleted_when})").drop(
            VERSION_COUNT_COLUMN, *WRITE_ORDER
        )

    def compact(self, before: datetime | None = None) -> None:
        """Deduplicate and compact the partitions with upserts, optionally only those that ended by `before`."""

        def select_closed(folders: list[GenerationFolder]) -> list[GenerationFolder]:
            return [
                folder
                for folder in folders
                if before is None or folder.period.ends_by(before)
            ]

        self._compact(select_closed)

    def tidy(self) -> None:
        """Compact the partitions that consist mostly of small files. Rewrites at most 1 MiB per file eliminated."""

        def select_fragmented(
            folders: list[GenerationFolder],
        ) -> list[GenerationFolder]:
            counts, sizes = Counter(), Counter()
            for folder in folders:
                count, size = files.get_file_count_and_size(self.spark, folder.path)
                counts[folder.period] += count
                # Rewriting a daily partition also rewrites that day's hourly partitions.
                sizes.update(dict.fromkeys(folder.period.enclosing, size))
            fragmented = {
                period
                for period in counts
                if counts[period]
                >= max(_COMPACTION_FILE_THRESHOLD, sizes[period] / _SMALL_FILE_BYTES)
            }
            return [
                folder for folder in folders if folder.period.enclosing & fragmented
            ]

        self._compact(select_fragmented)

    def expire(self, cutoff: datetime) -> None:
        """Delete rows older than `cutoff`. Only the cutoff day is rewritten; earlier days are dropped unscanned."""
        cutoff_day = cutoff.astimezone(UTC).date()
        is_retained = col(self.layout.time) >= cutoff

        def select_cutoff_day(
            folders: list[GenerationFolder],
        ) -> list[GenerationFolder]:
            return [folder for folder in folders if folder.period.day == cutoff_day]

        needs_rewrite = (
            not self._scan(select_cutoff_day(self._folders()))
            .filter(~is_retained)
            .isEmpty()
        )
        last_day = cutoff_day if needs_rewrite else cutoff_day - DAY
        if any(folder.period.day <= last_day for folder in self._folders()):
            with self._rewriting(clears_through=last_day) as (path, folders):
                self._write_compacted(
                    self._rival_groups(
                        select_cutoff_day(folders) if needs_rewrite else []
                    ),
                    path,
                    is_retained,
                )

    def spent_folders(self) -> list[str]:
        """Return the folders that rewrites made obsolete, but that this process does not own and so did not delete."""
        return self.generations.spent()

    def _folders(
        self, span: Span | None = None, ranges: DataFrame | None = None
    ) -> list[GenerationFolder]:
        folders = self.generations.live(span)
        if ranges is None:
            return folders
        overlapping_periods = periods.find_overlapping_periods(
            {folder.period for folder in folders}, ranges
        )
        return [folder for folder in folders if folder.period in overlapping_periods]

    def _rival_groups(
        self, folders: list[GenerationFolder]
    ) -> list[list[GenerationFolder]]:
        """Split the folders into groups with disjoint keys: by day where a daily partition exists, else by hour."""
        if self.layout.keys_span_periods:
            return [folders] if folders else []
        stored_periods = {folder.period for folder in folders}
        groups = defaultdict(list)
        for folder in folders:
            groups[
                max(
                    folder.period.enclosing & stored_periods,
                    key=lambda period: period.length,
                )
            ].append(folder)
        return list(groups.values())

    def _scan(
        self, folders: list[GenerationFolder], span: Span | None = None
    ) -> DataFrame:
        df = self._read_paths([folder.path for folder in folders])
        return df if span is None else df.filter(span.holds(self.layout.time))

    def _read_paths(self, paths: list[str]) -> DataFrame:
        schema = f"{self.layout.stored_schema}, {VERSION_COUNT_COLUMN} bigint"
        if not paths:
            return empty(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _conform(self, df: DataFrame) -> DataFrame:
        missing = set(self.columns.names) - set(self.layout.version) - set(df.columns)
        if missing:
            raise ValueError(
                f"the rows lack these columns: {', '.join(sorted(missing))}"
            )
        return df.to(self.columns)

    def _append(self, df: DataFrame, period: timedelta | None) -> int:
        path = self.generations.append_path()
        row_count = write_and_count(
            self._conform(df), lambda counted_df: self._write(counted_df, path, period)
        )
        # Retry if a concurrent rewrite has started, since it may replace the folder without having read these rows.
        return (
            row_count
            if path == self.generations.append_path()
            else self._append(df, period)
        )

    def _write(
        self,
        df: DataFrame,
        path: str,
        period: timedelta | None,
        in_time_order: bool = False,
    ) -> None:
        granularity = period or self.layout.period
        partition_column = PARTITION_NAMES[granularity]
        output_df = df.withColumn(
            partition_column, periods.partition_value(self.layout.time, granularity)
        )
        if in_time_order:
            # Range partitioning gives a small period one file and splits a large one, so short spans scan few files.
            output_df = output_df.repartitionByRange(self.layout.time, *self.layout.key)
            output_df = output_df.sortWithinPartitions(
                partition_column, self.layout.time
            )
        output_df.write.parquet(path, "append", partitionBy=partition_column)

    def _compact(
        self, select_folders: Callable[[list[GenerationFolder]], list[GenerationFolder]]
    ) -> None:
        def find_uncompacted_groups(
            folders: list[GenerationFolder],
        ) -> list[list[GenerationFolder]]:
            selected = select_folders(folders)
            groups = self._rival_groups(
                folders if selected and self.layout.keys_span_periods else selected
            )
            return [group for group in groups if not _is_compacted(group)]

        if not find_uncompacted_groups(self._folders()):
            return
        with self._rewriting(date.max if self.layout.keys_span_periods else None) as (
            path,
            folders,
        ):
            self._write_compacted(
                (
                    self._rival_groups(folders)
                    if self.layout.keys_span_periods
                    else find_uncompacted_groups(folders)
                ),
                path,
            )

    def _write_compacted(
        self,
        groups: list[list[GenerationFolder]],
        path: str,
        is_retained: Column | str = "true",
    ) -> None:
        """Write one row per key, partitioning each group at the coarsest granularity among its folders."""
        layout = self.layout
        folders_by_granularity = defaultdict(list)
        for group in groups:
            folders_by_granularity[
                max(folder.period.length for folder in group)
            ] += group
        for granularity, folders in folders_by_granularity.items():
            versions_df = self._scan(folders).filter(is_retained)
            if not layout.counted:
                self._write(
                    latest(versions_df, layout.key, layout.version),
                    path,
                    granularity,
                    in_time_order=True,
                )
                continue
            versions_df = union_all(
                versions_df,
                self._read_paths(self.generations.superseded(folders)).filter(
                    is_retained
                ),
            )
            with held(
                latest_with_count(
                    versions_df, layout.key, layout.version, layout.counted
                )
            ) as current_df:
                self._write(current_df, path, granularity, in_time_order=True)
                self._write(
                    _get_superseded_versions(versions_df, current_df, layout),
                    f"{path}/{SUPERSEDED}",
                    granularity,
                )

    @contextmanager
    def _rewriting(
        self, clears_through: date | None
    ) -> Iterator[tuple[str, list[GenerationFolder]]]:
        """Yield the output path and the folders that may be replaced. Nothing is committed if the block raises."""
        generation = self.generations.begin()
        older_folders = [
            folder for folder in self._folders() if folder.generation < generation
        ]
        yield self.generations.rewrite_path(generation), older_folders
        self.generations.finish(generation, clears_through)
        for path in self.generations.spent():
            scratch.discard(self.spark, path)


def _is_compacted(group: list[GenerationFolder]) -> bool:
    """Return whether all folders come from the same rewrite and therefore contain no duplicate keys."""
    return all(
        folder.rewritten and folder.generation == group[0].generation
        for folder in group
    )


def _get_superseded_versions(
    versions_df: DataFrame, current_df: DataFrame, layout: TableSpec
) -> DataFrame:
    """Return the key and counted columns of superseded versions, so later compactions do not count them twice."""
    version_struct = struct(*layout.counted)
    latest_df = current_df.filter(col(VERSION_COUNT_COLUMN) > 1).select(
        *layout.key, version_struct.alias("winner")
    )
    history_df = versions_df.select(*layout.key, *layout.counted)
    return (
        history_df.join(latest_df, list(layout.key))
        .filter(version_struct != col("winner"))
        .drop("winner")
        .distinct()
    )
