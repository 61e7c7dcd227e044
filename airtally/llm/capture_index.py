"""Build a global index over WARC archives with an external merge sort.

Each archive's captures are sorted locally into a run. The runs are range-partitioned into ranges of similar size, and
each task merges its slice of every run with a loser tree. Partition boundaries may split the captures of a single URL,
so a hot host or page does not cause a straggler task.
"""

import math
import re
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, spark_partition_id

from airtally.llm.joins import join_salted
from airtally.llm.loser_tree import merge_runs
from airtally.llm.tasks import Columns, map_batches
from airtally.llm.warc import CAPTURE_SCHEMA, iter_archives, repartition_archives
from airtally.llm.warc_records import Capture
from airtally.operators.skew import shuffle_parallelism
from airtally.sources.frames import create_small_df
from airtally.sources.scratch import materialize

CAPTURES_PER_RANGE = 100_000

_SORT_COLUMNS = ("url_key", "captured_at", "page_order", "path", "offset")
_RUN_SCHEMA = f"url_key string, page_order long, path string, {CAPTURE_SCHEMA}"
_NULL_ID_SORT_KEY = 2**63 - 1
_URL_PATTERN = re.compile(
    r"https?://(?:[^/?#]*@)?(?:www\d*\.)?([^/?#]*?)(?::(?:80|443))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?"
)


def url_key(url: str) -> str:
    """Return a SURT-style key (lowercased, host reversed, query sorted) so that a site's pages sort together.

    The scheme, user info, `www`, default port and fragment are dropped. Non-HTTP(S) or unparsable URLs are only lowercased.
    """
    match = _URL_PATTERN.fullmatch(url.lower())
    if match is None:
        return url.lower()
    host, path, query = match.groups()
    hostname, colon, port = host.partition(":")
    sorted_query = "?" + "&".join(sorted(query.split("&"))) if query else ""
    return f"{','.join(reversed(hostname.split('.')))}{colon}{port}){path or '/'}{sorted_query}"


def index_archives(
    archives: DataFrame, range_captures: int = CAPTURES_PER_RANGE
) -> DataFrame:
    """Return every capture in the archives at `path`, with its `url_key` and zero-based global sort `position`.

    Captures are ordered by URL key, capture time, page id (nulls last), path and offset. `offset` and `length` locate
    a capture's record. Each task merges about `range_captures` captures. Empty input returns no rows.
    """
    spark = archives.sparkSession
    runs_df = materialize(
        map_batches(
            repartition_archives(archives),
            _build_sorted_runs,
            f"{_RUN_SCHEMA}, place long",
        ),
        "capture-runs",
    )
    num_partitions = max(
        math.ceil(runs_df.count() / range_captures), shuffle_parallelism(spark)
    )
    partitioned_df = runs_df.repartitionByRange(
        num_partitions, *_SORT_COLUMNS
    ).sortWithinPartitions("path", "place")
    merged_df = map_batches(
        partitioned_df, _merge_range, f"{_RUN_SCHEMA}, place long"
    ).drop("page_order")
    merged_df = materialize(
        merged_df.withColumn("range", spark_partition_id()), "capture-index"
    )
    partition_sizes = dict(sorted(merged_df.groupBy("range").count().collect()))
    partition_offsets = list(
        zip(
            partition_sizes,
            accumulate(partition_sizes.values(), initial=0),
            strict=False,
        )
    )
    joined_df = merged_df.join(
        broadcast(create_small_df(spark, partition_offsets, "range int, start long")),
        "range",
    )
    return joined_df.withColumn("position", col("start") + col("place")).drop(
        "range", "start", "place"
    )


def with_capture_history(index: DataFrame) -> DataFrame:
    """Add `capture_number`, the one-based chronological row number per URL key, and `captures`, the key's total count."""
    url_stats_df = index.groupBy("url_key").agg(
        F.min("position").alias("first"), count("*").alias("captures")
    )
    joined_df = join_salted(
        index,
        materialize(url_stats_df, "histories"),
        "url_key",
        "captures",
        "position",
        "inner",
    )
    return joined_df.withColumn(
        "capture_number", col("position") - col("first") + 1
    ).drop("first")


def _build_sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for path, captures in iter_archives(batches):
        if run := sorted(map(_to_index_entry, captures)):
            url_keys, _, page_orders, _, entries = zip(*run, strict=True)
            yield url_keys, page_orders, [path] * len(run), *zip(
                *entries, strict=True
            ), np.arange(len(run))


def _to_index_entry(capture: Capture) -> tuple:
    """Return a capture's sort keys within its archive, followed by the capture without its payload."""
    page_order = _NULL_ID_SORT_KEY if capture.page_id is None else capture.page_id
    return (
        url_key(capture.url),
        capture.captured_at,
        page_order,
        capture.offset,
        capture[:-1],
    )


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Merge the runs in one range partition. Input rows must be grouped by run and sorted within each run."""
    if not (buffered_batches := list(batches)):
        return
    rows = pa.concat_batches(buffered_batches)
    columns = (
        rows[name].cast(pa.int64()) if name == "captured_at" else rows[name]
        for name in _SORT_COLUMNS
    )
    sort_keys = list(
        zip(*(column.to_pylist() for column in columns), range(len(rows)), strict=True)
    )
    run_starts = np.flatnonzero(
        np.diff(rows["path"].dictionary_encode().indices, prepend=-1)
    )
    order = [
        key[-1]
        for key in merge_runs(
            [
                sort_keys[start:stop]
                for start, stop in pairwise([*run_starts, len(rows)])
            ]
        )
    ]
    yield *rows.drop_columns("place").take(order).columns, np.arange(len(rows))
