"""File and HTTP sinks that send points to an external time-series store as line protocol."""

import gzip
import itertools
import time
import urllib.error
import urllib.request
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from http import HTTPStatus

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.sources import files
from airtally.sources.frames import write_and_count


def write_line_files(encoded: DataFrame, folder: str) -> int:
    """Append the `line` column to `folder` as UTF-8 text files and return the number of lines."""
    return write_and_count(
        encoded.select("line"), lambda lines: lines.write.mode("append").text(folder)
    )


def export_line_files(encoded: DataFrame, folder: str) -> int:
    """Like `write_line_files`, but raise if `folder` is not empty, since a second export would duplicate every line."""
    if files.children(encoded.sparkSession, folder):
        raise FileExistsError(f"{folder} is not empty; export to a new folder")
    return write_line_files(encoded, folder)


@dataclass(frozen=True)
class WriteEndpoint:
    """An HTTP endpoint that accepts line protocol. `url` includes the query string.

    Writes are idempotent because the store overwrites duplicate points, so requests and tasks are safe to retry.
    """

    url: str
    token: str | None = field(default=None, repr=False)
    lines_per_request: int = 5000
    attempts: int = 5
    first_pause_seconds: float = 1.0
    timeout_seconds: float = 30.0

    def write(self, encoded: DataFrame) -> int:
        """POST the `line` column from the executors and return the number of lines sent."""

        def send_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lines = (line for batch in batches for line in batch["line"].to_pylist())
            yield pa.record_batch({"sent": [self.send(lines)]})

        return (
            encoded.select("line")
            .mapInArrow(send_partition, "sent bigint")
            .agg(F.sum("sent"))
            .first()[0]
            or 0
        )

    def send(self, lines: Iterable[str]) -> int:
        lines, sent_count = iter(lines), 0
        while chunk := list(itertools.islice(lines, self.lines_per_request)):
            self._post(gzip.compress("\n".join(chunk).encode(), compresslevel=1))
            sent_count += len(chunk)
        return sent_count

    def _post(self, body: bytes) -> None:
        headers = {
            "Content-Type": "text/plain; charset=utf-8",
            "Content-Encoding": "gzip",
        }
        if self.token:
            headers["Authorization"] = f"Token {self.token}"
        for attempt in range(self.attempts):
            try:
                return self.deliver(
                    urllib.request.Request(self.url, body, headers, method="POST")
                )
            except OSError as error:
                if attempt + 1 == self.attempts or _is_non_retryable(error):
                    raise
                time.sleep(self.first_pause_seconds * 2**attempt)

    def deliver(self, request: urllib.request.Request) -> None:
        """Send a single request. Override this to use another HTTP client."""
        urllib.request.urlopen(request, timeout=self.timeout_seconds).close()


def _is_non_retryable(error: OSError) -> bool:
    """Return whether the store permanently rejected the request: any HTTP error below 500 except 429."""
    if not isinstance(error, urllib.error.HTTPError):
        return False
    return (
        error.code < HTTPStatus.INTERNAL_SERVER_ERROR
        and error.code != HTTPStatus.TOO_MANY_REQUESTS
    )
