"""Test harness for running a streaming query one micro-batch at a time."""

from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq

from airtally import schemas
from tests.support import make_arrow_table


class StreamHarness:
    """Manage a stream's source directory. `drain` starts the query and awaits termination, so each delivery restarts it."""

    def __init__(
        self,
        home: Path,
        drain: Callable[[str], None],
        schema: str = schemas.MESSAGES_SCHEMA,
    ) -> None:
        self.home = home
        self.folder = home / "inbox"
        self.drain = drain
        self.schema = schema
        self.delivered = 0
        self.folder.mkdir()

    def put(self, *rows: dict) -> None:
        pq.write_table(
            make_arrow_table(list(rows), self.schema),
            self.folder / f"{self.delivered}.parquet",
        )
        self.delivered += 1

    def deliver(self, *rows: dict) -> None:
        self.put(*rows)
        self.drain(str(self.folder))

    def repeat_last_batch(self) -> None:
        """Replay the last batch, simulating a crash between the sink write and the checkpoint commit."""
        last_batch_id = self.delivered - 1
        commit_files = [
            *self.home.glob(f"**/commits/{last_batch_id}"),
            *self.home.glob(f"**/commits/.{last_batch_id}.crc"),
        ]
        assert commit_files
        for commit_file in commit_files:
            commit_file.unlink()
        self.drain(str(self.folder))
