"""Track a table's live folders. Spark's overwrite is not atomic, so new partitions are written alongside the old ones.

    appended-2/hour=2025-07-09T23/            rows upserted since rewrite 2 started
    rewritten-2/day=2025-07-02/               output of rewrite 2, with one row per key
    rewritten-2/superseded/day=2025-07-02/    that partition's superseded versions, if the table counts them
    _rewrites/2                               rewrite 2 has started
    _rewrites/2_done_2025-07-02               rewrite 2 is committed and replaces all older data through that day
    _writers/5                                the fifth writer has started, if the table is versioned by write order

A rewrite takes effect only when its commit marker appears, so an interrupted rewrite changes nothing.
"""

from dataclasses import dataclass
from datetime import UTC, date
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import SparkSession

from airtally.functions.clock import Span
from airtally.sources import files
from airtally.sources.periods import Period

SUPERSEDED = "superseded"

_APPENDED = "appended"
_REWRITTEN = "rewritten"


@dataclass(frozen=True)
class GenerationFolder:
    parent: str
    name: str
    period: Period
    generation: int
    rewritten: bool

    @property
    def path(self) -> str:
        return f"{self.parent}/{self.name}"

    @property
    def superseded_path(self) -> str:
        return f"{self.parent}/{SUPERSEDED}/{self.name}"


class GenerationManager:
    """Manages the folders of the table at `root`. Each rewrite starts a new generation."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.markers = f"{root}/_rewrites"
        self.writers = f"{root}/_writers"

    def append_path(self) -> str:
        return f"{self.root}/{_APPENDED}-{self._newest(self.markers)}"

    def rewrite_path(self, generation: int) -> str:
        return f"{self.root}/{_REWRITTEN}-{generation}"

    def begin(self) -> int:
        """Start a rewrite and return its generation. The rewrite does not affect rows appended after this call."""
        return self._claim_next(self.markers)

    def finish(self, generation: int, clears_through: date | None = None) -> None:
        """Commit a rewrite, replacing the partitions it wrote and all days up to and including `clears_through`."""
        files.touch(
            self.spark, f"{self.markers}/{generation}_done_{clears_through or ''}"
        )

    def writer_number(self, current: int | None) -> int:
        """Return `current` if it is still the highest writer number, otherwise claim a new highest one."""
        return (
            current
            if current == self._newest(self.writers)
            else self._claim_next(self.writers)
        )

    def live(self, span: Span | None = None) -> list[GenerationFolder]:
        """Return the folders that currently make up the table, optionally only those overlapping `span`."""
        commits = self._finished()
        folders = self._folders(span)
        replaced = _find_replaced_folders(folders, commits)
        current = (
            folder
            for folder in folders
            if _is_complete(folder, commits) and folder not in replaced
        )
        return [
            folder for folder in current if span is None or folder.period.meets(span)
        ]

    def spent(self) -> list[str]:
        """Return obsolete paths: folders no future reader or writer will open, and markers of deleted generations."""
        commits = self._finished()
        folders = self._folders()
        replaced = _find_replaced_folders(folders, commits)
        last_commit = max(commits, default=0)
        paths = []
        for parent, group in groupby(
            (f for f in folders if f.generation < last_commit), lambda f: f.parent
        ):
            children = list(group)
            stale = [folder for folder in children if folder in replaced]
            paths += (
                [parent]
                if stale == children
                else [*(folder.path for folder in stale), *self.superseded(stale)]
            )
        in_use = {last_commit, *(folder.generation for folder in folders)}
        unused = (
            gen
            for gen, clears_through in commits.items()
            if not clears_through and gen not in in_use
        )
        return paths + [
            f"{self.markers}/{gen}{suffix}"
            for gen in unused
            for suffix in ("", "_done_")
        ]

    def superseded(self, folders: list[GenerationFolder]) -> list[str]:
        """Return the existing superseded-version paths for `folders`."""
        paths = (folder.superseded_path for folder in folders if folder.rewritten)
        return [path for path in paths if files.exists(self.spark, path)]

    def _claim_next(self, marker_folder: str) -> int:
        number = self._newest(marker_folder) + 1
        while not files.touch(self.spark, f"{marker_folder}/{number}"):
            number += 1
        return number

    def _newest(self, marker_folder: str) -> int:
        return max(
            (
                int(name.partition("_")[0])
                for name in files.children(self.spark, marker_folder)
            ),
            default=0,
        )

    def _finished(self) -> dict[int, date | None]:
        marker_parts = (
            name.partition("_done_")
            for name in files.children(self.spark, self.markers)
        )
        return {
            int(gen): date.fromisoformat(day) if day else None
            for gen, done, day in marker_parts
            if done
        }

    def _folders(self, span: Span | None = None) -> list[GenerationFolder]:
        """List the folders of all generations, oldest first. With a `span`, prune by its bounds' common date prefix."""
        bounds = (span.start, span.stop) if span else ()
        date_prefix = commonprefix(
            [bound.astimezone(UTC).date().isoformat() for bound in bounds]
        )
        entries = files.list_nested_entries(
            self.spark,
            self.root,
            f"{{{_APPENDED},{_REWRITTEN}}}-*",
            f"*={date_prefix}*",
        )
        folders = []
        for parent, name in entries:
            kind, _, gen = parent.partition("-")
            folders.append(
                GenerationFolder(
                    f"{self.root}/{parent}",
                    name,
                    Period.parse(name),
                    int(gen),
                    kind == _REWRITTEN,
                )
            )
        return sorted(folders, key=lambda folder: folder.generation)


def _is_complete(folder: GenerationFolder, commits: dict[int, date | None]) -> bool:
    return not folder.rewritten or folder.generation in commits


def _find_replaced_folders(
    folders: list[GenerationFolder], commits: dict[int, date | None]
) -> set[GenerationFolder]:
    """Return the folders whose period was overwritten or cleared by a later committed rewrite."""
    cutoffs = {gen: cutoff for gen, cutoff in commits.items() if cutoff}
    latest_rewrites = {
        f.period: f.generation
        for f in folders
        if f.rewritten and f.generation in commits
    }

    def is_replaced(folder: GenerationFolder) -> bool:
        cleared_by = (
            gen for gen, cutoff in cutoffs.items() if folder.period.day <= cutoff
        )
        rewritten_by = (
            latest_rewrites.get(period, 0) for period in folder.period.enclosing
        )
        return folder.generation < max([*cleared_by, *rewritten_by])

    return set(filter(is_replaced, folders))
