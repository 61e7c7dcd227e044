"""Processor settings and the environment variables that configure them."""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta

from airtally.functions.clock import parse_seconds
from airtally.functions.rules import DEFAULT_RULES, Rules, parse_bounds
from airtally.operators.windows import DEFAULT_WINDOW_CONFIG, WindowConfig
from airtally.sources.tables import MAINTENANCE_INTERVAL_BATCHES
from airtally.streaming.runner import RunConfig

DEFAULT_SOURCE = "kafka://localhost:9092/sensor-data"
READING_TRIGGER = timedelta(seconds=5)
WINDOW_TRIGGER = timedelta(seconds=30)


@dataclass(frozen=True)
class ProcessorSettings:
    """Processor settings. `source` is a topic address; a target is a table folder, `lines:<folder>` or an HTTP endpoint.

    With `drain`, triggers are ignored and the run ends once all available data is processed. With `max_ahead`, windows
    ignore readings whose event time exceeds their arrival time by more than that, since one such reading would advance
    the watermark and close windows for all sensors. Every `tidy_every` batches, a stream compacts the time partitions
    it has filled with small files.
    """

    source: str
    readings_target: str
    windows_target: str
    rejects_table: str
    checkpoints: str
    reading_trigger: timedelta = READING_TRIGGER
    window_trigger: timedelta = WINDOW_TRIGGER
    drain: bool = False
    max_per_batch: int | None = None
    token: str | None = field(default=None, repr=False)
    rules: Rules = DEFAULT_RULES
    windowing: WindowConfig = DEFAULT_WINDOW_CONFIG
    max_ahead: timedelta | None = None
    tidy_every: int = MAINTENANCE_INTERVAL_BATCHES

    @classmethod
    def under(
        cls, home: str, source: str = DEFAULT_SOURCE, **overrides
    ) -> "ProcessorSettings":
        """Create settings with tables and checkpoints under `home`, in the layout `Store` expects."""
        default_paths = {
            "readings_target": f"{home}/readings",
            "windows_target": f"{home}/windows",
            "rejects_table": f"{home}/rejects",
            "checkpoints": f"{home}/progress",
        }
        return cls(source=source, **(default_paths | overrides))

    @classmethod
    def from_environment(
        cls, home: str, environment: Mapping[str, str] = os.environ
    ) -> "ProcessorSettings":
        """Load settings from the `AIRTALLY_*` environment variables. Unset paths default to folders under `home`."""
        overrides = {
            setting: parse(environment[env_var])
            for env_var, (setting, parse) in _ENV_VARS.items()
            if environment.get(env_var)
        }
        return cls.under(home, **overrides)

    def run_of(self, stream_name: str, trigger: timedelta) -> RunConfig:
        """Return the checkpoint and trigger configuration for the named stream."""
        return RunConfig(
            f"{self.checkpoints}/{stream_name}", None if self.drain else trigger
        )


def _parse_bool(text: str) -> bool:
    if text.lower() not in ("true", "false"):
        raise ValueError(f"expected true or false, not {text}")
    return text.lower() == "true"


_ENV_VARS = {
    "AIRTALLY_SOURCE": ("source", str),
    "AIRTALLY_READINGS_TARGET": ("readings_target", str),
    "AIRTALLY_WINDOWS_TARGET": ("windows_target", str),
    "AIRTALLY_REJECTS_TABLE": ("rejects_table", str),
    "AIRTALLY_CHECKPOINTS": ("checkpoints", str),
    "AIRTALLY_READING_TRIGGER_SECONDS": ("reading_trigger", parse_seconds),
    "AIRTALLY_WINDOW_TRIGGER_SECONDS": ("window_trigger", parse_seconds),
    "AIRTALLY_LATENESS_SECONDS": (
        "windowing",
        lambda text: WindowConfig(lateness=parse_seconds(text)),
    ),
    "AIRTALLY_MAX_AHEAD_SECONDS": ("max_ahead", parse_seconds),
    "AIRTALLY_DRAIN": ("drain", _parse_bool),
    "AIRTALLY_MAX_PER_BATCH": ("max_per_batch", int),
    "AIRTALLY_TIDY_EVERY_BATCHES": ("tidy_every", int),
    "AIRTALLY_TOKEN": ("token", str),
    "AIRTALLY_BOUNDS": ("rules", parse_bounds),
}
