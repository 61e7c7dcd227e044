"""Discovery and argument parsing for the built-in jobs."""

import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from airtally.functions.clock import Span, parse_moment, parse_seconds
from airtally.functions.rules import Rules, parse_bounds
from airtally.plans import (
    dashboard,
    estimates,
    health,
    history,
    ingest,
    models,
    reports,
    storage,
    streams,
)

Job = Callable[[SparkSession, str], DataFrame]

JOB_MODULES = (
    ingest,
    streams,
    storage,
    dashboard,
    history,
    reports,
    health,
    estimates,
    models,
)

# String parsers for job keyword arguments, keyed by type annotation.
_PARSERS = {
    str: str,
    int: int,
    Sequence[int]: lambda text: [int(part) for part in text.split(",")],
    date: date.fromisoformat,
    datetime: parse_moment,
    timedelta: parse_seconds,
    Span: lambda text: Span(*map(parse_moment, text.split("/"))),
    Sequence[datetime]: lambda text: [parse_moment(part) for part in text.split(",")],
    Rules: parse_bounds,
}
_PARSERS |= {param_type | None: parser for param_type, parser in _PARSERS.items()}


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in `module`, keyed by name in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def discover_all_jobs() -> dict[str, Job]:
    return {
        name: job
        for module in JOB_MODULES
        for name, job in discover_jobs(module).items()
    }


def parse_job_kwargs(job: Job, raw_kwargs: Mapping[str, str]) -> dict[str, object]:
    """Parse string values into keyword arguments for `job`, using its type annotations."""
    parameters = inspect.signature(job).parameters.values()
    parsers = {
        param.name: _PARSERS[param.annotation]
        for param in parameters
        if param.default is not param.empty
    }
    unknown_keys = sorted(set(raw_kwargs) - set(parsers))
    if unknown_keys:
        raise ValueError(
            f"{job.__name__} has no keyword {unknown_keys[0]}; it takes: {', '.join(parsers) or 'none'}"
        )
    return {name: parsers[name](text) for name, text in raw_kwargs.items()}
