"""The `airtally` CLI. Deployment commands are configured through the `AIRTALLY_*` environment variables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from airtally.analytics import dashboard, views
from airtally.functions.clock import DAY, parse_moment, parse_seconds
from airtally.operators.messages import encode, samples_to_readings
from airtally.plans.index import discover_all_jobs, parse_job_kwargs
from airtally.session import get_spark_session
from airtally.sources import scratch
from airtally.sources.dataset import (
    read_archive,
    read_catalog,
    read_samples,
    read_table,
)
from airtally.sources.line_import import import_lines
from airtally.sources.repairs import recover_messages, remove_faulty_temperatures
from airtally.sources.store import RETENTION
from airtally.sources.topic import FolderTopic, open_topic
from airtally.streaming.deployment import FEED_TABLES, FEEDS, Deployment

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        for name, job in discover_all_jobs().items():
            print(f"{name:32}{_get_doc_summary(job)}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("airtally").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or get_spark_session(
        settings=dict(options.conf)
    )
    with scratch.tidying(spark):
        options.command(spark, options)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a built-in job on a data directory."""
    job = discover_all_jobs()[options.job]
    _show_or_write(
        job(spark, options.data_dir, **parse_job_kwargs(job, dict(options.set))),
        options.output,
    )


def _process(spark: SparkSession, _: argparse.Namespace) -> None:
    """Consume the topic and store readings and window statistics until stopped."""
    Deployment(spark).process()


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update derived tables from the topic until stopped."""
    Deployment(spark).watch(options.feeds)


def _enrich(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream device samples from a directory and enrich them with catalog locations until stopped."""
    Deployment(spark).enrich(options.samples, read_catalog(spark, options.data_dir))


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish a data directory's device samples to the topic."""
    readings = samples_to_readings(
        read_samples(spark, options.data_dir), read_catalog(spark, options.data_dir)
    )
    open_topic(Deployment(spark).settings.source).publish(encode(readings))


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert a data directory's reading archive and rebuild the window table from it."""
    deployment = Deployment(spark)
    settings = deployment.settings
    deployment.store.fill(
        read_archive(spark, options.data_dir), settings.windowing, settings.rules
    )


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a Parquet dump of topic messages into the reading table."""
    deployment = Deployment(spark)
    merged_count = deployment.store.merge_messages(
        FolderTopic(options.dump).read(spark), deployment.settings.rules
    )
    print(f"{merged_count} points merged")


def _import(spark: SparkSession, options: argparse.Namespace) -> None:
    """Import historical data from another store's line-protocol dump."""
    deployment = Deployment(spark)
    report = import_lines(deployment.store, options.folder, deployment.settings.rules)
    outcomes = ", ".join(
        f"{count} {outcome}" for outcome, count in sorted(report.lines.items())
    )
    print(f"{report.added} points imported; lines: {outcomes or 'none'}")
    if report.rejects:
        print(f"the rejected lines are in {report.rejects}")


def _recover(spark: SparkSession, options: argparse.Namespace) -> None:
    """Reprocess rejected messages and store any recoverable readings."""
    deployment = Deployment(spark)
    tables = deployment.tables
    _show_or_write(
        recover_messages(
            tables["rejects"], tables["readings"], deployment.settings.rules
        ),
        options.output,
    )


def _withdraw(spark: SparkSession, options: argparse.Namespace) -> None:
    """Remove temperatures flagged as faulty by a data directory's inspections and repair the window statistics."""
    deployment = Deployment(spark)
    settings = deployment.settings
    archive = read_archive(spark, options.data_dir)
    inspections = read_table(spark, options.data_dir, "sensor_inspections")
    repaired = remove_faulty_temperatures(
        deployment.store, archive, inspections, settings.windowing, settings.rules
    )
    _show_or_write(repaired, options.output)


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the stored readings and windows as line protocol."""
    print(f"{Deployment(spark).store.export_lines(options.folder)} points exported")


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the selected dashboard panels from the stored tables, with colours, legends and tooltip order."""
    panels_df = views.panels(
        Deployment(spark).store,
        options.now,
        options.panels,
        options.length,
        options.every,
    )
    _show_or_write(panels_df, options.output)


def _read(spark: SparkSession, options: argparse.Namespace) -> None:
    """Read the current rows of a stored table."""
    _show_or_write(Deployment(spark).tables[options.table].read(), options.output)


def _maintain(spark: SparkSession, options: argparse.Namespace) -> None:
    """Expire old points, compact closed partitions and list obsolete directories."""
    for directory in Deployment(spark).maintain(
        options.now, options.retention_days * DAY
    ):
        print(directory)


def _show_or_write(df: DataFrame, output_path: str | None) -> None:
    if output_path is None:
        df.show(truncate=40)
    else:
        df.write.parquet(output_path)


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    key_value_kwargs = {
        "action": "append",
        "default": [],
        "type": _parse_key_value,
        "metavar": "NAME=VALUE",
    }
    parser = argparse.ArgumentParser(prog="airtally", description=__doc__)
    parser.add_argument(
        "--conf",
        help="a Spark setting, which overrides the library's own",
        **key_value_kwargs,
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("jobs", help="List the ready-made jobs.").set_defaults(
        command=None
    )

    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output",
        help="a new folder for the whole result; without it, the first rows are shown",
    )
    time_parser = argparse.ArgumentParser(add_help=False)
    time_parser.add_argument(
        "--now",
        type=parse_moment,
        default=datetime.now(UTC),
        help="by default, the present",
    )

    def add_command(
        name: str, command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_doc_summary(command),
            description=_get_doc_summary(command),
            parents=parents,
        )
        subparser.set_defaults(command=command)
        return subparser

    run_parser = add_command("run", _run, output_parser)
    run_parser.add_argument("job", choices=discover_all_jobs(), metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument("--set", help="a keyword of the job", **key_value_kwargs)
    add_command("process", _process)
    add_command("watch", _watch).add_argument("feeds", nargs="+", choices=FEEDS)
    enrich_parser = add_command("enrich", _enrich)
    enrich_parser.add_argument("samples")
    enrich_parser.add_argument("data_dir")
    add_command("publish", _publish).add_argument("data_dir")
    add_command("load", _load).add_argument("data_dir")
    add_command("backfill", _backfill).add_argument("dump")
    add_command("import", _import).add_argument("folder")
    add_command("recover", _recover, output_parser)
    add_command("withdraw", _withdraw, output_parser).add_argument("data_dir")
    add_command("export", _export).add_argument("folder")
    dashboard_parser = add_command("dashboard", _dashboard, time_parser, output_parser)
    dashboard_parser.add_argument(
        "--length",
        type=parse_seconds,
        default=dashboard.CHART_SPAN,
        help="seconds that charts cover",
    )
    dashboard_parser.add_argument(
        "--every",
        type=parse_seconds,
        help="seconds per plotted value; by default, to suit the length",
    )
    dashboard_parser.add_argument(
        "--panels",
        type=int,
        nargs="+",
        choices=views.ALL_PANELS,
        default=views.ALL_PANELS,
    )
    add_command("read", _read, output_parser).add_argument(
        "table", choices=["readings", "windows", "rejects", *FEED_TABLES]
    )
    add_command("maintain", _maintain, time_parser).add_argument(
        "--retention-days", type=float, default=RETENTION / DAY
    )
    return parser
