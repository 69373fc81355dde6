"""Spark event streaming and stream health reporting."""

from __future__ import annotations

import inspect
import logging
import math
import signal
import sys
import time
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import fields, replace
from datetime import date, timedelta
from functools import partial
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from streamgauge.jobs import AREAS, JOBS, Job, collect_jobs
from streamgauge.jobs.streams.standard import (
    OUTPUT_MODES,
    STANDARD_STREAMS,
    WindowedCountConfig,
)
from streamgauge.live.follower import follow
from streamgauge.live.writer import (
    TWO_HOURS_OF_INSERTS,
    append_to_folder,
    populate_user_schema,
)
from streamgauge.session import build_session
from streamgauge.sources import catalog
from streamgauge.sources.event_log import read_task_metrics
from streamgauge.sources.files import Location
from streamgauge.sources.generator import INSERT_INTERVAL, synthetic_stream
from streamgauge.sources.schemas import SchemaMismatchError
from streamgauge.sources.stored import open_data_table
from streamgauge.sources.tables import MissingTableError, validate_tables, stream_table
from streamgauge.streaming.settings import (
    DEFAULT_SETTINGS,
    STATE_STORE_PROVIDERS,
    StreamSettings,
)


class UsageError(ValueError):
    """Raised when command-line arguments are invalid or incompatible."""


# User-correctable errors, reported with a message instead of a stack trace.
_USER_ERRORS = (
    UsageError,
    MissingTableError,
    SchemaMismatchError,
    AnalysisException,
    FileExistsError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return the process exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("streamgauge").setLevel(logging.INFO)
    try:
        args.command(args)
    except _USER_ERRORS as error:
        print(f"streamgauge: {error}", file=sys.stderr)
        return 1
    except KeyboardInterrupt:
        return 130
    return 0


def _list_jobs(args: Namespace) -> None:
    """List the available jobs and their descriptions."""
    lines = []
    for area in AREAS:
        lines.append(_docstring_summary(area))
        lines += [
            f"  {name:<29}{_docstring_summary(job)}"
            for name, job in collect_jobs(area).items()
        ]
    print("\n".join(lines))


def _run_job(args: Namespace) -> None:
    """Run a job on a data folder, and show or save its result."""
    if args.job not in JOBS:
        raise UsageError(f"there is no job {args.job}; see 'streamgauge list'")
    job = JOBS[args.job]
    options = _job_options(job, args)
    result = job(_get_spark_session(args), args.data, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)


def _write_events(args: Namespace) -> None:
    """Periodically append synthetic events to the five event tables."""
    if args.data:
        append_to_folder(
            _get_spark_session(args), args.data, args.inserts, args.interval
        )
    else:
        populate_user_schema(
            _get_spark_session(args), args.reset_schema, args.inserts, args.interval
        )


def _follow_stream(args: Namespace) -> None:
    """Run a standard streaming query on live tables and record its telemetry."""
    definition = STANDARD_STREAMS[args.stream]
    count_overrides = _dataclass_overrides(WindowedCountConfig, args)
    if count_overrides and not definition.aggregate:
        raise UsageError(
            f"{args.stream} counts nothing, and takes no {' and no '.join(count_overrides)}"
        )
    spark = _get_spark_session(args)
    definition = definition.counting(WindowedCountConfig(**count_overrides))
    if args.data:
        validate_tables(spark, args.data, definition.tables)
        source = partial(stream_table, spark, args.data)
    elif args.synthetic:
        source = partial(synthetic_stream, spark)
    else:
        catalog.use_schema(
            spark, args.schema or catalog.get_user_schema_name(spark), definition.tables
        )
        source = partial(catalog.stream, spark)
    settings = replace(DEFAULT_SETTINGS, **_dataclass_overrides(StreamSettings, args))
    output_location = Location(spark, args.output_dir)
    options = {"discard": args.discard, "cluster_id": args.cluster_id}
    with _stop_condition(args.duration) as should_stop:
        follow(
            definition, source, output_location, settings, until=should_stop, **options
        )


def _import_tasks(args: Namespace) -> None:
    """Append streaming task metrics from Spark event logs to a data folder's task_metrics table."""
    spark = _get_spark_session(args)
    task_metrics = read_task_metrics(Location(spark, args.event_logs))
    open_data_table(Location(spark, args.data), "task_metrics").append(task_metrics)


@contextmanager
def _stop_condition(duration: timedelta | None) -> Iterator[Callable[[], bool]]:
    """Yield a predicate that is true once ``duration`` elapses or SIGINT or SIGTERM is received.

    Temporarily replaces PySpark's Ctrl-C handler, which would cancel the running micro-batch and
    fail the query.
    """
    deadline = time.monotonic() + duration.total_seconds() if duration else math.inf

    def request_stop(*_: object) -> None:
        nonlocal deadline
        deadline = -math.inf

    previous_handlers = {
        sig: signal.signal(sig, request_stop) for sig in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield lambda: time.monotonic() >= deadline
    finally:
        for sig, handler in previous_handlers.items():
            signal.signal(sig, handler)


def _job_options(job: Job, args: Namespace) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters
    count_overrides = _dataclass_overrides(WindowedCountConfig, args)
    cli_options = {
        "output_dir": args.output_dir,
        "dates": args.dates,
        "cluster_id": args.cluster_id,
        "settings": _dataclass_overrides(StreamSettings, args) or None,
        "choices": (
            [WindowedCountConfig(**count_overrides)] if count_overrides else None
        ),
    }
    options = {name: value for name, value in cli_options.items() if value is not None}
    if unsupported := sorted(options.keys() - parameters.keys()):
        raise UsageError(f"{args.job} takes no {' and no '.join(unsupported)}")
    if "settings" in options:
        options["settings"] = replace(
            parameters["settings"].default, **options["settings"]
        )
    return options


def _dataclass_overrides(config_class: type, args: Namespace) -> dict[str, Any]:
    """Return the dataclass field values that were set on the command line."""
    values = {field.name: getattr(args, field.name) for field in fields(config_class)}
    return {name: value for name, value in values.items() if value is not None}


def _get_spark_session(args: Namespace) -> SparkSession:
    """Return the active session, or build one if there is none or ``--master``/``--conf`` is set."""
    active_session = SparkSession.getActiveSession()
    if active_session and not (args.master or args.conf):
        return active_session
    return build_session(args.master, dict(args.conf))


def _docstring_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _parse_seconds(text: str) -> timedelta:
    if float(text) <= 0:
        raise ArgumentTypeError("must be above 0")
    return timedelta(seconds=float(text))


def _count(text: str) -> int:
    if int(text) < 1:
        raise ArgumentTypeError("must be at least 1")
    return int(text)


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("must be KEY=VALUE")
    return key, value


def _build_parser() -> ArgumentParser:
    spark_parser = ArgumentParser(add_help=False)
    add_argument = spark_parser.add_argument_group("Spark session").add_argument
    add_argument(
        "--master", help="such as local[8]; by default what Spark is configured with"
    )
    add_argument(
        "--conf", type=_parse_setting, action="append", default=[], metavar="KEY=VALUE"
    )

    stream_parser = ArgumentParser(add_help=False)
    add_argument = stream_parser.add_argument_group("stream settings").add_argument
    add_argument("--state-store", choices=STATE_STORE_PROVIDERS)
    add_argument("--shuffle-partitions", type=_count, metavar="N")
    add_argument("--trigger-interval", type=_parse_seconds, metavar="SECONDS")
    add_argument("--scheduler-pool", metavar="NAME")
    add_argument(
        "--cluster-id", type=int, metavar="N", help="the run's cluster in cluster_nodes"
    )
    add_argument = stream_parser.add_argument_group(
        "choices for a windowed count"
    ).add_argument
    add_argument("--output-mode", choices=OUTPUT_MODES)
    add_argument("--window", type=_parse_seconds, metavar="SECONDS")
    add_argument("--watermark-delay", type=_parse_seconds, metavar="SECONDS")

    parser = ArgumentParser(prog="streamgauge", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Any, *parents: ArgumentParser
    ) -> ArgumentParser:
        summary = _docstring_summary(handler)
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list_jobs)

    add_argument = add_command(
        "run", _run_job, spark_parser, stream_parser
    ).add_argument
    add_argument("job")
    add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="holds the tables as NAME.parquet",
    )
    add_argument(
        "--output-dir",
        metavar="FOLDER",
        help="where the job keeps tables and checkpoints",
    )
    add_argument(
        "--dates",
        type=date.fromisoformat,
        nargs="+",
        help="the days that a backfill replaces",
    )
    add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to this new Parquet folder",
    )
    add_argument(
        "--rows",
        type=_count,
        default=20,
        metavar="N",
        help="how many rows to show otherwise",
    )

    write_parser = add_command("write", _write_events, spark_parser)
    add_argument = write_parser.add_mutually_exclusive_group(required=True).add_argument
    add_argument(
        "--data", metavar="FOLDER", help="append to the tables of a data folder"
    )
    add_argument(
        "--reset-schema",
        metavar="FOLDER",
        help="drop the user's schema, and rebuild it here",
    )
    add_argument = write_parser.add_argument
    add_argument("--inserts", type=_count, default=TWO_HOURS_OF_INSERTS, metavar="N")
    add_argument(
        "--interval", type=_parse_seconds, default=INSERT_INTERVAL, metavar="SECONDS"
    )

    follow_parser = add_command("follow", _follow_stream, spark_parser, stream_parser)
    add_argument = follow_parser.add_mutually_exclusive_group().add_argument
    add_argument("--data", metavar="FOLDER", help="read the tables of a data folder")
    add_argument(
        "--schema",
        metavar="NAME",
        help="read catalog tables; by default the user's own",
    )
    add_argument(
        "--synthetic", action="store_true", help="generate the events within the stream"
    )
    add_argument = follow_parser.add_argument
    add_argument("stream", choices=STANDARD_STREAMS)
    add_argument(
        "--output-dir",
        required=True,
        metavar="FOLDER",
        help="gets the result and telemetry",
    )
    add_argument(
        "--duration",
        type=_parse_seconds,
        metavar="SECONDS",
        help="by default until interrupted",
    )
    add_argument(
        "--discard", action="store_true", help="compute the result but do not store it"
    )

    add_argument = add_command("import-tasks", _import_tasks, spark_parser).add_argument
    add_argument(
        "event_logs",
        metavar="EVENT_LOGS",
        help="the folder named by spark.eventLog.dir",
    )
    add_argument("--data", required=True, metavar="FOLDER")
    return parser
