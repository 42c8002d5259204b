"""Command-line interface for running built-in jobs and streams, querying views and maintaining tables."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
import signal
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import fields
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from millwatch.operators.alerts import AlertLimits
from millwatch.operators.fleet import data_freshness
from millwatch.operators.parsing import to_readings_schema, parse_telemetry
from millwatch.operators.selection import DateRange
from millwatch.plans.catalog import AREAS, all_jobs, jobs_of
from millwatch.plans.defaults import DASHBOARD_PERIOD, HOLDOUT_PERIOD
from millwatch.schemas import BROKER_MESSAGES, LOG_POSITION, METRICS, TELEMETRY_LOG
from millwatch.session import build_session
from millwatch.sources.database import Database
from millwatch.sources.logs import KafkaTopic, stream_json_lines
from millwatch.sources.parquet_table import ParquetTable
from millwatch.sources.reporting import ReportingSchema
from millwatch.sources.tables import read_table, stream_payloads, stream_table
from millwatch.sources.warehouse import Warehouse
from millwatch.streaming import ledgers, monitors, transport, windows
from millwatch.streaming.processor import DEFAULT_OUTPUTS, OUTPUTS, Processor, preview
from millwatch.streaming.runner import StreamRunner, supervise
from millwatch.vocabulary import TELEMETRY_TOPICS

PASSWORD_VARIABLE = "MILLWATCH_JDBC_PASSWORD"

MONITORS = {
    "latest-state": monitors.start_latest_state,
    "error-risk": monitors.start_error_risk,
    "overheating": monitors.start_overheating,
    "silences": monitors.start_silences,
    "downtime": ledgers.start_downtime_counters,
    "quality": ledgers.start_quality_scores,
    "closing-windows": windows.start_closing_windows,
    "distinct-readings": transport.start_deduplication,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.command(options)


def list_jobs(options: argparse.Namespace) -> None:
    """List the built-in jobs."""
    for area in AREAS:
        print(f"{area}:")
        for name, job in jobs_of(area).items():
            print(f"  {name:32}{_docstring_summary(job)}")


def run_job(options: argparse.Namespace) -> None:
    """Run a built-in job and show or write its result."""
    job = all_jobs()[options.job]
    job_params = inspect.signature(job).parameters
    cli_args = {
        name: vars(options)[name]
        for name in ("target", "start", "end", "cutoff", "max_files")
    }
    cli_args |= {
        "days": DateRange(*options.days) if options.days else None,
        "database": _build_database(options),
    }
    cli_args = {name: value for name, value in cli_args.items() if value is not None}
    if unsupported_args := cli_args.keys() - job_params.keys():
        raise SystemExit(
            f"{options.job} takes no {', '.join(sorted(unsupported_args))}"
        )
    as_of = options.as_of or datetime.now(timezone.utc)
    end = options.end or as_of
    time_defaults = {
        "as_of": as_of,
        "start": end - DASHBOARD_PERIOD,
        "end": end,
        "cutoff": as_of - HOLDOUT_PERIOD,
    }
    job_kwargs = {
        name: value
        for name, value in (time_defaults | cli_args).items()
        if name in job_params
    }
    _write_or_show(job(_get_spark_session(), options.data, **job_kwargs), options)


def query_views(options: argparse.Namespace) -> None:
    """Run SQL over the four stored tables and the six reporting views."""
    spark = _get_spark_session()
    ReportingSchema(spark, options.data, options.as_of)
    _write_or_show(spark.sql(options.statement), options)


def check_health(options: argparse.Namespace) -> None:
    """Exit with an error if there are no recent metrics, for use by a scheduler or health probe."""
    freshness = data_freshness(
        read_table(_get_spark_session(), options.data, METRICS), options.as_of
    ).first()
    if not freshness.is_flowing:
        raise SystemExit("no recent metrics")
    print(f"{freshness.recent_rows} recent machine windows")


def process(options: argparse.Namespace) -> None:
    """Process the raw log into the metrics, scrap, alerts and KPI tables."""
    log_df = _read_telemetry_stream(options)
    with _stop_on_signal() as stop_event:
        if options.dry_run:
            supervise(preview(log_df, options.live), stop=stop_event)
            return
        limits = AlertLimits(
            **{limit.name: vars(options)[limit.name] for limit in fields(AlertLimits)}
        )
        Processor(_build_stream_runner(options), _build_database(options), limits).run(
            log_df, options.outputs, stop_event
        )


def land(options: argparse.Namespace) -> None:
    """Archive the raw log as typed readings partitioned by day."""
    with _stop_on_signal() as stop_event:
        supervise(
            transport.start_landing(
                _build_stream_runner(options), _read_telemetry_stream(options)
            ),
            stop=stop_event,
        )


def monitor(options: argparse.Namespace) -> None:
    """Stream the raw log directly into fleet monitoring tables."""
    readings_df = to_readings_schema(
        parse_telemetry(_read_telemetry_stream(options), [*LOG_POSITION, "logged_at"])
    )
    with _stop_on_signal() as stop_event:
        runner = _build_stream_runner(options)
        supervise(
            *[
                MONITORS[name](runner, readings_df)
                for name in dict.fromkeys(options.monitors)
            ],
            stop=stop_event,
        )


def intake(options: argparse.Namespace) -> None:
    """Ingest JSON Lines files into the telemetry log, assigning each line a unique log position."""
    messages_df = stream_json_lines(
        _get_spark_session(), options.json_lines, options.max_per_batch
    )
    with _stop_on_signal() as stop_event:
        supervise(
            transport.start_ingestion(
                _build_stream_runner(options), messages_df, _build_kafka_topic(options)
            ),
            stop=stop_event,
        )


def bridge(options: argparse.Namespace) -> None:
    """Forward captured broker messages to the telemetry log and track message statistics."""
    runner = _build_stream_runner(options)
    messages_df = stream_table(
        _get_spark_session(), options.data, BROKER_MESSAGES, options.max_per_batch
    )
    with _stop_on_signal() as stop_event:
        bridge_stream = transport.start_bridge(
            runner, messages_df, options.topic_filter, _build_kafka_topic(options)
        )
        supervise(
            bridge_stream,
            transport.start_bridge_statistics(
                runner, messages_df, options.topic_filter
            ),
            stop=stop_event,
        )


def import_tables(options: argparse.Namespace) -> None:
    """Import the four stored tables from an existing database so that every report can run on them."""
    Warehouse.at(_get_spark_session(), options.target).import_tables(
        _build_database(options)
    )


def compact(options: argparse.Namespace) -> None:
    """Compact a table to one version per day and list unused directories. The table must have no active writers."""
    table = ParquetTable(_get_spark_session(), options.table)
    table.compact()
    for folder in table.unused_folders():
        print(folder)


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _build_database(options: argparse.Namespace) -> Database | None:
    if not options.jdbc_url:
        return None
    return Database(
        options.jdbc_url,
        options.jdbc_user,
        os.environ.get(PASSWORD_VARIABLE),
        options.jdbc_connections,
    )


def _build_stream_runner(options: argparse.Namespace) -> StreamRunner:
    if not options.target:
        raise SystemExit("--target is required")
    return StreamRunner(
        Warehouse.at(_get_spark_session(), options.target), options.live
    )


def _build_kafka_topic(options: argparse.Namespace) -> KafkaTopic | None:
    return (
        KafkaTopic(options.bootstrap_servers, options.topic)
        if options.bootstrap_servers
        else None
    )


def _read_telemetry_stream(options: argparse.Namespace) -> DataFrame:
    if kafka_topic := _build_kafka_topic(options):
        return kafka_topic.stream(_get_spark_session(), options.max_per_batch)
    return stream_payloads(
        _get_spark_session(), options.data, TELEMETRY_LOG, options.max_per_batch
    )


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.show)


@contextmanager
def _stop_on_signal() -> Iterator[threading.Event]:
    """Yield an event that is set on SIGINT or SIGTERM, so streams can finish pending writes before shutting down."""
    stop_event = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _docstring_summary(function) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    timestamp_kwargs = {"type": datetime.fromisoformat, "metavar": "TIME"}

    table_args = argparse.ArgumentParser(add_help=False)
    table_args.add_argument("--data", required=True, help="folder of the input tables")
    table_args.add_argument(
        "--as-of",
        **timestamp_kwargs,
        help="ISO time to look back from, UTC if it has no offset; default now",
    )

    output_args = argparse.ArgumentParser(add_help=False, parents=[table_args])
    output_args.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    output_args.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to show"
    )

    stream_args = argparse.ArgumentParser(add_help=False)
    stream_args.add_argument(
        "--target", help="folder for tables and checkpoints; use it again to resume"
    )
    stream_args.add_argument(
        "--live",
        action="store_true",
        help="keep running instead of ending with the input",
    )
    stream_args.add_argument(
        "--topic", default=KafkaTopic.name, help="Kafka topic of the telemetry log"
    )
    stream_args.add_argument(
        "--max-per-batch",
        type=int,
        metavar="N",
        help="most files, or Kafka records, per batch",
    )

    source_args = argparse.ArgumentParser(add_help=False)
    source_group = source_args.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help="folder that holds telemetry_log.parquet")
    source_group.add_argument("--bootstrap-servers", help="Kafka brokers to read from")

    jdbc_args = argparse.ArgumentParser(add_help=False)
    jdbc_args.add_argument(
        "--jdbc-user",
        help=f"database user, whose password is read from {PASSWORD_VARIABLE}",
    )
    jdbc_args.add_argument(
        "--jdbc-connections",
        type=int,
        default=Database.connections,
        metavar="N",
        help="most at a time",
    )

    parser = argparse.ArgumentParser(prog="millwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=parents,
            help=_docstring_summary(command),
            description=_docstring_summary(command),
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("list", list_jobs)

    run_parser = add_command("run", run_job, output_args, jdbc_args)
    run_parser.add_argument("job", choices=all_jobs(), metavar="JOB")
    run_parser.add_argument("--target", help="folder for what the job writes")
    run_parser.add_argument(
        "--start",
        **timestamp_kwargs,
        help="start of a dashboard range; default two hours before its end",
    )
    run_parser.add_argument(
        "--end", **timestamp_kwargs, help="end of a dashboard range; default --as-of"
    )
    run_parser.add_argument(
        "--cutoff",
        **timestamp_kwargs,
        help="end of a model's training data; default a day before --as-of",
    )
    run_parser.add_argument(
        "--days",
        type=date.fromisoformat,
        nargs=2,
        metavar=("FIRST", "LAST"),
        help="rebuild only these UTC days",
    )
    run_parser.add_argument("--jdbc-url", help="database for the job to load")
    run_parser.add_argument(
        "--max-files", type=int, metavar="N", help="most input files per micro-batch"
    )

    add_command("sql", query_views, output_args).add_argument("statement")
    add_command("health", check_health, table_args)

    process_parser = add_command(
        "process", process, source_args, stream_args, jdbc_args
    )
    process_parser.add_argument(
        "--outputs", nargs="+", choices=OUTPUTS, default=DEFAULT_OUTPUTS
    )
    process_parser.add_argument(
        "--jdbc-url", help="also load every batch into this database"
    )
    process_parser.add_argument(
        "--dry-run", action="store_true", help="print parsed readings and write nothing"
    )
    for limit in fields(AlertLimits):
        flag = f"--{limit.name.replace('_', '-')}"
        process_parser.add_argument(
            flag,
            type=float,
            default=limit.default,
            metavar="X",
            help="default %(default)s",
        )

    add_command("land", land, source_args, stream_args)
    add_command("monitor", monitor, source_args, stream_args).add_argument(
        "monitors", nargs="+", choices=MONITORS
    )

    forwarding_args = argparse.ArgumentParser(add_help=False, parents=[stream_args])
    forwarding_args.add_argument(
        "--bootstrap-servers",
        help="forward to these Kafka brokers instead of to the target",
    )
    intake_parser = add_command("intake", intake, forwarding_args)
    intake_parser.add_argument(
        "--json-lines", required=True, help="folder of files with one message per line"
    )
    bridge_parser = add_command("bridge", bridge, forwarding_args)
    bridge_parser.add_argument(
        "--data", required=True, help="folder that holds broker_messages.parquet"
    )
    bridge_parser.add_argument(
        "--topic-filter",
        default=TELEMETRY_TOPICS,
        help="MQTT filter of the topics to forward",
    )

    import_parser = add_command("import", import_tables, jdbc_args)
    import_parser.add_argument(
        "--jdbc-url", required=True, help="database to copy from"
    )
    import_parser.add_argument("--target", required=True, help="folder for the tables")

    add_command("compact", compact).add_argument("table", help="folder of the table")
    return parser
