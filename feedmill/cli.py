"""Command-line interface. Run with ``python -m feedmill <job> ...`` or through ``spark-submit``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from feedmill.formats import ALL_OUTPUT_FORMATS, Target
from feedmill.functions.times import ISO_DATE
from feedmill.messages import COMPLETION_TOPIC, RECORD_TOPIC
from feedmill.plans.custom.csv_convert import convert_csv_files, import_spreadsheets
from feedmill.plans.custom.json_load import load_json_files
from feedmill.plans.engagement.daily import run_daily
from feedmill.plans.engagement.incremental import IncrementalLoad
from feedmill.plans.engagement.load import EngagementLoad
from feedmill.plans.engagement.replay import replay_quarantine
from feedmill.plans.outputs.recovery import recover_stopped_runs
from feedmill.plans.outputs.retention import find_removable_files, find_superseded_files
from feedmill.plans.quakes.convert import convert_files
from feedmill.plans.quakes.samples import SAMPLE_PERCENTS, write_samples
from feedmill.plans.telemetry import export, replay, synthetic
from feedmill.plans.telemetry.compaction import compact_vehicle_files
from feedmill.plans.telemetry.split import TelemetrySplit
from feedmill.plans.telemetry.strict import read_strictly
from feedmill.schemas import Schema, read_avro_schema
from feedmill.schemas.engagement import ENGAGEMENT
from feedmill.schemas.telemetry import VEHICLE
from feedmill.session import build_session
from feedmill.sinks.datasets import write_parquet
from feedmill.sinks.objects import resolve_bucket_path, upload_files
from feedmill.sinks.topics import open_topic_sink
from feedmill.sources.lines import create_landing_table, read_lines, stream_lines
from feedmill.sources.listing import list_inputs
from feedmill.storage import escape_glob, require_path
from feedmill.streaming.announced_files import start_file_loader
from feedmill.streaming.engagement import start_load
from feedmill.streaming.synthetic import start_feed, read_rate_stream
from feedmill.streaming.telemetry import start_split

# Exit code for a job that completed but had to skip entire files.
SOME_FILES_FAILED = 3

_QUERY_PACKAGES = (
    "plans.quakes",
    "plans.engagement",
    "plans.telemetry",
    "plans.outputs",
    "plans.deliveries",
    "plans.custom",
    "streaming",
)

Option = tuple[str, dict[str, Any]]
Handler = Callable[[SparkSession, argparse.Namespace], int | None]
_COMMANDS: list[tuple[Handler, Sequence[Option]]] = []


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(
        prog="feedmill", description="Schema-driven ingestion on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for handler, options in _COMMANDS:
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(handler=handler)
        for name, kwargs in options:
            subparser.add_argument(name, **kwargs)
    args = parser.parse_args(argv)
    try:
        return args.handler(spark or build_session(), args) or 0
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        print(f"feedmill: {error}", file=sys.stderr)
        return 1


def get_table_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries that run on a directory of landing tables, keyed by name."""
    modules = [
        importlib.import_module(f"feedmill.{package}.queries")
        for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _option(name: str, help_text: str, **kwargs: Any) -> Option:
    return name, {"help": help_text, **kwargs}


def _command(*options: Option) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS.append((handler, options))
        return handler

    return register


def _target(text: str) -> Target:
    file_format, _, codec = text.partition(":")
    try:
        return Target(file_format, codec)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _schema(
    spark: SparkSession, args: argparse.Namespace, default_schema: Schema
) -> Schema:
    return read_avro_schema(spark, args.schema) if args.schema else default_schema


def _build_engagement_load(
    spark: SparkSession, args: argparse.Namespace
) -> EngagementLoad:
    schema = _schema(spark, args, ENGAGEMENT)
    return EngagementLoad(
        args.output,
        args.quarantine,
        schema,
        args.zone,
        getattr(args, "fail_on_violation", False),
    )


def _report_failures(failures_df: DataFrame) -> int:
    exit_code = 0
    for row in failures_df.toLocalIterator():
        print("failed:", *row)
        exit_code = SOME_FILES_FAILED
    return exit_code


_FILES = _option("files", "input files, folders or patterns", nargs="+")
_WATCH_FOLDER = _option("folder", "the folder in which JSON-lines files appear")
_RECORDS = _option("records", "a Parquet table of typed telemetry records")
_OUTPUT = _option("--output", "where to write", required=True)
_QUARANTINE = _option(
    "--quarantine", "where to write the lines that are set aside", required=True
)
_REQUIRED_SCHEMA = _option("--schema", "an Avro schema file", required=True)
_SCHEMA_OVERRIDE = _option(
    "--schema", "an Avro schema file, instead of the built-in schema"
)
_ZONE = _option("--zone", "the time zone of the input's clock times", default="UTC")
_TOPICS = _option(
    "--topics",
    "kafka://host:port, or a folder that stands in for a broker",
    required=True,
)
_TRIGGER_INTERVAL = _option(
    "--every",
    "keep running, with a batch every interval such as '1 minute'; else catch up and stop",
)
_SEED = _option("--seed", "fixes the random draws", type=int, default=42)
_DATE_FORMAT = _option(
    "--date-format", "how dates are written, with %%Y, %%m and %%d", default=ISO_DATE
)
_MULTI_LINE = _option(
    "--multi-line", "allow line breaks inside quoted cells", action="store_true"
)
_OUTPUT_FOLDER = _option("folder", "the folder that the runs wrote to")
_STRICT = _option(
    "--fail-on-violation", "fail on a line that breaks the schema", action="store_true"
)


@_command(
    _FILES,
    _OUTPUT,
    _option(
        "--target",
        "format:codec, repeatable; all seven by default",
        type=_target,
        action="append",
    ),
    *(_ZONE, _DATE_FORMAT, _MULTI_LINE),
)
def convert_quakes(spark: SparkSession, args: argparse.Namespace) -> int:
    """Convert earthquake CSV files to Avro and Parquet. Conversion is all-or-nothing per file."""
    read_options = args.zone, args.date_format, args.multi_line
    conversion = convert_files(
        spark, args.files, args.output, args.target or ALL_OUTPUT_FORMATS, *read_options
    )
    return _report_failures(conversion.failed())


@_command(
    _FILES,
    _OUTPUT,
    _option(
        "--percent",
        "repeatable; 1, 10, 25 and 50 by default",
        type=int,
        action="append",
    ),
    _SEED,
)
def sample_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write random samples of CSV files."""
    lines = create_landing_table(spark, args.files, short_names=True)
    write_samples(lines, args.output, args.percent or SAMPLE_PERCENTS, args.seed)


@_command(
    *(_FILES, _REQUIRED_SCHEMA, _OUTPUT, _QUARANTINE, _ZONE, _DATE_FORMAT, _MULTI_LINE),
    _option("--target", "format:codec", type=_target, required=True),
)
def convert_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert CSV files using a custom schema."""
    read_options = args.zone, args.date_format, args.multi_line
    convert_csv_files(
        spark,
        args.files,
        args.schema,
        {args.target: args.output},
        args.quarantine,
        *read_options,
    )


@_command(_FILES, _REQUIRED_SCHEMA, _DATE_FORMAT, _OUTPUT, _QUARANTINE, _ZONE)
def import_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import spreadsheet CSVs to Parquet with native time-of-day types, handling multiline cells and null markers."""
    schema = read_avro_schema(spark, args.schema)
    import_spreadsheets(
        spark,
        args.files,
        schema,
        args.date_format,
        args.output,
        args.quarantine,
        args.zone,
    )


@_command(
    _FILES,
    _REQUIRED_SCHEMA,
    _option("--codec", "null, deflate or snappy", default="deflate"),
    _OUTPUT,
    _QUARANTINE,
)
def load_json(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load JSON-lines files to Avro using a custom schema."""
    load_json_files(
        spark, args.files, args.schema, args.output, args.quarantine, args.codec
    )


@_command(_FILES, _OUTPUT, _QUARANTINE, _SCHEMA_OVERRIDE, _ZONE, _STRICT)
def load_engagement(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load engagement JSON lines to Avro, overwriting the previous load."""
    _build_engagement_load(spark, args).load_files(spark, args.files)


@_command(
    *(_FILES, _OUTPUT, _QUARANTINE, _SCHEMA_OVERRIDE, _ZONE, _STRICT, _TOPICS),
    _option("--topic", "the topic of the completion message", default=COMPLETION_TOPIC),
    _option(
        "--retry-minutes",
        "the wait before a failed step is retried",
        type=float,
        default=5,
    ),
)
def daily_engagement(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load engagement JSON lines and publish a completion message, retrying a failed step once."""
    load = _build_engagement_load(spark, args)
    topic_sink = open_topic_sink(args.topics)
    delay = timedelta(minutes=args.retry_minutes)
    run_daily(
        spark,
        lambda: read_lines(spark, args.files),
        load,
        topic_sink,
        args.topic,
        retry_delay=delay,
    )


@_command(_FILES, _OUTPUT, _SCHEMA_OVERRIDE, _ZONE)
def add_engagement(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally load unprocessed engagement lines into a dataset partitioned by day."""
    IncrementalLoad(
        spark, args.output, _schema(spark, args, ENGAGEMENT), args.zone
    ).run(create_landing_table(spark, args.files))


@_command(_OUTPUT, _QUARANTINE, _SCHEMA_OVERRIDE, _ZONE)
def replay_engagement(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replay repairable quarantined lines into the engagement dataset."""
    replay_quarantine(spark, _build_engagement_load(spark, args))


@_command(_WATCH_FOLDER, _OUTPUT, _TOPICS, _SCHEMA_OVERRIDE, _ZONE, _TRIGGER_INTERVAL)
def watch_engagement(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load engagement files as they arrive."""
    lines = stream_lines(spark, args.folder)
    schema = _schema(spark, args, ENGAGEMENT)
    start_load(
        lines, args.output, open_topic_sink(args.topics), schema, args.zone, args.every
    ).awaitTermination()


@_command(
    *(_FILES, _OUTPUT, _TOPICS, _SCHEMA_OVERRIDE),
    _option(
        "--by-line",
        "set aside only the bad lines, not their whole files",
        action="store_true",
    ),
)
def split_telemetry(spark: SparkSession, args: argparse.Namespace) -> int:
    """Split telemetry files into vehicle Avro and implement Parquet, and publish output file notifications."""
    split = TelemetrySplit(args.output, vehicle_schema=_schema(spark, args, VEHICLE))
    split.run_on_files(
        spark, args.files, open_topic_sink(args.topics), whole_files=not args.by_line
    )
    return 0 if args.by_line else _report_failures(split.failed_files(spark))


@_command(_FILES, _OUTPUT)
def scan_telemetry(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert telemetry files to typed Parquet rows, failing on the first invalid line."""
    write_parquet(read_strictly(spark, args.files), args.output)


@_command(
    _OUTPUT_FOLDER,
    _option("--stamp", "the stamp of the split's run", required=True),
    _SCHEMA_OVERRIDE,
)
def replay_telemetry(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replay lines quarantined for string-encoded numbers into the outputs of a --by-line split."""
    replay.replay_quarantine(
        spark, TelemetrySplit(args.folder, args.stamp, _schema(spark, args, VEHICLE))
    )


@_command(_OUTPUT_FOLDER, _OUTPUT, _TOPICS, _TRIGGER_INTERVAL)
def follow_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Consume file notifications and load each telemetry file into downstream tables once."""
    messages = open_topic_sink(args.topics).follow(spark)
    start_file_loader(
        messages, args.folder, args.output, every=args.every
    ).awaitTermination()


@_command(_OUTPUT_FOLDER, _TOPICS)
def recover(spark: SparkSession, args: argparse.Namespace) -> int:
    """Publish pending messages from interrupted runs and list their incomplete datasets."""
    topic_sink = open_topic_sink(args.topics)
    recovery = recover_stopped_runs(
        spark, args.folder, topic_sink.received(spark), topic_sink
    )
    return _report_failures(recovery.incomplete.select("dataset", "problem"))


@_command(
    _OUTPUT_FOLDER,
    _option(
        "--before", "a UTC date or time", type=datetime.fromisoformat, required=True
    ),
)
def list_removable(spark: SparkSession, args: argparse.Namespace) -> None:
    """List expired, orphaned and superseded files from previous runs without deleting them."""
    listing_df = list_inputs(spark, escape_glob(args.folder)).filter("NOT is_hidden")
    for files_df in (
        find_removable_files(listing_df, args.before),
        find_superseded_files(spark, args.folder, args.before),
    ):
        for row in files_df.toLocalIterator():
            print(row.file_path)


@_command(_WATCH_FOLDER, _OUTPUT, _TOPICS, _SCHEMA_OVERRIDE, _TRIGGER_INTERVAL)
def watch_telemetry(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split telemetry files as they arrive."""
    lines = stream_lines(spark, args.folder)
    schema = _schema(spark, args, VEHICLE)
    start_split(
        lines, args.output, open_topic_sink(args.topics), schema, args.every
    ).awaitTermination()


@_command(
    _FILES,
    _OUTPUT,
    _SCHEMA_OVERRIDE,
    _option("--file-megabytes", "the size to aim for", type=int, default=256),
)
def compact_vehicles(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact vehicle Avro datasets into Parquet, partitioned by day."""
    compact_vehicle_files(
        spark,
        args.files,
        args.output,
        args.file_megabytes << 20,
        _schema(spark, args, VEHICLE),
    )


@_command(_RECORDS, _OUTPUT)
def export_telemetry(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write typed telemetry records as JSON-lines files."""
    export.export_json_lines(spark.read.parquet(args.records), args.output)


@_command(
    _RECORDS, _TOPICS, _option("--topic", "the topic to send to", default=RECORD_TOPIC)
)
def publish_telemetry(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish typed telemetry records to a topic as JSON messages."""
    export.publish_records(
        spark.read.parquet(args.records), open_topic_sink(args.topics), args.topic
    )


@_command(
    _FILES,
    _option(
        "--store",
        "the endpoint of an S3-compatible store, or a folder that stands in for one",
        required=True,
    ),
    _option("--bucket", "the bucket to write to", required=True),
)
def upload(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upload text files unchanged to a bucket and list the uploaded objects."""
    for row in upload_files(
        spark, args.files, args.store, args.bucket
    ).toLocalIterator():
        print(*row)


_DESTINATION = (
    _option(
        "--output", "a folder for JSON-lines files, or with --bucket their name in it"
    ),
    _option("--store", "the address of the store that holds --bucket"),
    _option("--bucket", "write into this bucket"),
    _option(
        "--topics",
        "send messages instead: kafka://host:port, or a folder that stands in for a broker",
    ),
    _option("--topic", "the topic to send to", default=RECORD_TOPIC),
)


def _build_destination(
    spark: SparkSession, args: argparse.Namespace
) -> synthetic.Destination:
    if args.topics:
        return synthetic.TopicDestination(open_topic_sink(args.topics), args.topic)
    output = require_path(args.output)
    return synthetic.FileDestination(
        f"{resolve_bucket_path(spark, args.store, args.bucket)}/{output}"
        if args.bucket
        else output
    )


@_command(_option("count", "how many records to make", type=int), _SEED, *_DESTINATION)
def generate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Generate a reproducible telemetry feed for load tests."""
    synthetic.generate_feed(
        spark, args.count, _build_destination(spark, args), args.seed
    )


@_command(
    _option("per_second", "how many records to make each second", type=int),
    _option(
        "--state",
        "a folder from which the numbering goes on after a stop",
        required=True,
    ),
    *(_SEED, *_DESTINATION),
)
def generate_endless(spark: SparkSession, args: argparse.Namespace) -> None:
    """Generate an unbounded, fixed-rate telemetry stream for load tests."""
    rate_df = read_rate_stream(spark, args.per_second)
    start_feed(
        rate_df,
        args.state,
        _build_destination(spark, args),
        args.seed,
        every="5 seconds",
    ).awaitTermination()


@_command(
    _FILES,
    _OUTPUT,
    _option("--full-paths", "name the files by their whole paths", action="store_true"),
)
def land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest text files into a landing table of numbered lines."""
    write_parquet(
        create_landing_table(spark, args.files, short_names=not args.full_paths),
        args.output,
    )


@_command(
    _option("name", "the query to run; leave it out to list them all", nargs="?"),
    _option("--tables", "the folder of landing tables"),
    _option(
        "--output",
        "write the result here as Parquet, instead of showing its first rows",
    ),
)
def query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a job or report on a directory of landing tables."""
    queries = get_table_queries()
    if args.name not in queries:
        for name, function in sorted(queries.items()):
            print(f"{name}: {inspect.getdoc(function)}")
        return 2 if args.name else 0
    result_df = queries[args.name](spark, require_path(args.tables, "tables folder"))
    if args.output:
        write_parquet(result_df, args.output)
    else:
        result_df.show(truncate=60)
    return 0
