"""Command-line interface for the jobs. Run ``python -m zonewatt COMMAND`` or ``spark-submit``."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from zonewatt.errors import ZonewattError
from zonewatt.functions.times import as_date
from zonewatt.jobs.nightly import JOBS, NightlyRun
from zonewatt.jobs.predict import predict_day
from zonewatt.jobs.split import split_weather
from zonewatt.jobs.train import DEFAULT_MODEL_PATH, train_from_files
from zonewatt.jobs.weather import Provider, backfill, refresh_period
from zonewatt.operators.weather_requests import DEFAULT_MONTH, DEFAULT_YEAR
from zonewatt.plans.catalog import discover_queries
from zonewatt.reporting import log
from zonewatt.schemas import (
    ARCHIVE_SCHEMA,
    OBSERVATION_SCHEMA,
    RAW_LOAD_SCHEMA,
    RAW_TIME_COLUMN,
)
from zonewatt.session import build_session
from zonewatt.sources.csv_files import scan_load_files
from zonewatt.sources.zone_map import read_zones
from zonewatt.streaming.base import read_feed
from zonewatt.streaming.load import (
    DailyLoad,
    LoadIngest,
    ModelUpdater,
    ReportingSessions,
)
from zonewatt.streaming.weather import PeriodRouter, WeatherWindows

# Streaming jobs whose only input is their source stream, as (job class, source schema).
STREAMS = {
    "ingest": (LoadIngest, RAW_LOAD_SCHEMA),
    "model": (ModelUpdater, RAW_LOAD_SCHEMA),
    "daily-load": (DailyLoad, RAW_LOAD_SCHEMA),
    "sessions": (ReportingSessions, RAW_LOAD_SCHEMA),
    "weather-periods": (PeriodRouter, ARCHIVE_SCHEMA),
    "weather-windows": (WeatherWindows, OBSERVATION_SCHEMA),
}


def _build_provider(spark: SparkSession, args: Namespace) -> Provider:
    return Provider(
        spark.read.parquet(args.observations), read_zones(spark, args.zone_map)
    )


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train the baseline model from CSV load exports."""
    train_from_files(
        spark, args.load, args.model, args.skip_incomplete, args.time_format
    )


def _predict(spark: SparkSession, args: Namespace) -> None:
    """Write the hourly forecast for one date."""
    zones = (
        list(filter(None, map(str.strip, args.zones.split(","))))
        if args.zones
        else None
    )
    predict_day(spark, args.date, args.model, zones, args.out)


def _download(spark: SparkSession, args: Namespace) -> None:
    """Backfill weather for every zone over the date range of the load data."""
    raw_df = None
    if not (args.start and args.end):
        scan = scan_load_files(
            spark, args.load, args.skip_incomplete, required=[RAW_TIME_COLUMN]
        )
        raw_df = scan.report_beside(args.out).records()
    backfill(
        _build_provider(spark, args),
        raw_df,
        args.out,
        args.start,
        args.end,
        args.time_format,
    )


def _split(spark: SparkSession, args: Namespace) -> None:
    """Split a weather CSV into one output per calendar period."""
    options = {"multiline": args.multiline, "time_formats": args.time_format}
    split_weather(spark, args.weather, args.folder, args.overwrite, **options)


def _renew(spark: SparkSession, args: Namespace) -> None:
    """Refetch one month of weather and overwrite that period in the split output."""
    refresh_period(_build_provider(spark, args), args.folder, args.year, args.month)


def _run_nightly(spark: SparkSession, args: Namespace) -> None:
    """Run all five jobs in one output folder, skipping those already completed for this date."""
    scan = scan_load_files(spark, args.load, args.skip_incomplete)
    raw_df = scan.report_beside(f"{args.folder}/load").records()
    provider = _build_provider(spark, args)
    pipeline = NightlyRun(
        spark, raw_df, provider, args.date, args.folder, time_formats=args.time_format
    )
    pipeline.run(args.only).show()


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job on the Parquet files that arrive in a folder."""
    job_class, schema = STREAMS[args.job]
    stream_df = read_feed(spark, args.inbox, schema)
    job_class(spark, args.folder).start(stream_df, every=args.every).awaitTermination()


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query against a folder containing the standard tables."""
    result = discover_queries()[args.name](spark, args.tables)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show()


def _build_parser() -> ArgumentParser:
    load, times, model, provider, date, folder = (
        ArgumentParser(add_help=False) for _ in range(6)
    )
    load.add_argument(
        "--load", required=True, help="glob pattern of the CSV load exports"
    )
    load.add_argument(
        "--skip-incomplete", action="store_true", help="skip files lacking a column"
    )
    times.add_argument(
        "--time-format",
        action="append",
        default=[],
        help='also accept times in this pattern, such as "M/d/yyyy H:mm"; may be repeated',
    )
    model.add_argument(
        "--model", default=DEFAULT_MODEL_PATH, help="where the model is stored"
    )
    provider.add_argument(
        "--zone-map", required=True, help="JSON object of zone to [lat, lon]"
    )
    provider.add_argument(
        "--observations", required=True, help="Parquet table of observations"
    )
    date.add_argument(
        "--date", required=True, type=as_date, help="the date to forecast"
    )
    folder.add_argument("--folder", required=True, help="where the outputs go")

    parser = ArgumentParser(prog="zonewatt", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("train", _train, load, times, model)

    predict = add_command("predict", _predict, date, model)
    predict.add_argument(
        "--zones", help="zones joined by commas; all zones if left out"
    )
    predict.add_argument("--out", help="output path instead of predictions/MM-DD.csv")

    download = add_command("download", _download, load, times, provider)
    download.add_argument("--out", default="weather/hourly.csv", help="output path")
    download.add_argument(
        "--start", type=as_date, help="first date instead of the load's"
    )
    download.add_argument("--end", type=as_date, help="last date instead of the load's")

    split = add_command("split", _split, times, folder)
    split.add_argument(
        "--weather", required=True, help="the CSV file or folder to split"
    )
    split.add_argument(
        "--overwrite", action="store_true", help="also clear periods without rows"
    )
    split.add_argument(
        "--multiline", action="store_true", help="allow line breaks inside quotes"
    )

    renew = add_command("renew", _renew, provider, folder)
    renew.add_argument("--year", type=int, default=DEFAULT_YEAR)
    renew.add_argument("--month", type=int, default=DEFAULT_MONTH, choices=range(1, 13))

    nightly = add_command("nightly", _run_nightly, load, times, provider, date, folder)
    nightly.add_argument("--only", choices=JOBS, help="run just this job")

    stream = add_command("stream", _run_stream, folder)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="folder in which the feed's files arrive"
    )
    stream.add_argument(
        "--every", help='keep running at an interval such as "10 minutes"'
    )

    query = add_command("query", _run_query)
    query.add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME", help="%(choices)s"
    )
    query.add_argument("--tables", required=True, help="folder of the Parquet tables")
    query.add_argument(
        "--out", help="new Parquet folder for the result; else it is previewed"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the process exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(spark or build_session(), args)
    except ZonewattError as error:
        log.error("%s", error)
        return 1
    return 0
