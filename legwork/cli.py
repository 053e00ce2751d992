"""Command-line interface. Each job is a function whose parameters define its CLI arguments."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from legwork.errors import LegworkError
from legwork.ml import validation
from legwork.ml.variants import VARIANTS
from legwork.operators.airports import DEFAULT_MIN_FLIGHTS
from legwork.operators.reports import query_flights
from legwork.plans import (
    etl,
    export,
    features,
    incremental,
    layout,
    publishing,
    rebuild,
    reconciliation,
    scoring,
    training,
    verification,
)
from legwork.plans.serving import PAGE_SIZE, Dashboard
from legwork.schemas import LAST_TRAINING_YEAR, TEST_YEAR
from legwork.session import build_session
from legwork.sources import archives
from legwork.sources.airports import (
    read_airport_coords,
    read_airport_dim,
    read_hub_zones,
)
from legwork.sources.store import ServingStore
from legwork.sources.tables import create_small_dataframe
from legwork.streaming import common, flights, matching, weather
from legwork.streaming.scoring import stream_score_requests

log = logging.getLogger("legwork")

JobFunction = Callable[..., DataFrame | None]
ModelType = Literal["pre_departure", "post_departure"]
MissingStrategy = Literal["skip", "fill"]

JOBS: dict[str, JobFunction] = {}


def job(function: JobFunction) -> JobFunction:
    """Register a function as a CLI subcommand named after it."""
    JOBS[function.__name__.replace("_", "-")] = function
    return function


@job
def unpack(spark: SparkSession, deliveries: str, csv_folder: str) -> DataFrame:
    """Unpack a folder of flight archives into CSV files and list the skipped archives."""
    outcomes = archives.unpack_archives(
        archives.read_archives(spark, deliveries), csv_folder
    )
    return outcomes.filter(outcomes["member"].isNull())


@job
def clean_flights(
    spark: SparkSession, csv_folder: str, processed: str, multi_line: bool = False
) -> None:
    """Clean a folder of flight CSV files and write the flights_clean table."""
    etl.clean_flight_files(spark, csv_folder, processed, multi_line)


@job
def clean_weather(
    spark: SparkSession,
    csv_folder: str,
    processed: str,
    airports: str | None = None,
    multi_line: bool = False,
) -> None:
    """Clean a folder of weather CSV files and write the weather_clean table."""
    etl.clean_weather_files(spark, csv_folder, processed, airports, multi_line)


@job
def run_etl(
    spark: SparkSession, raw: str, processed: str, multi_line: bool = False
) -> None:
    """Run the flight and weather cleaning jobs on a raw data folder."""
    etl.run_etl(spark, raw, processed, multi_line)


@job
def load_new_months(spark: SparkSession, csv_folder: str, processed: str) -> None:
    """Incrementally load new flight files into flights_clean."""
    incremental.load_flight_files(spark, csv_folder, processed)


@job
def load_new_weather(
    spark: SparkSession, csv_folder: str, processed: str, airports: str | None = None
) -> None:
    """Incrementally load new weather files into weather_clean."""
    airport_dim = read_airport_dim(spark, airports) if airports else None
    incremental.load_weather_files(spark, csv_folder, airport_dim, processed)


@job
def reconcile_flights(spark: SparkSession, raw_table: str, processed: str) -> None:
    """Deduplicate a raw Parquet table to one current record per leg and quarantine the rest."""
    reconciliation.reconcile_flights(spark.read.parquet(raw_table), processed)


@job
def build_features(
    spark: SparkSession,
    processed: str,
    zones: str | None = None,
    through_year: int = LAST_TRAINING_YEAR,
) -> None:
    """Build the feature table from the cleaned flight and weather tables."""
    features.run_feature_job(
        spark, processed, read_hub_zones(spark, zones), through_year
    )


@job
def refresh_features(
    spark: SparkSession,
    processed: str,
    zones: str | None = None,
    through_year: int = LAST_TRAINING_YEAR,
) -> None:
    """Refresh the feature table with newly loaded flights."""
    features.refresh_features(
        spark, processed, read_hub_zones(spark, zones), through_year
    )


@job
def verify_tables(spark: SparkSession, processed: str) -> DataFrame:
    """Check that the four tables exist, and summarise them."""
    return verification.verify_tables(spark, processed)


@job
def sql(spark: SparkSession, processed: str, statement: str) -> DataFrame:
    """Run a SQL query on the feature table, exposed under the name flights."""
    return query_flights(features.read_features(spark, processed), statement)


@job
def publish_reports(spark: SparkSession, processed: str, results: str) -> None:
    """Write the eight JSON report documents."""
    publishing.publish_reports(spark, processed, results)


@job
def upsert_reports(spark: SparkSession, results: str, store: str) -> DataFrame:
    """Upsert the report documents into the serving store."""
    serving_store = ServingStore(spark, store)
    publishing.upsert_reports(serving_store, results)
    return serving_store.documents()


@job
def seed_store(spark: SparkSession, results: str, store: str) -> DataFrame:
    """Seed the serving store from the results folder if the store is empty."""
    serving_store = ServingStore(spark, store)
    publishing.seed_store(serving_store, results)
    return serving_store.documents()


@job
def show_report(spark: SparkSession, store: str, name: str) -> DataFrame:
    """Show a stored report."""
    return ServingStore(spark, store).load_report(name)


@job
def export_dashboard(spark: SparkSession, store: str, folder: str) -> None:
    """Export the stored reports in the dashboard's input format."""
    export.export_dashboard(ServingStore(spark, store), folder)


@job
def list_airports(
    spark: SparkSession,
    store: str,
    coordinates: str,
    limit: int = 50,
    min_flights: int = DEFAULT_MIN_FLIGHTS,
) -> DataFrame:
    """List the most delayed large airports in the store, with coordinates from a file."""
    coords = read_airport_coords(spark, coordinates)
    return (
        _create_dashboard(spark, store)
        .list_airports(coords, limit, min_flights)
        .orderBy("position")
    )


@job
def lookup_route(spark: SparkSession, store: str, origin: str, dest: str) -> DataFrame:
    """Look up a route in the store."""
    request = create_small_dataframe(
        spark, [(0, origin, dest)], "lookup_id long, origin string, dest string"
    )
    return _create_dashboard(spark, store).lookup_routes(request).drop("lookup_id")


@job
def search(
    spark: SparkSession, store: str, report: Literal["airports", "routes"], term: str
) -> DataFrame:
    """Search the stored airports by code or city, or the stored routes by label."""
    request = create_small_dataframe(spark, [[term]], "term string")
    return (
        _create_dashboard(spark, store)
        .search(report, request)
        .orderBy("position")
        .drop("term")
    )


@job
def rank_carriers(
    spark: SparkSession, store: str, mode: Literal["top", "bottom", "all"] = "top"
) -> DataFrame:
    """Rank the stored carriers by on-time performance."""
    return _create_dashboard(spark, store).rank_carriers(mode).orderBy("rank")


@job
def show_page(
    spark: SparkSession,
    store: str,
    report: Literal["airports", "carriers", "routes"],
    page: int = 1,
    by: str | None = None,
    size: int = PAGE_SIZE,
) -> DataFrame:
    """Show one page of a stored report, sorted by any of its columns."""
    return (
        _create_dashboard(spark, store).page(report, page, by, size).orderBy("position")
    )


@job
def train(
    spark: SparkSession,
    processed: str,
    models: str,
    only: ModelType | None = None,
    through_year: int = LAST_TRAINING_YEAR,
    test_year: int = TEST_YEAR,
    missing: MissingStrategy = "skip",
) -> DataFrame:
    """Train, save and evaluate the delay models."""
    variants = [variant for variant in VARIANTS if only in (None, variant.name)]
    return training.train_models(
        spark, processed, models, variants, through_year, test_year, missing
    )


@job
def evaluate(
    spark: SparkSession,
    processed: str,
    models: str,
    results: str,
    store: str,
    test_year: int = TEST_YEAR,
    missing: MissingStrategy = "skip",
) -> DataFrame:
    """Evaluate the saved models and store their metrics."""
    serving_store = ServingStore(spark, store)
    metrics = training.evaluate_saved_models(
        serving_store, processed, models, results, test_year, missing
    )
    return training.flat_metrics(metrics).drop("features", "top_features")


@job
def feature_importance(spark: SparkSession, models: str) -> DataFrame:
    """List the most important features of the saved classifiers."""
    return training.feature_importance(spark, models)


@job
def score_test_year(spark: SparkSession, processed: str) -> DataFrame:
    """Score every flight in the held-out year and show prediction errors by carrier."""
    path = f"{processed}/{layout.TEST_YEAR_PREDICTIONS}"
    return training.model_errors_by_carrier(
        training.score_test_year(spark, processed, path)
    )


@job
def backtest(spark: SparkSession, processed: str) -> DataFrame:
    """Backtest the pre-departure classifier year by year."""
    return validation.yearly_backtest(features.read_features(spark, processed))


@job
def tune(
    spark: SparkSession, processed: str, year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Tune the pre-departure classifier's tree depth and step size on a validation year."""
    return validation.tune_classifier(features.read_features(spark, processed), year)


@job
def score(
    spark: SparkSession,
    model: ModelType,
    requests: str,
    models: str,
    results: str,
    store: str,
    history_from: str | None = None,
) -> DataFrame:
    """Score and log a Parquet table of requests, with optional history from a processed folder."""
    requests_df = spark.read.parquet(requests)
    serving_store = ServingStore(spark, store)
    history = features.read_features(spark, history_from) if history_from else None
    return scoring.score_request_table(
        requests_df, model, models, results, serving_store, history
    )


@job
def monitor_predictions(spark: SparkSession, store: str, outcomes: str) -> DataFrame:
    """Evaluate logged predictions against a Parquet table of reported outcomes."""
    metrics = scoring.monitor_predictions(
        ServingStore(spark, store), spark.read.parquet(outcomes)
    )
    return metrics.orderBy("request_date", "model")


@job
def rebuild_all(
    spark: SparkSession, raw: str, root: str, stop_after: str | None = None
) -> DataFrame:
    """Rebuild all outputs from a raw data folder, resuming any previous run."""
    return rebuild.rebuild_all(
        rebuild.RawData.from_folder(spark, raw), root, stop_after
    )


@job
def stream(
    spark: SparkSession,
    kind: Literal[
        "clean-flights", "carrier-report", "aircraft-days", "hourly-weather", "spells"
    ],
    inbox: str,
    table: str,
    every: str | None = None,
) -> None:
    """Update a table by streaming raw flights or weather observations from an input folder."""
    read_stream, start_query = {
        "clean-flights": (common.flight_stream, flights.stream_clean_flights),
        "carrier-report": (common.flight_stream, flights.stream_carrier_report),
        "aircraft-days": (common.flight_stream, flights.stream_aircraft_days),
        "hourly-weather": (common.weather_stream, weather.stream_hourly_weather),
        "spells": (common.weather_stream, weather.stream_adverse_weather),
    }[kind]
    start_query(read_stream(spark, inbox), table, every).awaitTermination()


@job
def stream_flight_weather(
    spark: SparkSession,
    flight_inbox: str,
    weather_inbox: str,
    table: str,
    zones: str | None = None,
    every: str | None = None,
) -> None:
    """Join the flight stream with the weather observation stream."""
    streams = common.flight_stream(spark, flight_inbox), common.weather_stream(
        spark, weather_inbox
    )
    query = matching.stream_flight_weather(
        *streams, read_hub_zones(spark, zones), table, every
    )
    query.awaitTermination()


@job
def stream_requests(
    spark: SparkSession,
    inbox: str,
    models: str,
    results: str,
    store: str,
    every: str | None = None,
) -> None:
    """Score prediction requests streamed from an input folder."""
    requests = common.request_stream(spark, inbox)
    stream_score_requests(requests, models, results, store, every).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job.

    Required parameters become positional arguments, and those with defaults become options.
    """
    parser = argparse.ArgumentParser(
        prog="legwork", description="Flight-delay jobs on Spark."
    )
    parser.add_argument("--master", help="Spark master; by default the one configured")
    parser.add_argument(
        "--rows", type=int, default=50, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, function in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, print its result if it has one, and return the exit status."""
    arguments = vars(build_parser().parse_args(argv))
    name, master, max_rows = (
        arguments.pop(option) for option in ("job", "master", "rows")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"legwork {name}", master)
    try:
        result = JOBS[name](spark, **arguments)
    except LegworkError as error:
        log.error("%s failed: %s", name, error)
        return 1
    if result is not None:
        result.show(max_rows, truncate=False)
    return 0


def _create_dashboard(spark: SparkSession, store: str) -> Dashboard:
    return Dashboard(ServingStore(spark, store))


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    hint = parameter.annotation
    option = f"--{parameter.name.replace('_', '-')}"
    literals = [
        t for t in (hint, *typing.get_args(hint)) if typing.get_origin(t) is Literal
    ]
    choices = typing.get_args(literals[0]) if literals else None
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, choices=choices)
    elif hint is bool:
        parser.add_argument(option, action="store_true")
    else:
        arg_type = int if hint is int else str
        parser.add_argument(
            option, type=arg_type, choices=choices, default=parameter.default
        )
