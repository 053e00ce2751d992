"""Build on-time performance reports and publish them to documents and the serving store."""

from pyspark.sql import DataFrame, SparkSession

from legwork.operators import cleaning, distributions, effects, network, reports
from legwork.operators.joins import union_all
from legwork.plans import publishing
from legwork.queries.inputs import Inputs
from legwork.sources import documents
from legwork.sources.store import ServingStore
from legwork.workspace import scratch_folder

YEARLY_SUMMARY_SQL = """
    SELECT Year,
           count(*) AS total_flights,
           round(avg(ArrDelay), 2) AS avg_arr_delay_min,
           round(100 * count_if(ArrDelay <= 15) / count(*), 2) AS on_time_rate_pct,
           round(100 * count_if(has_weather_data = 1) / count(*), 2) AS weather_pct,
           round(avg(inherited_delay), 2) AS avg_inherited_min
    FROM flights
    GROUP BY Year
"""


def overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network-wide flight count, mean delays and on-time rate."""
    return reports.overview(Inputs(spark, data_dir).flights())


def carrier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time performance and delay causes per carrier."""
    return reports.carrier_report(Inputs(spark, data_dir).flights())


def airport_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delays and late rates per origin airport."""
    return reports.airport_report(Inputs(spark, data_dir).flights())


def route_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, delays, on-time performance and distance per directed route."""
    return reports.route_report(Inputs(spark, data_dir).flights())


def top_delayed_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 origins with the highest mean arrival delay."""
    return reports.top_delayed_origins(Inputs(spark, data_dir).flights())


def delay_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delays and on-time performance per calendar month."""
    return reports.delay_by_month(Inputs(spark, data_dir).flights())


def delay_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delays and on-time performance per day of the week."""
    return reports.delay_by_weekday(Inputs(spark, data_dir).flights())


def delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean delays per scheduled hour for charting, excluding hour 24."""
    return reports.delay_by_hour(Inputs(spark, data_dir).flights(), drop_24=True)


def temporal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delays by month, day of the week and scheduled hour."""
    return reports.temporal_profile(Inputs(spark, data_dir).flights())


def cause_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down total delay minutes by the five reported causes."""
    return reports.cause_attribution(Inputs(spark, data_dir).flights())


def propagation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of late-aircraft delays, overall and per carrier."""
    return reports.propagation_report(Inputs(spark, data_dir).flights())


def cancellation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cancellations and diversions, which the clean table excludes, per carrier and year."""
    parsed_df = cleaning.parse_flights(Inputs(spark, data_dir).table("raw_flights"))
    return reports.cancellation_report(parsed_df)


def carrier_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier's monthly on-time performance with its history and other carriers."""
    return reports.carrier_monthly_trend(Inputs(spark, data_dir).flights())


def delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return median and upper-percentile arrival delays overall, per carrier and per origin."""
    return distributions.delay_percentiles(Inputs(spark, data_dir).flights())


def distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct aircraft and aircraft-days per airport, by year and overall."""
    return distributions.estimate_distinct_aircraft(Inputs(spark, data_dir).flights())


def adjusted_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time rates by carrier, origin and hour, each adjusted for the other two factors."""
    return effects.adjusted_on_time_rates(Inputs(spark, data_dir).flights())


def route_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest paths, in legs and miles, from the busiest airport to every other."""
    return network.shortest_paths(route_report(spark, data_dir))


def query_flights(
    spark: SparkSession, data_dir: str, statement: str = YEARLY_SUMMARY_SQL
) -> DataFrame:
    """Run ad hoc SQL on the feature table, exposed as ``flights``; defaults to a yearly summary."""
    return reports.query_flights(Inputs(spark, data_dir).features(), statement)


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the eight report documents from the stored feature table and return their metrics."""
    processed_dir = Inputs(spark, data_dir).store_features()
    results_dir = scratch_folder(spark, "results")
    return documents.unpivot_entries(
        publishing.publish_reports(spark, processed_dir, results_dir)
    )


def route_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance lookup used for scoring, read from the published routes document."""
    return documents.read_route_distances(
        spark, publish_documents(spark, data_dir, "routes")
    )


def load_report(
    spark: SparkSession,
    data_dir: str,
    names: tuple[str, ...] = ("carriers", "Carriers", "weather"),
) -> DataFrame:
    """Load carrier reports from a serving store by exact name. Unknown names return no rows."""
    store = build_report_store(spark, data_dir, "carriers", "overview")
    return union_all(store.load_report(name, layout="carriers") for name in names)


def publish_documents(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Write the named reports from the cleaned flights and return the new results folder."""
    results_dir = scratch_folder(spark, "results")
    publishing.write_reports(Inputs(spark, data_dir).flights(), results_dir, names)
    return results_dir


def build_report_store(spark: SparkSession, data_dir: str, *names: str) -> ServingStore:
    """Create a serving store containing the named reports on the cleaned flights."""
    store = ServingStore(spark, scratch_folder(spark, "store"))
    publishing.upsert_reports(store, publish_documents(spark, data_dir, *names))
    return store
