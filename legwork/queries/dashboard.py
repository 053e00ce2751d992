"""Queries for the dashboard's carrier, airport and route pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from legwork.operators import airports, carriers, paging, routes, search
from legwork.operators.joins import union_all
from legwork.plans import export, publishing
from legwork.plans.serving import LISTINGS, Dashboard
from legwork.queries.inputs import Inputs, add_labels, union_labelled_results
from legwork.queries.reports import (
    airport_report,
    carrier_report,
    route_report,
    build_report_store,
)
from legwork.schemas import ROUTE_COLUMNS
from legwork.workspace import materialize, scratch_folder

# Minimum flight count filters available on the airport page.
MIN_FLIGHT_THRESHOLDS = (airports.DEFAULT_MIN_FLIGHTS, 100)


def rank_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers by on-time rate: the top ten, the bottom ten and the full ranking."""
    report = materialize(
        carrier_report(spark, data_dir).select("airline", "on_time_rate_pct")
    )
    rankings = union_all(
        add_labels(carriers.rank_carriers(report, mode), mode=mode)
        for mode in carriers.RANKING_MODES
    )
    return _add_carrier_name(rankings, data_dir)


def carrier_profile(
    spark: SparkSession, data_dir: str, airline: str | None = None
) -> DataFrame:
    """Return delay frequency, severity and recovery per carrier, optionally for one airline."""
    return carriers.carrier_profile(carrier_report(spark, data_dir), airline)


def carrier_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each carrier by delay frequency and severity relative to its peers."""
    return carriers.carrier_quadrants(carrier_report(spark, data_dir))


def carrier_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best and worst carriers by on-time rate and by delay severity."""
    return _add_carrier_name(
        carriers.carrier_highlights(carrier_report(spark, data_dir)), data_dir
    )


def carrier_cause_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean delay minutes per carrier and cause."""
    return _add_carrier_name(
        carriers.carrier_cause_matrix(carrier_report(spark, data_dir)), data_dir
    )


def list_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most delayed airports, with coordinates, for each configured listing."""
    report = materialize(airport_report(spark, data_dir))
    coordinates = Inputs(spark, data_dir).coordinates()
    return union_all(
        add_labels(airports.list_airports(report, coordinates, **options), listing=name)
        for name, options in LISTINGS.items()
    )


def airports_in_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airports within the bounding box of the mainland delay map."""
    coordinates = Inputs(spark, data_dir).coordinates()
    return airports.airports_in_bbox(airport_report(spark, data_dir), coordinates)


def top_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five worst airports for each flight count threshold and delay metric."""
    report = materialize(airport_report(spark, data_dir).drop("city"))
    return union_all(
        add_labels(
            airports.top_airports(report, metric, min_flights=min_flights),
            min_flights=min_flights,
            metric=metric,
        )
        for min_flights in MIN_FLIGHT_THRESHOLDS
        for metric in airports.RANKING_THRESHOLDS
    )


def airport_network_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airport count and the mean arrival delay of those above each volume threshold."""
    report = airport_report(spark, data_dir)
    return union_all(
        add_labels(
            airports.airport_network_summary(report, min_flights),
            min_flights=min_flights,
        )
        for min_flights in MIN_FLIGHT_THRESHOLDS
    )


def compare_reverse_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route with its reverse route."""
    return routes.compare_reverse_routes(route_report(spark, data_dir))


def worst_routes_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten routes with the highest mean arrival delay for each origin."""
    return routes.worst_routes_by_origin(route_report(spark, data_dir))


def page_report(
    spark: SparkSession,
    data_dir: str,
    airports_sort_by: str = "avg_dep_delay_min",
    routes_sort_by: str = "total_flights",
    page_size: int = 20,
    page: int | None = None,
) -> DataFrame:
    """Paginate the airport and route reports, each sorted by a metric in descending order."""

    def paginate(
        report: DataFrame, sort_by: str, key_columns: Sequence[str], item_column: str
    ) -> DataFrame:
        display_columns = col(item_column).alias("item"), col(sort_by).cast(
            "double"
        ).alias("sort_value")
        projected_df = report.select(*key_columns, *display_columns)
        paginated_df = paging.page_report(
            projected_df, "sort_value", key_columns, size=page_size, page=page
        )
        return paginated_df.select(
            "position", "page", "row_on_page", "item", "sort_value"
        )

    airport_df = airport_report(spark, data_dir)
    route_df = route_report(spark, data_dir)
    reports = {
        "airports": lambda: paginate(
            airport_df, airports_sort_by, ["airport_code"], "airport_code"
        ),
        "routes": lambda: paginate(route_df, routes_sort_by, ROUTE_COLUMNS, "route"),
    }
    return union_labelled_results(spark, "report", reports)


def airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct origin and destination airport codes in sorted order."""
    return routes.airport_codes(Inputs(spark, data_dir).flights())


def lookup_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching route for each lookup, or the reason there is no match."""
    lookups = Inputs(spark, data_dir).lookups("route")
    return routes.lookup_routes(lookups, route_report(spark, data_dir))


def search_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airports whose code or city contains each search term."""
    searches = Inputs(spark, data_dir).lookups("airport_search")
    return search.search_airports(searches, airport_report(spark, data_dir))


def search_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that match each search term by airport code or label substring."""
    searches = Inputs(spark, data_dir).lookups("route_search")
    return search.search_routes(searches, route_report(spark, data_dir))


def match_airport_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autocomplete each prefix with up to eight airport codes."""
    inputs = Inputs(spark, data_dir)
    codes = routes.served_airports(inputs.flights())
    return search.match_airport_prefix(inputs.lookups("code_prefix"), codes)


def serve_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the airport and route reports, then serve all lookups and listings from the store."""
    inputs = Inputs(spark, data_dir)
    store = build_report_store(spark, data_dir, "airports", "routes")
    return Dashboard(store).answer(
        inputs.table("dashboard_lookups"), inputs.coordinates()
    )


def export_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the reports, export them in the dashboard's format and return all exported values."""
    store = build_report_store(spark, data_dir, *publishing.IMPORTED_NAMES)
    export_dir = scratch_folder(spark, "export")
    return export.read_exported_values(
        spark, export_dir, export.export_dashboard(store, export_dir)
    )


def _add_carrier_name(df: DataFrame, data_dir: str) -> DataFrame:
    """Add the ``airline_name`` column immediately after ``airline``."""
    carrier_names = Inputs(df.sparkSession, data_dir).table("carrier_names")
    columns = df.columns
    columns.insert(columns.index("airline") + 1, "airline_name")
    return carriers.attach_carrier_names(df, carrier_names).select(*columns)
