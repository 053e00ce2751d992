"""Serve dashboard requests from the stored reports without scanning the flight tables."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, desc, expr, lit

from legwork.operators import airports, carriers, paging, routes, search
from legwork.operators.joins import join_lookup, union_all
from legwork.operators.ordering import rank_rows
from legwork.schemas import ROUTE_COLUMNS
from legwork.session import run_concurrently
from legwork.sources.documents import LAYOUTS
from legwork.sources.store import ServingStore
from legwork.sources.tables import create_small_dataframe
from legwork.workspace import materialize

log = logging.getLogger(__name__)

PAGE_SIZE = 20
UNAVAILABLE = "unavailable"

# Options for each airport listing.
LISTINGS = {
    "default": {"limit": 50, "min_flights": airports.DEFAULT_MIN_FLIGHTS},
    "dashboard": {"limit": 500, "min_flights": 0},
}

_REPORT_KEYS = {
    "airports": ("airport_code",),
    "carriers": ("airline",),
    "routes": ROUTE_COLUMNS,
}


class Dashboard:
    """Listing, lookup, search, ranking and pagination queries over a serving store.

    A report missing from the store is treated as empty, so its listings and searches have no rows.
    """

    def __init__(self, store: ServingStore) -> None:
        self.store = store

    def report(self, name: str) -> DataFrame:
        """Load a stored report with the schema that the operators expect."""
        return self.store.load_report(name).drop("name", "position")

    def list_airports(
        self, coordinates: DataFrame, limit: int, min_flights: int
    ) -> DataFrame:
        """List high-volume airports with the highest mean departure delay, with coordinates."""
        return airports.list_airports(
            self.report("airports"), coordinates, limit, min_flights
        )

    def top_airports(self, metric: str, k: int, min_flights: int) -> DataFrame:
        """Return the ``k`` worst high-volume airports by the given delay metric."""
        return airports.top_airports(self.report("airports"), metric, k, min_flights)

    def rank_carriers(self, mode: str) -> DataFrame:
        """Rank carriers by on-time rate and return the best, the worst or all, per ``mode``."""
        return carriers.rank_carriers(self.report("carriers"), mode)

    def page(
        self,
        name: str,
        page: int,
        sort_by: str | None = None,
        page_size: int = PAGE_SIZE,
    ) -> DataFrame:
        """Return one page of airports, carriers or routes in descending ``sort_by`` order."""
        sort_by = sort_by or LAYOUTS[name].sort_by
        return paging.page_report(
            self.report(name), sort_by, _REPORT_KEYS[name], size=page_size, page=page
        )

    def lookup_routes(self, lookups: DataFrame) -> DataFrame:
        """Return each lookup's status and route; all are ``unavailable`` with no routes report."""
        results = routes.lookup_routes(lookups, self.report("routes"))
        if "routes" in self.store.report_names():
            return results
        log.warning("route lookups are unavailable until the routes report is stored")
        return results.withColumn("status", lit(UNAVAILABLE))

    def search(
        self, name: str, searches: DataFrame, page_size: int = PAGE_SIZE
    ) -> DataFrame:
        """Return the first page of matching airports or routes and the match count per ``term``."""
        layout, report = LAYOUTS[name], self.report(name)
        search_fn = {
            "airports": search.search_airports,
            "routes": search.search_routes,
        }[name]
        results = materialize(
            search_fn(
                searches, report, report.drop(*_REPORT_KEYS[name], "city").columns
            )
        )
        sort_order = [desc(layout.sort_by), *_REPORT_KEYS[name]]
        first_page = rank_rows(
            results.drop("lookups"), sort_order, page_size, "position", ["term"]
        )
        match_counts = results.groupBy("term").agg(count("*").alias("matches"))
        return join_lookup(first_page, match_counts, ["term"])

    def suggest_codes(self, lookups: DataFrame) -> DataFrame:
        """Autocomplete each prefix with up to eight codes of served airports."""
        return search.match_airport_prefix(
            lookups, routes.served_airports(self.report("routes"))
        )

    def answer(
        self,
        lookups: DataFrame,
        coordinates: DataFrame,
        listings: Mapping[str, Mapping] = LISTINGS,
    ) -> DataFrame:
        """Serve all lookups and airport listings, returning one row per request and result item.

        A request with no results gets a single row with ``position`` and ``matches`` set to 0.
        """
        spark, kind = self.store.spark, col("kind")
        lookups = lookups.withColumn("call_id", col("lookup_id").cast("string"))
        handlers = {
            "route": self._route_items,
            "airport_search": partial(self._search_items, "airports"),
            "route_search": partial(self._search_items, "routes"),
            "code_prefix": self._code_items,
        }
        tasks = (
            partial(handler, lookups.filter(kind == name))
            for name, handler in handlers.items()
        )
        results_by_kind = dict(zip(handlers, run_concurrently(spark, *tasks)))
        results_by_kind["airport_list"] = self._listed_items(coordinates, listings)
        requests = (
            lookups.filter(kind.isin(*handlers))
            .select(kind, "call_id")
            .unionByName(
                create_small_dataframe(
                    spark,
                    product(["airport_list"], listings),
                    "kind string, call_id string",
                )
            )
        )
        results = union_all(
            df.withColumn("kind", lit(name)) for name, df in results_by_kind.items()
        )
        return requests.join(results, ["kind", "call_id"], "left").fillna(
            0, ["position", "matches"]
        )

    def _route_items(self, lookups: DataFrame) -> DataFrame:
        results = self.lookup_routes(lookups).filter(col("status") == "found")
        return _to_response_rows(
            results, "lookup_id", lit(1), lit(1), _display_columns("routes")
        )

    def _search_items(self, name: str, lookups: DataFrame) -> DataFrame:
        requests = lookups.select("call_id", coalesce("term", lit("")).alias("term"))
        results = join_lookup(requests, self.search(name, lookups), ["term"], "inner")
        return _to_response_rows(
            results, "call_id", "position", "matches", _display_columns(name)
        )

    def _code_items(self, lookups: DataFrame) -> DataFrame:
        match_count = expr("count(*) OVER (PARTITION BY lookup_id)")
        return _to_response_rows(
            self.suggest_codes(lookups),
            "lookup_id",
            "rank",
            match_count,
            ["airport_code"],
        )

    def _listed_items(
        self, coordinates: DataFrame, listings: Mapping[str, Mapping]
    ) -> DataFrame:
        results = union_all(
            self.list_airports(coordinates, **options).withColumn("listing", lit(name))
            for name, options in listings.items()
        )
        match_count = expr("count(*) OVER (PARTITION BY listing)")
        return _to_response_rows(
            results,
            "listing",
            "position",
            match_count,
            [*_display_columns("airports"), "lat", "lon"],
        )


def _display_columns(name: str) -> list[str]:
    return [LAYOUTS[name].item, LAYOUTS[name].volume, "avg_arr_delay_min"]


def _to_response_rows(
    df: DataFrame,
    id_column: str,
    position: Column | str,
    match_count: Column | str,
    display_columns: Sequence[str],
) -> DataFrame:
    """Conform results to the common response schema, padding missing columns with nulls."""
    column_types = {
        "call_id": "string",
        "position": "int",
        "matches": "long",
        "item": "string",
        "flights": "long",
        "avg_arr_delay_min": "double",
        "lat": "double",
        "lon": "double",
    }
    columns = [id_column, position, match_count, *display_columns]
    padded_df = df.select(
        *columns, *[lit(None)] * (len(column_types) - len(columns))
    ).toDF(*column_types)
    return padded_df.select(
        *(col(name).cast(dtype) for name, dtype in column_types.items())
    )
