"""Lists, rankings and map points derived from the airport report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit, when

from legwork.functions.figures import bucketize, exact_mean
from legwork.operators.ordering import rank_rows

# Minimum departures for an airport to be ranked; averages below this are too noisy.
DEFAULT_MIN_FLIGHTS = 10_000

# Bounding box of the mainland map, in degrees.
MAINLAND_LONGITUDES = (-128, -65)
MAINLAND_LATITUDES = (24, 50)

# Boundaries between the four colour bands, in minutes of mean arrival delay.
DELAY_THRESHOLDS = (3, 8, 15)

# Supported ranking metrics and their band boundaries.
RANKING_THRESHOLDS = {
    "avg_arr_delay_min": (8, 15),
    "arr_delay_rate_pct": (20, 30),
    "avg_dep_delay_min": (8, 15),
}


def attach_coordinates(airports: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Left join ``lat`` and ``lon`` on ``airport_code``; unmatched airports get nulls."""
    return airports.join(
        coordinates.select("airport_code", "lat", "lon"), "airport_code", "left"
    )


def list_airports(
    airports: DataFrame,
    coordinates: DataFrame,
    limit: int = 50,
    min_flights: int = DEFAULT_MIN_FLIGHTS,
) -> DataFrame:
    """Return the large airports with the highest mean departure delay, with their coordinates."""
    order = [desc("avg_dep_delay_min"), "airport_code"]
    ranked = rank_rows(
        airports.filter(_is_large(min_flights)), order, limit, "position"
    )
    with_coordinates = attach_coordinates(ranked, coordinates)
    return with_coordinates.select("position", *airports.columns, "lat", "lon")


def airports_in_bbox(
    airports: DataFrame,
    coordinates: DataFrame,
    lon_range: tuple[float, float] = MAINLAND_LONGITUDES,
    lat_range: tuple[float, float] = MAINLAND_LATITUDES,
) -> DataFrame:
    """Rank airports strictly inside a bounding box by departures and add an arrival delay band."""
    (west, east), (south, north) = lon_range, lat_range
    lon, lat = col("lon"), col("lat")
    in_bbox = attach_coordinates(airports, coordinates).filter(
        (lon > west) & (lon < east) & (lat > south) & (lat < north)
    )
    points = in_bbox.select(
        "airport_code", "city", "lat", "lon", "total_departures", "avg_arr_delay_min"
    )
    ranked = rank_rows(
        points, [desc("total_departures"), "airport_code"], name="position"
    )
    return ranked.select(
        "position",
        *points.columns,
        bucketize("avg_arr_delay_min", DELAY_THRESHOLDS).alias("delay_band"),
    )


def top_airports(
    airports: DataFrame, metric: str, k: int = 5, min_flights: int = DEFAULT_MIN_FLIGHTS
) -> DataFrame:
    """Return the ``k`` worst large airports by ``metric``, rounded to one decimal and bucketed."""
    if metric not in RANKING_THRESHOLDS:
        raise ValueError(
            f"metric must be one of {tuple(RANKING_THRESHOLDS)}, not {metric!r}"
        )
    ranked = rank_rows(
        airports.filter(_is_large(min_flights)), [desc(metric), "airport_code"], k
    )
    value = F.round(metric, 1)
    return ranked.select(
        "rank",
        "airport_code",
        value.alias("value"),
        bucketize(value, RANKING_THRESHOLDS[metric]).alias("band"),
    )


def airport_network_summary(
    airports: DataFrame, min_flights: int = DEFAULT_MIN_FLIGHTS
) -> DataFrame:
    """Return one row: total and large airport counts, and large airports' unweighted mean delay."""
    is_large = _is_large(min_flights)
    mean_delay = exact_mean(when(is_large, col("avg_arr_delay_min")))
    return airports.agg(
        count("*").alias("airports"),
        count_if(is_large).alias("large_airports"),
        coalesce(mean_delay, lit(0.0)).alias("avg_arr_delay_min"),
    )


def _is_large(min_flights: int) -> Column:
    return col("total_departures") >= min_flights
