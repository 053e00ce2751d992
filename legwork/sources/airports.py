"""Airport lookup tables: the airport dimension, map coordinates and hub time zones."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    lit,
    max_by,
    min_by,
    posexplode,
    size,
    struct,
    when,
)

from legwork.functions.parsing import non_empty, to_number
from legwork.sources.delimited import list_csv_files, read_csv_files
from legwork.sources.files import Storage, escape_glob
from legwork.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)

COORDINATES_FILE = "airport_coords.json"
DIRECTORY_COLUMNS = ("ident", "iata_code", "name", "latitude_deg", "longitude_deg")
ZONE_COLUMNS = ("origin_iata", "origin_tz")

# Default time zones for 24 major US hubs, used when no time zone table is provided.
US_HUB_ZONES = {
    "America/Chicago": ("AUS", "DFW", "IAH", "MDW", "MSP", "ORD"),
    "America/Denver": ("DEN",),
    "America/Detroit": ("DTW",),
    "America/Los_Angeles": ("LAS", "LAX", "SAN", "SEA", "SFO"),
    "America/New_York": (
        "ATL",
        "BOS",
        "CLT",
        "EWR",
        "FLL",
        "JFK",
        "LGA",
        "MCO",
        "MIA",
        "PHL",
    ),
    "America/Phoenix": ("PHX",),
}


def airport_dim(directory_df: DataFrame) -> DataFrame:
    """Return names and locations deduplicated by IATA code, keeping the lowest ``ident``."""
    details = struct(
        non_empty(col("name")).alias("airport_name"),
        to_number(col("latitude_deg")).alias("latitude_deg"),
        to_number(col("longitude_deg")).alias("longitude_deg"),
    )
    grouped = directory_df.filter(col("iata_code") != "").groupBy("iata_code")
    deduplicated_df = grouped.agg(
        min_by(details, struct("ident", details)).alias("details")
    )
    return deduplicated_df.select("iata_code", "details.*")


def read_airport_dim(spark: SparkSession, path: str) -> DataFrame:
    """Read the airport directory from a CSV file with a header and apply :func:`airport_dim`."""
    files = list_csv_files(spark, path)
    return airport_dim(
        read_csv_files(files, DIRECTORY_COLUMNS, ["iata_code"], multi_line=True)
    )


def parse_airport_coords(files_df: DataFrame) -> DataFrame:
    """Parse ``body``, a JSON object keyed by code, into ``airport_code``, ``lat`` and ``lon``.

    Duplicate codes keep the last entry. Input that is not a JSON object produces no rows.
    """
    entries_df = files_df.select(
        posexplode(_parse_json_object(col("body"))).alias("at", "airport_code", "point")
    )
    points_df = entries_df.groupBy("airport_code").agg(
        _parse_json_object(max_by("point", "at")).alias("point")
    )
    coordinate_cols = (
        to_number(col("point")[axis]).alias(axis) for axis in ("lat", "lon")
    )
    return points_df.select("airport_code", *coordinate_cols)


def read_airport_coords(spark: SparkSession, path: str) -> DataFrame:
    """Read a file and apply :func:`parse_airport_coords`; a missing file produces no rows."""
    if not Storage(spark).exists(path):
        log.warning("%s does not exist, so airports have no coordinates", path)
        return parse_airport_coords(create_small_dataframe(spark, [], "body string"))
    return parse_airport_coords(
        spark.read.text(escape_glob(path), wholetext=True).toDF("body")
    )


def read_hub_zones(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read one ``origin_tz`` per ``origin_iata`` from a CSV with a header; defaults to US hubs."""
    if path is None:
        rows = [(hub, zone) for zone, hubs in US_HUB_ZONES.items() for hub in hubs]
        return create_small_dataframe(
            spark, rows, "origin_iata string, origin_tz string"
        )
    zones_df = read_csv_files(list_csv_files(spark, path), ZONE_COLUMNS, ZONE_COLUMNS)
    return zones_df.groupBy("origin_iata").agg(F.min("origin_tz").alias("origin_tz"))


def _parse_json_object(json_col: Column) -> Column:
    """Parse a JSON object as a string map, so one malformed value cannot invalidate the others."""
    # Spark ignores trailing content after an object; wrapping it in an array exposes that content.
    wrapped = concat(lit("["), json_col, lit("]"))
    objects = from_json(
        wrapped, "array<map<string, string>>", {"allowSingleQuotes": "false"}
    )
    return when(size(objects) == 1, objects[0])
